"""DataFrame-to-DataFrame transformations.

Operators that accept `keys` process all groups at once, including groups with null keys. Empty
`keys` treat the whole table as one group. Column names starting with an underscore are internal.
"""
