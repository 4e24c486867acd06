"""Licence detection rules: known sentence patterns and the sequences that identify a licence.

Sentence patterns are regular expressions over normalised sentences: lower-case words separated by
single spaces, with "license" for "licence" and bare numbers such as "2" or "2.1" for versions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


class Rule(NamedTuple):
    """A licence's SPDX name, category and ordered sentence ids; `?` marks an id as optional."""

    licence: str
    category: str
    sentences: str


@dataclass(frozen=True)
class Rulebook:
    """Patterns and rules for licence detection, in order of precedence.

    Sentences that do not match `keywords` are skipped. `names` patterns apply only to sentences
    that match `grant` and not `denial`, so merely mentioning a licence does not count as a notice.
    `sentences` patterns have no such restriction.
    """

    keywords: str
    grant: str
    denial: str
    names: Mapping[str, str]
    sentences: Mapping[str, str]
    rules: Sequence[Rule]


_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.0", "2.1", "3.0"),
    "GPL": ("1.0", "2.0", "3.0"),
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CC_KINDS = {
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}
_CC_WORDS = {
    "CC": "(?:cc|creative commons)",
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
# Text allowed between a licence name (already replaced by an id in angle brackets) and its version.
_AFTER_NAME = (
    "(?<=> )(?:license )?(?:as published by the free software foundation )?(?:either )?"
)


def _version_token(version: str) -> str:
    return "V" + version.replace(".", "")


_NAMES = {
    "AGPL": "affero (?:general public license|gpl)|agpl",
    "LGPL": "(?:lesser|library) (?:general public license|gpl)|lgpl",
    "GPL": "general public license|gpl",
    "GFDL": "gnu free documentation license|gfdl",
    "APACHE": "apache(?: software)?(?= license| [0-9])",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl(?= license| [0-9])",
    "MIT": "(?:mit|expat)(?= license| or | and |$)",
    "ISC": "isc(?= license| or | and |$)",
    "BSD2": "bsd (?:2|two) clause|(?:2 clause|two clause|simplified) bsd",
    "BSD3": "bsd (?:3|three) clause|(?:3 clause|three clause|new|modified) bsd",
    "UNLICENSE": "unlicense",
    "CC0": "cc0|cc zero|creative commons zero",
    **{kind: " ".join(map(_CC_WORDS.get, kind.split("-"))) for kind in _CC_KINDS},
    **{
        _version_token(version): _AFTER_NAME
        + version.removesuffix(".0").replace(".", "[.]")
        + "(?![.])"
        for version in ("1.0", "1.1", "1.2", "1.3", "2.0", "2.1", "2.5", "3.0", "4.0")
    },
    "LATER": "(?<=> )(?:of the license )?or (?:at your option )?(?:any )?later",
}

# Distinctive phrases from sentences in the standard licence texts.
_SENTENCES = {
    "MIT-GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT-NOTICE": "the above copyright notice and this permission notice (?:\\w+ ){0,4}shall be",
    "ISC-GRANT": "permission to use copy modify and(?: or)? distribute this software for any",
    "BSD-GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD-SOURCE": "redistributions of source code must retain",
    "BSD-BINARY": "redistributions in binary form must reproduce",
    "BSD-ADVERTISING": "all advertising materials mentioning features or use",
    "BSD-ENDORSEMENT": "be used to endorse or promote products derived from",
    "ZLIB-GRANT": "permission is granted to anyone to use this software for any purpose",
    "UNENCUMBERED": "free and unencumbered software released into the public domain",
    "PUBLIC-DOMAIN": "(?<!not )(?:dedicated to|placed in|released into) the public domain",
    "AS-IS": "software is provided (?:\\w+ ){0,8}as is",
    "RESERVED": "all rights reserved",
}

# "All rights reserved" directly before a grant is treated as part of its copyright line.
_NOTICES = [
    ("BSD-4-Clause", "permissive", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ADVERTISING"),
    ("BSD-3-Clause", "permissive", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ENDORSEMENT"),
    ("BSD-2-Clause", "permissive", "BSD-GRANT BSD-SOURCE BSD-BINARY"),
    ("MIT", "permissive", "MIT-GRANT MIT-NOTICE"),
    ("MIT-0", "permissive", "MIT-GRANT AS-IS"),
    ("ISC", "permissive", "ISC-GRANT"),
    ("Zlib", "permissive", "AS-IS ZLIB-GRANT"),
    ("Unlicense", "public_domain", "UNENCUMBERED"),
    *(
        (
            f"{family}-{version}-{scope}",
            "copyleft",
            f"{family} {_version_token(version)} {later_token}",
        )
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
        for scope, later_token in (("or-later", "LATER"), ("only", ""))
    ),
    *(
        (f"GFDL-{v}", "copyleft", f"GFDL {_version_token(v)}")
        for v in ("1.1", "1.2", "1.3")
    ),
    *((f"MPL-{v}", "copyleft", f"MPL {_version_token(v)}") for v in ("1.1", "2.0")),
    *((f"EPL-{v}", "copyleft", f"EPL {_version_token(v)}") for v in ("1.0", "2.0")),
    *(
        (f"Apache-{v}", "permissive", f"APACHE {_version_token(v)}")
        for v in ("1.1", "2.0")
    ),
    *(
        (f"{kind}-{version}", category, f"{kind} {_version_token(version)}")
        for kind, category in _CC_KINDS.items()
        for version in _CC_VERSIONS
    ),
    *(
        (family, "copyleft", family)
        for family in (*_GNU_VERSIONS, "GFDL", "MPL", "EPL")
    ),
    *((kind, category, kind) for kind, category in _CC_KINDS.items()),
    ("Apache", "permissive", "APACHE"),
    ("MIT", "permissive", "MIT"),
    ("ISC", "permissive", "ISC"),
    ("BSD-2-Clause", "permissive", "BSD2"),
    ("BSD-3-Clause", "permissive", "BSD3"),
    ("Unlicense", "public_domain", "UNLICENSE"),
    ("CC0-1.0", "public_domain", "CC0"),
    ("LicenseRef-Public-Domain", "public_domain", "PUBLIC-DOMAIN"),
    *(
        ("LicenseRef-Unknown", "unknown", fallback_id)
        for fallback_id in ("OTHER", "BSD-GRANT", "MIT-GRANT")
    ),
]

STANDARD = Rulebook(
    keywords="licen[sc]|under|permission|rights|redistribution|advertising|endorse|domain|provided",
    grant=(
        r"\b(?:licensed|released|distributed|available|published|provided|modify it) under\b"
        r"|\b(?:subject to|governed by|under) the terms\b|\bspdx license identifier\b|^license "
    ),
    denial=r"\b(?:not|never|no longer) (?:be |been )?\w+ under\b",
    names={**_NAMES, "OTHER": "^(?!.*<).*?licensed under"},
    sentences=_SENTENCES,
    rules=(
        *(
            Rule(licence, category, f"RESERVED? {ids}")
            for licence, category, ids in _NOTICES
        ),
        Rule("LicenseRef-All-Rights-Reserved", "proprietary", "RESERVED"),
    ),
)
