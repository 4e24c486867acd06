"""Home market pipeline: merge two listing feeds and compute price statistics."""
