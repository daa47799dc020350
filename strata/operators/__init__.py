"""Reusable DataFrame operators: versions of an append-only log, checks, casts,
generators, approximate statistics."""
