"""Column expressions shared by the models."""

from strata.functions.money import exact_mean
from strata.functions.text import clean_text, code_points, strip_whitespace, unicode_lower
from strata.functions.time import instant_literal, parse_instant, wall_time_literal

__all__ = [
    "clean_text",
    "code_points",
    "exact_mean",
    "instant_literal",
    "parse_instant",
    "strip_whitespace",
    "unicode_lower",
    "wall_time_literal",
]
