"""Text cleaning: white space as the contracts define it, full Unicode lower-casing, code points."""

from __future__ import annotations

from strata.functions.text import clean_text, code_points, strip_whitespace, unicode_lower


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr("s")).first()[0]


def test_strip_all_white_space_but_no_break_spaces(spark):
    assert one(spark, strip_whitespace, "\t\n\x0b\x0c\r\x1c\x1f   　x y ") == "x y"
    assert one(spark, strip_whitespace, " x ") == " x "
    assert one(spark, strip_whitespace, "  x") == "  x"
    assert one(spark, strip_whitespace, " \t ") == ""
    assert one(spark, strip_whitespace, None) is None


def test_lower_full_unicode(spark):
    assert one(spark, unicode_lower, "İSTANBUL") == "i̇stanbul"
    assert one(spark, unicode_lower, "ΟΔΟΣ ΣΑΣ") == "οδος σας"
    assert one(spark, unicode_lower, "Straße ÀÉ") == "straße àé"
    assert one(spark, unicode_lower, None) is None


def test_clean_text_trims_then_lowers(spark):
    assert one(spark, clean_text, "  ADA@X.IO\t") == "ada@x.io"


def test_code_points(spark):
    assert one(spark, code_points, " d@x  ") == 6
    assert one(spark, code_points, "q@x.i") == 5
    assert one(spark, code_points, "😀ß") == 2
    assert one(spark, code_points, "") == 0
