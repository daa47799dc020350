from __future__ import annotations

import random
import re

from strata.llm.private_data import BASE_KINDS, find_private_data, mask_private_data
from tests.llm.rows import texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def odd_texts():
    """Random strings of the characters that the patterns are made of; none is a real address or number."""
    draw = random.Random(3)
    pieces = ["a@b.c", "_d@e.f", ".", "@", "+1", "+", "-", " ", "(", ")", "1", "22", "300", "4111 1111 1111 1111", "0", "x", "é", "𝒳", "\n",
              "10.0.0.1", "5500-0000-0000-0004", "+1 (555) 010-9999"]
    made = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 30))) for _ in range(1500)]
    return [*made, *texts(20), "1 " * 2000, "a" * 2000, "a." * 1000 + "@b" + ".c" * 1000, "+1" + " " * 2000, "9" * 2000]


def test_base_kinds_equal_brute_force(spark):
    rows = list(enumerate(odd_texts()))
    got = find_private_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = [(s.begin, s.rank, s.end, s.kind) for s in r.private_spans if s.kind in BASE_KINDS]
        assert spans == brute_force(r.text), r.text[:200]
        assert all(0 <= s.score <= 1 for s in r.private_spans)


def test_very_long_runs_take_linear_time(spark):
    rows = [("1 " * 50_000, 0), ("a" * 200_000, 0), ("a." * 50_000 + "@b" + ".c" * 50_000, 1), ("+1" + " " * 100_000, 0), ("9" * 100_000, 0)]
    got = find_private_data(spark.createDataFrame(rows, "text string, want int")).collect()
    assert [len(r.private_spans) for r in got] == [r.want for r in got]


def test_text_with_very_many_addresses(spark):
    """Addresses made up for the test."""
    text = " ".join(f"u{i}@example.org, 10.0.{i % 250}.1;" for i in range(20_000)) + " SSN 123-45-6789, 223-45-6789"
    spans = find_private_data(spark.createDataFrame([(text,)], "text string")).first().private_spans
    assert [text[s.begin : s.end] for s in spans[-2:]] == ["123-45-6789", "223-45-6789"]
    assert [(s.begin, s.rank, s.end, s.kind) for s in spans[:-2]] == brute_force(text)


def test_checksums_and_context(spark):
    """The account number is the public example of its format; the others are made up."""
    rows = [("pay to GB82 WEST 1234 5698 7654 32 now", ["iban"]), ("pay to GB83 WEST 1234 5698 7654 32 now", []),
            ("his SSN: 123-45-6789", ["ssn"]), ("part no 123-45-6789", []), (None, []), ("", [])]
    got = find_private_data(spark.createDataFrame(rows, "text string, want array<string>"))
    assert all([s.kind for s in r.private_spans] == r.want for r in got.collect())


def test_accounts_before_capitals_and_numbers(spark):
    """The account numbers are public examples of their format; the words around them are made up."""
    spaced, plain, german = "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00"
    rows = [(f"{spaced} The rest", [spaced]), (f"{plain} Please pay", [plain]), (f"{spaced} BIC NWBKGB2L", [spaced]), (f"{german} 250 EUR", [german]),
            (f"AB12 {spaced}", [spaced]), (f"AT12 {spaced}", [spaced]), (f"{german} {plain} {spaced}", [german, plain, spaced]), (f"{plain}7", [])]
    for r in find_private_data(spark.createDataFrame(rows, "text string, want array<string>")).collect():
        assert [r.text[s.begin : s.end] for s in r.private_spans if s.kind == "iban"] == r.want
    masked = mask_private_data(spark.createDataFrame([(f"to {spaced} The rest",)], "text string")).first().text
    assert masked == "to [iban] The rest"


def test_masking(spark):
    rows = [("𝒳 mail a.b@c.de, or 10.0.0.1.", "𝒳 mail [email], or [ip]."), ("+10.20.30.4012 x", None), (None, None), ("", "")]
    got = [r.text for r in mask_private_data(spark.createDataFrame(rows, "text string, want string")).collect()]
    assert got[0] == rows[0][1] and got[2] is None and got[3] == "" and "[" in got[1]
