"""Personal data in texts: patterns propose spans, checksums confirm them, and words
nearby raise or lower the score of those that a pattern alone cannot settle.

Everything is a DataFrame expression on one row, so nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# How long the account numbers of each country are, without spaces.
_ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, names in _ACCOUNTS.items())
SPAN = "array<struct<begin:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Kind:
    """``pattern`` finds maximal spans without backtracking; it starts only where no
    longer match can begin, so long runs of letters or digits cost linear time. With
    ``head``, the first group is the span, and the pattern itself takes only so many
    characters: another span may begin right after them."""

    name: str
    pattern: str
    hint: str  # a text without it has no match
    score: float
    context: str = ""  # words just before a span that make it likelier
    base: bool = True
    head: int = 0


# Patterns in the order in which spans that begin together are listed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9,
         "e-?mail|mail|contact"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", "", 0.8,
         "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_ACCOUNT})(?![A-Za-z0-9])))[A-Z0-9]{{4}}", "", 0.8,
         "iban|account|bank|transfer", base=False, head=4),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-", 0.3,
         r"\bssn\b|social security", base=False),
)
BASE_KINDS = tuple(k.name for k in KINDS if k.base)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number passes the mod-97 check of its two check digits."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), add) == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return luhn_valid(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return mod97_valid(value) if kind == "iban" else F.lit(True)


BLOCK = 500  # matches whose spans are gathered at once; appending one by one to a long list would take quadratic time
NEAR = 40  # characters before a span that are searched for context words


def _spans(text: Column, rank: int, kind: Kind, threshold: float) -> Column:
    """Spans of one kind. The texts between matches give the places of the matches, and their ends the context."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.head else 0))
    matches = F.filter(F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("value")), lambda x: x["value"].isNotNull())

    def place(state: Column, x: Column) -> Column:
        before = F.right(F.concat(state["before"], x["gap"]), F.lit(NEAR))
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        score = F.lit(kind.score) + (F.when(F.lower(before).rlike(kind.context), 0.1 if kind.base else 0.4).otherwise(0.0) if kind.context else 0)
        span = F.struct(begin.alias("begin"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        F.least(score, F.lit(1.0)).cast("double").alias("score"))
        keep = _confirmed(kind.name, x["value"]) if kind.base else _confirmed(kind.name, x["value"]) & (score >= threshold)
        taken = F.substring(x["value"], 1, kind.head) if kind.head else x["value"]
        return F.struct((begin + F.length(taken)).alias("at"), F.right(F.concat(before, taken), F.lit(NEAR)).alias("before"),
                        F.when(keep, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def gathered(held: Column) -> Column:
        def block(state: Column, i: Column) -> Column:
            start = F.struct(state["at"].alias("at"), state["before"].alias("before"), F.array().cast(SPAN).alias("spans"))
            done = F.aggregate(F.slice(held, i * BLOCK + 1, F.lit(BLOCK)), start, place)
            return F.transform(F.array(done), lambda d: F.struct(
                d["at"].alias("at"), d["before"].alias("before"), F.concat(state["spans"], F.array(d["spans"])).alias("spans")))[0]

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.floor(F.size(held) / BLOCK).cast("int")), start, block, lambda s: F.flatten(s["spans"]))

    placed = F.transform(F.array(matches), gathered)[0]  # a list of one, so that the matches are found once
    possible = F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike(kind.pattern)
    return F.when(possible, placed).otherwise(F.array().cast(SPAN))


def find_private_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``private_spans``: personal data in ``text``, by begin and then by kind.

    A span has ``begin`` and ``end`` (characters, end exclusive), ``kind`` and ``score``.
    Mail and IP addresses, payment cards (Luhn) and phone numbers are always kept once
    confirmed; bank accounts (mod 97) and social security numbers need ``threshold``,
    which the latter reach only with a fitting word before them. Null and empty texts
    have no spans, equal rows get equal spans, and other columns stay as they are.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = [_spans(text, rank, kind, threshold) for rank, kind in enumerate(KINDS)]
    return documents.withColumn("private_spans", F.array_sort(F.concat(*parts)))


def mask_private_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[email]``.

    Overlapping spans become one mark. Texts without personal data, null included, and
    all other columns stay as they are.
    """
    text = F.col("text").cast("string")

    def cut(state: Column, x: Column) -> Column:
        mark = F.concat(F.substring(text, state["at"] + 1, x["begin"] - state["at"]), F.lit("["), x["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(x["begin"] >= state["at"], F.concat(state["parts"], F.array(mark))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("private_spans", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return (find_private_data(documents, threshold)
            .withColumn("text", F.when(F.size("private_spans") > 0, masked).otherwise(text)).drop("private_spans"))
