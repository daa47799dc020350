"""Decide which pages to keep by their address.

Given rules settle the addresses they fit. For the others, combinations of address
words that go with a label are mined from labelled pages with FP-growth; rules with
too few pages or too little confidence, or no better than a part of them, are dropped.
Rules stay in a table, each under its rarest word, so an address meets only rules that
share a rare word with it, however many rules there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.groups import stored

ALLOW, BLOCK = "allow", "block"
_LABEL = "="  # marks the label among the words of a page


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (lower case) and path; both empty for null and for text without ``://``."""
    text, pattern = F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _lower(F.regexp_extract(text, pattern, 1)), F.regexp_extract(text, pattern, 2)


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls.

    A rule ``(verdict, "host/path")`` fits its host and the hosts below it where the
    page's path starts with the rule's. Of two equal rules the first counts.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _words(host: Column, path: Column) -> Column:
    """Distinct words of an address: each part of the host and each word of the path, without numbers."""
    parts = F.concat(F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split(_lower(path), "[^a-z]+"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_distinct(F.filter(parts, lambda x: ~x.isin("host:", "path:")))


def _has_all(words: str, wanted: str) -> Column:
    return F.size(F.array_except(wanted, words)) == 0


def mine_rules(labelled: DataFrame, min_pages: int = 10, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``words``, ``verdict`` and ``confidence`` from pages with a ``url`` and a
    ``verdict``, and ``key``, the word of each rule that the fewest rules have.

    Every rule holds in at least ``min_pages`` pages, whatever their number, so a small
    site among many gets its own. Of words that stand in just the same pages only the first is
    mined, as the others add no rule; a long address that is often repeated so counts as
    few words. Rules that a part of their words already gives with the same confidence are
    dropped. With fewer labelled pages there are no rules.
    """
    held = stored(labelled.where(F.col("verdict").isNotNull()).select(
        F.monotonically_increasing_id().alias("page"), _words(*address_parts()).alias("words"), F.concat(F.lit(_LABEL), "verdict").alias("label")))
    pages = held.count()
    if pages < min_pages:
        return labelled.sparkSession.createDataFrame([], "words array<string>, verdict string, confidence double, key string")
    each_word = held.select("page", F.explode("words").alias("word"))
    kept = (each_word.groupBy("word").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("page")).alias("pages")).where(F.col("n") >= min_pages)
            .groupBy("n", "pages").agg(F.min("word").alias("word")).select("word"))
    words = each_word.join(kept, "word").groupBy("page").agg(F.collect_set("word").alias("kept"))
    baskets = stored(held.join(words, "page", "left").select(F.concat(F.coalesce("kept", F.array().cast("array<string>")), F.array("label")).alias("items")))
    # The share is rounded up to whole pages again, so half a page less gives just min_pages.
    mined = FPGrowth(minSupport=(min_pages - 0.5) / pages, minConfidence=min_confidence).fit(baskets).associationRules
    rules = stored(mined.where(F.col("consequent")[0].startswith(_LABEL)).where(~F.exists("antecedent", lambda x: x.startswith(_LABEL)))
                   .select(F.array_sort("antecedent").alias("words"), F.expr("substring(consequent[0], 2)").alias("verdict"), "confidence"))
    each = rules.withColumn("key", F.explode("words"))
    held = each.groupBy("key").agg(F.count("*").alias("n"))
    keyed = stored(each.join(held, "key").groupBy("words", "verdict", "confidence").agg(F.min_by("key", F.struct("n", "key")).alias("key")))
    part = keyed.select("key", "verdict", F.col("words").alias("fewer"), F.col("confidence").alias("sure"))
    needless = (each.join(part, ["key", "verdict"]).where(F.col("sure") >= F.col("confidence"))
                .where(F.size("fewer") < F.size("words")).where(_has_all("words", "fewer")).select("words", "verdict").distinct())
    return stored(keyed.join(needless, ["words", "verdict"], "left_anti").select("words", "verdict", "confidence", "key"))


def judge_pages(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame,
                min_pages: int = 10, min_confidence: float = 0.8) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` to ``pages``.

    ``rules`` come first; then the mined rule with the highest confidence decides, a tie
    going to ``block``; pages that no rule fits are allowed, with confidence null. Null
    addresses have no host, so only the default reaches them. Repeated pages are judged
    each for itself. Columns of the new names are replaced and all others stay.
    """
    host, path = address_parts()
    rule, given = fitting_rule(rules, F.col("host"), F.col("path"))
    judged = (pages.withColumns({"host": host, "path": path}).withColumn("rule", rule).withColumn("verdict", given)
              .withColumn("confidence", F.when(F.col("rule").isNotNull(), 1.0)))
    mined = mine_rules(labelled, min_pages, min_confidence).select(
        "key", F.col("words").alias("wanted"), F.col("verdict").alias("says"), F.col("confidence").alias("sure"))
    own = judged.columns
    open_words = F.when(F.col("rule").isNull(), _words(F.col("host"), F.col("path")))
    matched = (judged.withColumn("page_", F.monotonically_increasing_id()).withColumn("row_", F.struct(*own)).withColumn("words_", open_words)
               .select("page_", "row_", "words_", F.explode_outer("words_").alias("key")).join(mined, "key", "left"))
    best = matched.groupBy("page_").agg(F.first("row_").alias("row_"), F.max(F.when(_has_all("words_", "wanted"), F.struct("sure", "says"))).alias("best"))
    return best.select(*[F.col(f"row_.{c}").alias(c) for c in own if c not in ("verdict", "confidence")],
                       F.coalesce("row_.verdict", "best.says", F.lit(ALLOW)).alias("verdict"),
                       F.coalesce("row_.confidence", "best.sure").alias("confidence"))
