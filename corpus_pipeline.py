"""Turn raw documents into packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before kept and the folder of the tables, and returns documents with the same columns;
the last returns the pieces of the packed sequences. ``run`` writes the result of every
step to the shared checkpoint folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language
from strata.llm.decontaminate import find_benchmark_text
from strata.llm.groups import stored
from strata.llm.jaccard_join import join_near_documents
from strata.llm.packing import pack_documents
from strata.llm.private_data import mask_private_data
from strata.llm.queries import vocabulary_path


def _bundled(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as one, so that no operator's own columns meet them."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _unbundled(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*["text" if c == "text" else F.col("document").getField(c).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those without a language whose text fits no
    language clearly; name the language of the others. Where no document has a language
    there is nothing to learn from, and all texts with a letter stay as they are."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    given = F.col("document.lang")
    found = language.identify(_bundled(docs), model).where(F.col("lang_pred") != language.UNDETERMINED).where(given.isNotNull() | ~F.col("ambiguous"))
    return _unbundled(found.withColumn("document", F.col("document").withField("lang", F.coalesce(given, "lang_pred"))), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that shares four fifths of its five-word shingles: the one
    with the smallest id, rows without an id last. Rows that repeat an id count each for itself."""
    rows = stored(_bundled(docs).withColumn("row", F.monotonically_increasing_id()))  # written, so that each row keeps its number
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    found = join_near_documents(rows.select(key.alias("doc_id"), "text"), count_links=False)
    copies = stored(found.where("doc_id <> component_id").select("doc_id.row"))  # written, so that Spark knows how few they are and leaves the texts in place
    return _unbundled(rows.join(copies, "row", "left_anti"), docs.columns)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter one."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _unbundled(find_benchmark_text(_bundled(docs), benchmark).where("n_hit = 0"), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    masked = _unbundled(mask_private_data(_bundled(docs)), docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2048."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark_text),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the pieces of the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
