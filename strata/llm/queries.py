"""The operators of this package applied to the tables of a folder.

Each function takes the session and the folder, reads the whole table it needs and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (decontaminate, jaccard_join, language, lexical_search, licenses, metric_tree, ngram_model, packing,
                        private_data, urls, vectors, whitening)
from strata.llm.integer_vectors import rounded_down


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(doc_id: str = "doc_id") -> F.Column:
    """One of five folds by id, to hold documents out of training; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "context", "step_group")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.where(_fold() != 0))
    return (language.identify(documents.select("doc_id", "text"), model)
            .select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", "ambiguous"))


# Which parts of which hosts to keep: verdict, and host with the start of the path.
ADDRESS_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or block every page by its address. The pages that a given rule settles are the
    examples from which rules for all others are mined."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    _, verdict = urls.fitting_rule(ADDRESS_RULES, *urls.address_parts())
    judged = urls.judge_pages(spark, pages, ADDRESS_RULES, pages.select("url", verdict.alias("verdict")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "confidence")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document that also stands in the benchmark, in windows of ten words."""
    found = decontaminate.find_benchmark_text(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                              _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and a checksum of where it stands."""
    found = private_data.find_private_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    base = F.filter("private_spans", lambda x: x["kind"].isin(*private_data.BASE_KINDS))
    kinds = F.transform("private_spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in private_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("private_spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.join_near_documents(_table(spark, tables_dir, "documents"), jaccard_join.Likeness(words=3, percent=90))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of word pairs that learned four of five folds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ngram_model.train(documents.where(_fold() != 1))
    return ngram_model.score(documents, model).select(
        "doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by rare and frequent terms."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 main directions of all, in standard deviations.
    Entries are rounded down to a 64th."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", rounded_down("embedding", 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth one.
    Entries are rounded down to a 1024th."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", rounded_down("embedding", 1024).alias("vector"))
    return metric_tree.highest_products(vectors, F.col("vec_id") % 100 == 0)
