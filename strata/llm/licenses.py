"""Find license texts in documents by diagonal voting.

Rolling hashes of word runs are joined to their places in license templates. A run at
word p of a document that stands at place o of a template votes for the diagonal p - o,
so runs of one copy vote alike. Neighbouring diagonals are merged to bands, which bridges words
that were added or left out. A band has a bounded width, so its runs lie within about one
template's length, and a span counts once they cover enough different places of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import ALPHANUMERIC, Words, chunks, found_in

# Names that a license goes by, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences of standard license notices, in lower case without punctuation, and the label of each.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def _templates(phrase_run: int, notice_run: int) -> tuple[list[tuple], list[tuple]]:
    """(run hash, template, place) of all runs, and (template, label, is a phrase, runs, words) of all templates."""
    places, facts = [], []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        phrase = number < len(PHRASES)
        words = Words(pa.array([text]), ALPHANUMERIC)
        runs, _ = words.runs(phrase_run if phrase else notice_run)
        places += [(int(h), number, o) for o, h in enumerate(runs.view(np.int64))]
        facts.append((number, label, phrase, len(runs), len(words.hash)))
    return places, facts


def find_licenses(documents: DataFrame, phrase_run: int = 2, notice_run: int = 4, slack: int = 4,
                  least_cover: float = 0.6) -> DataFrame:
    """License labels of each document.

    Returns ``doc_id``, ``n_words``, ``n_phrases`` (places of a license's name),
    ``first_word`` and ``last_word`` (the smallest and largest of these places),
    ``phrase_labels``, ``labels`` (notices too; both sorted), ``score`` (the largest
    share of a template found) and ``spans`` of template label, first and last word.

    Templates are matched in runs of ``phrase_run`` or ``notice_run`` words; diagonals up
    to ``slack`` words apart are merged, and a notice counts from ``least_cover`` of its
    runs, each once however often the document repeats it. Null and empty texts have no words and no labels. Every row is judged for
    itself, repeated ids included. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    places, facts = _templates(phrase_run, notice_run)
    known = np.unique(np.array([h for h, _, _ in places], np.int64).view(np.uint64))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row_ long, doc_id {id_type}, n_words long, runs array<struct<hash:long,at:long>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with those of their runs that a template has."""
        row = TaskContext.get().partitionId() << 36
        for part in chunks(batches):
            words, at, hashes = Words(part.column("text"), ALPHANUMERIC), [], []
            for k in sorted({phrase_run, notice_run}):
                run, begin = words.runs(k)
                near, place = found_in(run, known)
                at.append(begin[near])
                hashes.append(known[place])
            at, hashes = np.concatenate(at), np.concatenate(hashes).view(np.int64)
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            runs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(at - words.first[words.row[at]])], ["hash", "at"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array(words.count),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), runs)],
                names=["row_", "doc_id", "n_words", "runs"])
            row += part.num_rows

    index = spark.createDataFrame(places, "hash long, template int, place int")
    templates = spark.createDataFrame(facts, "template int, label string, phrase boolean, runs int, words int")
    runs = (documents.select("doc_id", F.col("text").cast("string")).mapInArrow(find, schema)
            .select("row_", "doc_id", "n_words", F.explode_outer("runs").alias("run"))
            .select("row_", "doc_id", "n_words", F.col("run.hash").alias("hash"), F.col("run.at").alias("at")))
    votes = (runs.join(F.broadcast(index), "hash", "left")
             .groupBy("row_", "doc_id", "n_words", "template", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("begin"), F.max("at").alias("end"))
             .join(F.broadcast(templates), "template", "left"))
    # Each diagonal belongs to two overlapping bands, so any that are up to ``slack`` apart share one.
    first = F.floor(F.col("diagonal") / (slack + 1))
    band = F.explode(F.when(F.col("phrase"), F.array("diagonal")).when(F.col("phrase").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array(first, first + 1)))
    bands = (votes.withColumn("band", band).groupBy("row_", "template", "band")
             .agg(*[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "runs")], F.min("diagonal").alias("diagonal"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"), F.min("begin").alias("begin"), F.max("end").alias("end")))
    cover = F.col("votes") / F.col("runs")
    named, found = F.col("phrase") & (cover == 1), F.col("phrase") & (cover == 1) | ~F.col("phrase") & (cover >= least_cover)
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    return bands.groupBy("row_").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.count(F.when(named, 1)).alias("n_phrases"),
        F.min(F.when(named, F.col("diagonal"))).alias("first_word"), F.max(F.when(named, F.col("diagonal"))).alias("last_word"),
        labels(named).alias("phrase_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, cover)), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_set(F.when(found, F.struct("begin", "end", "label")))).alias("spans")).drop("row_")
