"""Continuous bronze ingestion of files landing in a folder.

Every micro-batch is stamped with its processing time and appended to an ordinary lake table,
so streamed and batch-loaded rows stand side by side and either loader can go on where the
other stopped. The checkpoint records which files each batch took. A batch that was appended
but not yet recorded when the job stopped is processed again after the restart, from the same
files and with the same stamp: its rows are then found by that stamp, and only those that a
broken-off write has left out are appended. So no row is lost and none appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.schemas import STAMP_COLUMN
from strata.session import stored as stored_rows
from strata.sinks.lake import Lake

ANY_AGE = "36500d"


def arriving_files(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Parquet files as they arrive in a folder and its partition folders, whatever their age.

    Spark forgets files that are much older than the newest one unless it is told not to, and a
    file that comes late may well be.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def append_once(batch: DataFrame, lake: Lake, layer: str, table: str) -> None:
    """Append a stamped batch unless, or as far as, the table has it already.

    The whole batch bears one stamp, which no other batch of this table has."""
    first = batch.select(STAMP_COLUMN).first()
    if first is None:
        return
    if not lake.create_like(batch, layer, table):
        stored = lake.read(layer, table)
        written = stored.where(F.col(STAMP_COLUMN) == F.lit(first[0]))
        if not written.isEmpty():
            columns = [c if c in stored.columns else F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in batch.columns]
            batch = stored_rows(batch.exceptAll(written.select(columns)))  # written first, as it reads the table
    lake.append_evolving(batch, layer, table)


def start_bronze_ingest(arriving: DataFrame, lake: Lake, table: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = "1 minute", layer: str = "bronze") -> StreamingQuery:
    """Start appending the streaming DataFrame ``arriving`` to a bronze table.

    ``available_now`` processes what has arrived (in as many micro-batches as the
    source's per-trigger limit makes) and stops; otherwise the stream keeps
    running with ``processing_time`` triggers.
    """
    lake.create_namespace(layer)
    stamped = arriving.withColumn(STAMP_COLUMN, F.current_timestamp())  # recorded with the batch, so a repeat has the same
    writer = (stamped.writeStream.foreachBatch(lambda batch, _: append_once(batch, lake, layer, table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_bronze_ingest(arriving: DataFrame, lake: Lake, table: str, checkpoint: str, layer: str = "bronze") -> DataFrame:
    """Process everything that has arrived, then return the bronze table."""
    query = start_bronze_ingest(arriving, lake, table, checkpoint, layer=layer)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    lake.refresh(layer, table)
    return lake.read(layer, table)
