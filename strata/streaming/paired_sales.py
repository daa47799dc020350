"""A daily sales summary whose orders and customers both arrive as streams, in any order.

Both sides of the join are kept in the streaming state: an order waits for its customer however
long that takes, and each further row of the customer adds one more pair, as silver_orders
defines. Every pair leaves the join once, and is added to running totals per date. The totals
note the last batch that they hold, so a batch that is repeated after a stop adds nothing.

State grows with both tables and holds only the columns that the summary needs. For more than
some gigabytes of it, let Spark keep it on disk
(``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import daily_sales
from strata.session import stored
from strata.sinks.lake import Lake


def arriving_pairs(orders: DataFrame, customers: DataFrame, spread: int = 8) -> DataFrame:
    """(order_date, order_id, amount) of each valid order with each row of its customer.

    Streams get no adaptive skew handling. The orders of each customer are dealt to ``spread``
    tasks by their id, and customer rows go to all of these.
    """
    valid = orders.where("amount > 0 and customer_id is not null").select(
        "customer_id", F.pmod(F.xxhash64("order_id"), F.lit(spread)).alias("part"), "order_date", "order_id", "amount")
    copies = customers.where("customer_id is not null").select(
        F.col("customer_id").alias("id"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("of_part"))
    return valid.join(copies, F.expr("customer_id = id and part = of_part")).select("order_date", "order_id", "amount")


def add_pairs(batch: DataFrame, batch_id: int, lake: Lake, layer: str, table: str) -> None:
    """Add a batch of pairs to the totals, unless they hold it, and store the summary."""
    totals = f"{table}_totals"
    # Always computed, and once: the streaming state moves on with the batch's rows.
    gained = stored(batch.groupBy("order_date").agg(F.count("order_id").alias("order_count"), F.sum("amount").cast("decimal(20,2)").alias("amount_sum")))
    held = lake.read(layer, totals) if lake.exists(layer, totals) else None
    if held is None or held.where(F.col("last_batch") >= batch_id).isEmpty():
        both = gained if held is None else held.drop("last_batch").unionByName(gained)
        summed = both.groupBy("order_date").agg(F.sum("order_count").alias("order_count"), F.sum("amount_sum").cast("decimal(20,2)").alias("amount_sum"))
        lake.replace(summed.withColumn("last_batch", F.lit(batch_id).cast("long")), layer, totals)
    lake.replace(daily_sales(lake.read(layer, totals)), layer, table)


def start_paired_sales(orders: DataFrame, customers: DataFrame, lake: Lake, layer: str, table: str, checkpoint: str,
                       available_now: bool = True, processing_time: str = "1 minute", spread: int = 8) -> StreamingQuery:
    """Start the stream; every micro-batch brings the summary ``layer.table`` up to date.

    A restart must use the same ``spread`` and number of shuffle partitions."""
    lake.create_namespace(layer)
    writer = (arriving_pairs(orders, customers, spread).writeStream.outputMode("append")
              .foreachBatch(lambda batch, batch_id: add_pairs(batch, batch_id, lake, layer, table)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_paired_sales(orders: DataFrame, customers: DataFrame, lake: Lake, layer: str, table: str, checkpoint: str) -> DataFrame:
    """Process all orders and customers that have arrived, then return the stored summary."""
    query = start_paired_sales(orders, customers, lake, layer, table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    lake.refresh(layer, table)
    return lake.read(layer, table)
