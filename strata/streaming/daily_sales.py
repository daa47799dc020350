"""A daily sales summary kept current as bronze orders arrive as a stream.

Each arriving order row pairs with the customer rows of the customer table as
silver_orders defines. The customer side is first reduced to a row count per
customer, so an order adds (count) to its date's order total and
(count x amount) to its sales, with no pair explosion. Running totals per date
live in the streaming state store inside the checkpoint: after a restart the
state and the set of processed files are restored together, so no order is
counted twice or lost. Each micro-batch rewrites the summary table from the
complete state (one row per date), which is idempotent if a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.gold import daily_sales
from strata.sinks.lake import Lake


def customer_copies(customers: DataFrame) -> DataFrame:
    """Rows per customer_id of the customer table: how often each order pairs."""
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"))


def hot_customers(order_history: DataFrame, share: float) -> DataFrame:
    """Customers holding at least ``share`` of the order rows. There are at most
    1/share of them, which bounds what is broadcast for them."""
    total = order_history.count()
    return (order_history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("customer_id").isNotNull() & (F.col("n") >= F.lit(share * total)))
            .select("customer_id"))


def running_daily_totals(orders: DataFrame, copies: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Per-date (order_count, amount_sum) of silver_orders(orders, customers), given the
    customers' ``customer_copies``; ``orders`` may be a stream.

    Streaming queries get no adaptive skew handling, so orders of ``hot``
    customers (a small, bounded key set) are split off and joined with a
    broadcast of just those customers' counts; they never meet in one task.
    All other orders join the full counts table as usual.
    """
    valid = orders.where(F.col("amount") > 0)
    if hot is None:
        weighted = valid.join(copies, "customer_id", "inner")
    else:
        hot_keys = F.broadcast(hot)
        hot_copies = F.broadcast(copies.join(hot_keys, "customer_id", "left_semi"))
        weighted = (valid.join(hot_copies, "customer_id", "inner")
                    .unionByName(valid.join(hot_keys, "customer_id", "left_anti")
                                 .join(copies, "customer_id", "inner")))
    return weighted.groupBy("order_date").agg(
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("copies")).otherwise(F.lit(0))).alias("order_count"),
        F.sum(F.col("amount") * F.col("copies")).alias("amount_sum"),
    )


def start_daily_sales_stream(orders: DataFrame, customers: DataFrame, lake: Lake, layer: str, table: str,
                             checkpoint: str, available_now: bool = True,
                             processing_time: str = "1 minute", order_history: DataFrame | None = None,
                             hot_share: float = 0.01) -> StreamingQuery:
    """Start the stream; every micro-batch stores the current summary as ``layer.table``.

    The customer table is reduced to one row per customer once, when the stream
    starts, and stored bucketed by customer_id: each micro-batch then joins a
    small pre-aggregated table whose side needs no shuffle, instead of
    re-aggregating the customer table. A restart takes a fresh snapshot. With
    ``order_history`` (orders seen so far, as a table), customers holding at
    least ``hot_share`` of them are stored as the hot set that
    ``running_daily_totals`` splits off.
    """
    lake.create_namespace(layer)
    buckets = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = lake.replace(customer_copies(customers), layer, f"{table}_customer_copies",
                          bucket_by=(buckets, "customer_id"))
    hot = None
    if order_history is not None:
        hot = lake.replace(hot_customers(order_history, hot_share), layer, f"{table}_hot_customers")
    totals = running_daily_totals(orders, copies, hot)

    def store(batch: DataFrame, batch_id: int) -> None:
        lake.replace(daily_sales(batch), layer, table)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_daily_sales_stream(orders: DataFrame, customers: DataFrame, lake: Lake, layer: str, table: str,
                           checkpoint: str, order_history: DataFrame | None = None) -> DataFrame:
    """Process every order that has arrived, then return the stored summary."""
    query = start_daily_sales_stream(orders, customers, lake, layer, table, checkpoint,
                                     order_history=order_history)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    lake.refresh(layer, table)
    return lake.read(layer, table)
