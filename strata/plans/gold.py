"""Gold models: reporting aggregates over the silver tables.

The models are defined over pairs of silver rows (a customer version times an
order row), but never build those pairs. Each side is aggregated on the join
key first, which Spark does map-side (partial aggregation), and the one-row-
per-key results are joined and multiplied back:

    sum over pairs of amount = (number of matching customer rows) x (sum of amounts)

So a key that holds a large share of the rows (a marketplace customer, a hot
product) costs no more than any other key, and no shuffle carries the pair
product. The ``*_from_bronze`` variants apply the same algebra one level lower,
so gold can also be computed straight from bronze without materialising the
silver joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_mean
from strata.plans.silver import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL, SILVER_ORDER_ITEMS_SQL, \
    SILVER_PRODUCTS_SQL, silver_customers, silver_products

LTV_COLUMNS = ("customer_id", "customer_name", "total_spent", "total_orders", "first_order_date",
               "most_recent_order_date")
PRODUCT_SALES_COLUMNS = ("product_id", "product_name", "total_quantity_sold", "total_revenue")
DAILY_SALES_COLUMNS = ("order_date", "total_orders", "total_sales", "avg_order_value")


# ---- per-key totals of the silver fact tables -----------------------------------

def customer_order_totals(silver_orders: DataFrame) -> DataFrame:
    """Per customer_id of silver_orders: amount sum, order count, first and last date."""
    return silver_orders.groupBy("customer_id").agg(
        F.sum("amount").alias("amount_sum"),
        F.count("order_id").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def _customer_row_counts(customers: DataFrame) -> DataFrame:
    """Number of bronze customer rows per customer_id: how often each order repeats in silver_orders."""
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("copies"))


def customer_order_totals_from_bronze(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """customer_order_totals(silver_orders(orders, customers)) without the pair join."""
    per_customer = orders.where(F.col("amount") > 0).groupBy("customer_id").agg(
        F.sum("amount").alias("amount_sum"),
        F.count("order_id").alias("order_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_customer.join(_customer_row_counts(customers), "customer_id", "inner").select(
        "customer_id",
        (F.col("amount_sum") * F.col("copies")).alias("amount_sum"),
        (F.col("order_count") * F.col("copies")).alias("order_count"),
        "first_date",
        "last_date",
    )


def product_item_totals(silver_order_items: DataFrame) -> DataFrame:
    """Per product_id of silver_order_items: quantity sum and sum of non-NULL costs."""
    return silver_order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity_sum"),
        F.sum("total_item_cost").alias("cost_sum"),
    )


def product_item_totals_from_bronze(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """product_item_totals(silver_order_items(items, orders, products)) without the pair joins.

    An item row pairs with every bronze row of its order (``order_copies``) and
    of its product. Its quantity is thus counted order_copies x product-rows
    times, and its cost adds quantity x order_copies x (sum of the product rows'
    non-NULL prices).
    """
    order_copies = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_copies"))
    weighted = (
        items.where(F.col("quantity") > 0)
        .join(order_copies, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity") * F.col("order_copies")).alias("weighted_quantity"))
    )
    product_rows = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("product_copies"),
        F.sum("price").alias("price_sum"),
    )
    return weighted.join(product_rows, "product_id", "inner").select(
        "product_id",
        (F.col("weighted_quantity") * F.col("product_copies")).alias("quantity_sum"),
        (F.col("weighted_quantity") * F.col("price_sum")).alias("cost_sum"),
    )


# ---- the gold models ------------------------------------------------------------

def customer_ltv(silver_customers_df: DataFrame, order_totals: DataFrame) -> DataFrame:
    """Lifetime value per (customer_id, cleaned_name) from per-customer order totals."""
    versions = silver_customers_df.groupBy("customer_id", "cleaned_name").agg(F.count(F.lit(1)).alias("versions"))
    return versions.join(order_totals, "customer_id", "inner").select(
        "customer_id",
        F.col("cleaned_name").alias("customer_name"),
        (F.col("amount_sum") * F.col("versions")).cast("decimal(20,2)").alias("total_spent"),
        (F.col("order_count") * F.col("versions")).cast("bigint").alias("total_orders"),
        F.col("first_date").alias("first_order_date"),
        F.col("last_date").alias("most_recent_order_date"),
    )


def gold_customer_ltv(silver_customers_df: DataFrame, silver_orders_df: DataFrame) -> DataFrame:
    """Total spend, order count and first and latest order date per cleaned customer.

    Every pair of a silver customer row and a silver order row of the same
    customer counts; customers without orders are absent."""
    return customer_ltv(silver_customers_df, customer_order_totals(silver_orders_df))


def gold_customer_ltv_from_bronze(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """gold_customer_ltv over the silver models of bronze customers and orders.

    Customers are hash-partitioned on customer_id once: the distinct of
    silver_customers, the count per (customer_id, cleaned_name) and the final
    join all group on keys that include customer_id, so they reuse that
    partitioning instead of shuffling again. A customer's rows are its versions,
    at most a few per load, so no partition grows with a hot key.
    """
    by_customer = customers.repartition("customer_id")
    return customer_ltv(silver_customers(by_customer), customer_order_totals_from_bronze(orders, customers))


def product_sales(silver_products_df: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Units and revenue per (product_id, cleaned_name) from per-product item totals."""
    versions = silver_products_df.groupBy("product_id", "cleaned_name").agg(F.count(F.lit(1)).alias("versions"))
    return versions.join(item_totals, "product_id", "inner").select(
        "product_id",
        F.col("cleaned_name").alias("product_name"),
        (F.col("quantity_sum") * F.col("versions")).cast("bigint").alias("total_quantity_sold"),
        (F.col("cost_sum") * F.col("versions")).cast("decimal(31,2)").alias("total_revenue"),
    )


def gold_product_sales(silver_products_df: DataFrame, silver_order_items_df: DataFrame) -> DataFrame:
    """Units sold and revenue per cleaned product; unsold products are absent."""
    return product_sales(silver_products_df, product_item_totals(silver_order_items_df))


def gold_product_sales_from_bronze(products: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """gold_product_sales over the silver models of bronze products, orders and items.

    Products are hash-partitioned on product_id once, so the distinct, the count
    per (product_id, cleaned_name) and the final join reuse that partitioning.
    """
    by_product = products.repartition("product_id")
    return product_sales(silver_products(by_product), product_item_totals_from_bronze(items, orders, products))


def daily_sales(per_date: DataFrame) -> DataFrame:
    """Final daily report from per-date (order_count, amount_sum)."""
    return per_date.select(
        "order_date",
        F.col("order_count").cast("bigint").alias("total_orders"),
        F.col("amount_sum").cast("decimal(20,2)").alias("total_sales"),
        exact_mean(F.col("amount_sum"), F.col("order_count")).alias("avg_order_value"),
    )


def gold_daily_sales_summary(silver_orders_df: DataFrame) -> DataFrame:
    """Order count, total and exact mean order value per order date (NULL dates form one group)."""
    per_date = silver_orders_df.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"), F.sum("amount").alias("amount_sum"))
    return daily_sales(per_date)


def daily_totals_from_bronze(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order_date (order_count, amount_sum) of silver_orders(orders, customers).

    Orders are summed by customer and date before they meet the customer's number of
    rows, so a customer with very many orders sends one row per date to the join."""
    per_customer = orders.where(F.col("amount") > 0).groupBy("customer_id", "order_date").agg(
        F.count("order_id").alias("orders"), F.sum("amount").alias("amount"))
    return per_customer.join(_customer_row_counts(customers), "customer_id", "inner").groupBy("order_date").agg(
        F.sum(F.col("orders") * F.col("copies")).alias("order_count"),
        F.sum(F.col("amount") * F.col("copies")).alias("amount_sum"),
    )


def gold_daily_sales_from_bronze(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """gold_daily_sales_summary over silver_orders of bronze orders and customers."""
    return daily_sales(daily_totals_from_bronze(orders, customers))


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold models over the (stored) silver tables, in build order."""
    return {
        "gold_customer_ltv": gold_customer_ltv(silver["silver_customers"], silver["silver_orders"]),
        "gold_product_sales": gold_product_sales(silver["silver_products"], silver["silver_order_items"]),
        "gold_daily_sales_summary": gold_daily_sales_summary(silver["silver_orders"]),
    }


# Reference statements over the bronze tables, in DuckDB: the plain pair joins.
# The exact mean works in integer cents: (2|c| + n) div 2n, sign restored.
EXACT_MEAN_SQL = (
    "CAST(sign(CAST({s} * 100 AS HUGEINT)) * ((2 * abs(CAST({s} * 100 AS HUGEINT)) + {n}) // (2 * {n})) "
    "/ 100 AS DECIMAL(10,2))"
)

GOLD_CUSTOMER_LTV_SQL = f"""
WITH sc AS ({SILVER_CUSTOMERS_SQL}), so AS ({SILVER_ORDERS_SQL})
SELECT c.customer_id, c.cleaned_name AS customer_name, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS total_spent,
       COUNT(o.order_id) AS total_orders, MIN(o.order_date) AS first_order_date,
       MAX(o.order_date) AS most_recent_order_date
FROM sc c JOIN so o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, c.cleaned_name
"""

GOLD_PRODUCT_SALES_SQL = f"""
WITH sp AS ({SILVER_PRODUCTS_SQL}), soi AS ({SILVER_ORDER_ITEMS_SQL})
SELECT p.product_id, p.cleaned_name AS product_name, SUM(oi.quantity) AS total_quantity_sold,
       CAST(SUM(oi.total_item_cost) AS DECIMAL(31,2)) AS total_revenue
FROM sp p JOIN soi oi ON p.product_id = oi.product_id
GROUP BY p.product_id, p.cleaned_name
"""

DAILY_SALES_SQL_TEMPLATE = """
WITH so AS ({silver_orders})
SELECT order_date, COUNT(order_id) AS total_orders, CAST(SUM(amount) AS DECIMAL(20,2)) AS total_sales,
       {mean} AS avg_order_value
FROM so GROUP BY order_date
"""

GOLD_DAILY_SALES_SUMMARY_SQL = DAILY_SALES_SQL_TEMPLATE.format(
    silver_orders=SILVER_ORDERS_SQL, mean=EXACT_MEAN_SQL.format(s="SUM(amount)", n="COUNT(order_id)"))
