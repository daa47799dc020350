"""Reports on persons, prices and baskets, over the current versions of the bronze tables.

Each takes bronze DataFrames. Unlike the gold tables, they count every order and item once,
however often bronze repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.components import connected_components, star_links
from strata.operators.history import value_at, value_history
from strata.operators.joins import restrict_to_keys
from strata.operators.pairs import count_pairs
from strata.operators.versions import latest_version
from strata.plans.silver import SILVER_CUSTOMERS_SQL, silver_customers, silver_order_items
from strata.schemas import STAMP_COLUMN


def product_sales_at_sale_price(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product, each item at the price in force when it was created.

    An item older than the product's first load, or without a time, gets the first price.
    A price that is missing, zero or negative at that time leaves the item out. Items are
    joined with one row per product, which holds its changes of price; Spark splits the items
    of a hot product over several tasks, and their sums are combined before the shuffle.
    """
    sold = restrict_to_keys(latest_version(items, "order_item_id").where("quantity > 0"), orders, "order_id")
    prices = value_history(products, "product_id", "price", STAMP_COLUMN)
    priced = (sold.select("product_id", "quantity", F.col("created_at").cast("timestamp").alias("at")).join(prices, "product_id")
              .select("product_id", "quantity", value_at(F.col("history"), F.col("at")).alias("price")).where("price > 0"))
    return priced.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)").alias("total_revenue"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"))


def persons(customers: DataFrame) -> DataFrame:
    """Each customer_id with its person_id, the smallest customer_id of the same person.

    Accounts belong to one person if any of their versions share a cleaned email, directly or
    over other accounts. Empty emails link nobody.
    """
    emails = silver_customers(customers).where("cleaned_email <> ''").select("customer_id", "cleaned_email").distinct()
    linked = connected_components(star_links(emails, "cleaned_email", "customer_id"))
    accounts = customers.where("customer_id is not null").select("customer_id").distinct()
    return (accounts.join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
            .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))


def unified_customer_ltv(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Lifetime value per person, all accounts taken together; persons without a valid order are absent."""
    per_account = latest_version(orders, "order_id").where("amount > 0").groupBy("customer_id").agg(
        F.sum("amount").alias("spent"), F.count("*").alias("orders"), F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    return (persons(customers).join(per_account, "customer_id", "left").groupBy("person_id").agg(
        F.count("*").alias("account_count"), F.sum("spent").cast("decimal(20,2)").alias("total_spent"), F.sum("orders").alias("total_orders"),
        F.min("first").alias("first_order_date"), F.max("last").alias("most_recent_order_date")).where("total_orders > 0"))


def products_bought_together(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """For each two products that share an order: how many orders hold both, and how many each."""
    bought = silver_order_items(latest_version(items, "order_item_id"), latest_version(orders, "order_id"),
                                latest_version(products, "product_id")).select("order_id", "product_id").distinct()
    held = bought.groupBy("product_id").agg(F.count("*").alias("orders"))
    side = lambda name: held.select(F.col("product_id").alias(f"product_{name}"), F.col("orders").alias(f"orders_{name}"))
    pairs = count_pairs(bought, "order_id", "product_id").toDF("product_a", "product_b", "orders_together")
    return (pairs.join(side("a"), "product_a").join(side("b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b"))


# ---- reference statements (DuckDB) ---------------------------------------------------

def _latest_sql(table: str, key: str) -> str:
    return (f"(SELECT DISTINCT ON ({key}) * FROM bronze_{table} "
            f"ORDER BY {key}, updated_at DESC NULLS LAST, ingestion_timestamp DESC)")


PRODUCT_SALES_AT_SALE_PRICE_SQL = f"""
WITH prices AS (SELECT DISTINCT product_id, price, ingestion_timestamp AT TIME ZONE 'UTC' AS since FROM bronze_products),
sold AS (SELECT * FROM {_latest_sql('order_items', 'order_item_id')}
         WHERE quantity > 0 AND order_id IN (SELECT order_id FROM bronze_orders)),
priced AS (SELECT i.product_id, i.quantity, p.price FROM sold i JOIN prices p ON i.product_id = p.product_id
           AND p.since = coalesce((SELECT max(q.since) FROM prices q WHERE q.product_id = i.product_id AND q.since <= i.created_at),
                                  (SELECT min(q.since) FROM prices q WHERE q.product_id = i.product_id)))
SELECT product_id, sum(quantity) AS total_quantity_sold, CAST(sum(quantity * price) AS DECIMAL(31,2)) AS total_revenue,
       min(price) AS lowest_price, max(price) AS highest_price
FROM priced WHERE price > 0 GROUP BY product_id
"""

UNIFIED_CUSTOMER_LTV_SQL = f"""
WITH RECURSIVE emails AS (SELECT DISTINCT customer_id, cleaned_email FROM ({SILVER_CUSTOMERS_SQL}) WHERE cleaned_email <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM emails a JOIN emails b USING (cleaned_email)),
reached AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM bronze_customers
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
persons AS (SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a),
accounts AS (SELECT person_id, count(*) AS account_count FROM persons GROUP BY person_id)
SELECT person_id, any_value(account_count) AS account_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent,
       count(*) AS total_orders, min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date
FROM {_latest_sql('orders', 'order_id')} o JOIN persons USING (customer_id) JOIN accounts USING (person_id)
WHERE amount > 0 GROUP BY person_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT i.order_id, i.product_id FROM {_latest_sql('order_items', 'order_item_id')} i
                WHERE quantity > 0 AND order_id IN (SELECT order_id FROM bronze_orders)
                AND product_id IN (SELECT product_id FROM bronze_products)),
held AS (SELECT product_id, count(*) AS orders FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(ha.orders) AS orders_a, any_value(hb.orders) AS orders_b
FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id JOIN held hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
