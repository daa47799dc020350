"""Silver models: cleaned and joined copies of the bronze tables.

Each model is a function of DataFrames. The models keep the bronze log's
semantics: every bronze version takes part, and the joins read bronze tables
(not other silver tables), so a customer dropped from silver_customers still
matches its orders in silver_orders.

Joins are plain inner equi-joins; Spark chooses broadcast (below its
size-checked threshold) or sort-merge, and AQE splits a skewed key such as a
marketplace customer with a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean_text, code_points

MIN_EMAIL_LENGTH = 6  # the raw, untrimmed email must exceed five code points


def usable_email(email: str = "email"):
    """Email present and longer than five code points before any trimming."""
    return F.col(email).isNotNull() & (code_points(email) >= MIN_EMAIL_LENGTH)


def silver_customers(customers: DataFrame) -> DataFrame:
    """Customers with a usable email, name and email trimmed and lower-cased, rows
    that become equal removed (NULLs compare equal). The load stamp is ignored,
    so repeated loads collapse while distinct versions stay."""
    return (
        customers.where(usable_email())
        .select(
            "customer_id",
            clean_text("name").alias("cleaned_name"),
            clean_text("email").alias("cleaned_email"),
            "created_at",
            "updated_at",
        )
        .distinct()
    )


def silver_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a positive amount, paired with every bronze customer row of the
    same customer_id and that row's raw name. Repeats multiply and are kept."""
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    return (
        orders.where(F.col("amount") > 0)
        .join(names, "customer_id", "inner")
        .select("order_id", "customer_id", "customer_name", "order_date", "amount", "created_at", "updated_at")
    )


def silver_products(products: DataFrame) -> DataFrame:
    """Products with a positive price, the name trimmed and lower-cased, the
    description raw, rows that become equal removed."""
    return (
        products.where(F.col("price") > 0)
        .select(
            "product_id",
            clean_text("name").alias("cleaned_name"),
            "description",
            "price",
            "created_at",
            "updated_at",
        )
        .distinct()
    )


def silver_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items with a positive quantity, paired with every bronze row of their order
    (for the customer) and of their product (raw name and price); the line cost
    is quantity times price, exact. Orders and products are not filtered."""
    order_customer = orders.select("order_id", "customer_id")
    product_price = products.select("product_id", F.col("name").alias("product_name"), "price")
    return (
        items.where(F.col("quantity") > 0)
        .join(order_customer, "order_id", "inner")
        .join(product_price, "product_id", "inner")
        .select(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "product_name",
            "quantity",
            (F.col("quantity") * F.col("price")).alias("total_item_cost"),
            "created_at",
            "updated_at",
        )
    )


def build_silver(customers: DataFrame, products: DataFrame, orders: DataFrame,
                 items: DataFrame) -> dict[str, DataFrame]:
    """The four silver models over the four bronze tables, in build order."""
    return {
        "silver_customers": silver_customers(customers),
        "silver_orders": silver_orders(orders, customers),
        "silver_products": silver_products(products),
        "silver_order_items": silver_order_items(items, orders, products),
    }


# Reference statements of the silver models over the bronze tables, in DuckDB.
# Text cleaning spells out the white-space set of strip_whitespace and the full
# Unicode lower-casing ('İ' -> 'i' + U+0307, word-final 'Σ' -> 'ς').
WHITESPACE_CLASS_SQL = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]"
)
LOWER_SQL = "lower(regexp_replace(regexp_replace({c}, 'İ', 'i' || chr(775), 'g'), '(\\pL)Σ($|[^\\pL])', '\\1ς\\2', 'g'))"
STRIP_SQL = "regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def strip_sql(column: str) -> str:
    """DuckDB expression for strip_whitespace (reference statements only)."""
    return STRIP_SQL.format(c=column, ws=WHITESPACE_CLASS_SQL)


def lower_sql(column: str) -> str:
    """DuckDB expression for unicode_lower (reference statements only)."""
    return LOWER_SQL.format(c=column)


def clean_text_sql(column: str) -> str:
    """DuckDB expression for clean_text (reference statements only)."""
    return lower_sql(strip_sql(column))


SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT customer_id, {clean_text_sql('name')} AS cleaned_name,
       {clean_text_sql('email')} AS cleaned_email, created_at, updated_at
FROM bronze_customers
WHERE email IS NOT NULL AND length(email) > 5
"""

SILVER_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.name AS customer_name, o.order_date, o.amount, o.created_at, o.updated_at
FROM bronze_orders o JOIN bronze_customers c ON o.customer_id = c.customer_id
WHERE o.amount > 0
"""

SILVER_PRODUCTS_SQL = f"""
SELECT DISTINCT product_id, {clean_text_sql('name')} AS cleaned_name, description, price, created_at, updated_at
FROM bronze_products
WHERE price > 0
"""

SILVER_ORDER_ITEMS_SQL = """
SELECT oi.order_item_id, oi.order_id, o.customer_id, p.product_id, p.name AS product_name, oi.quantity,
       CAST(oi.quantity * p.price AS DECIMAL(21,2)) AS total_item_cost, oi.created_at, oi.updated_at
FROM bronze_order_items oi
JOIN bronze_orders o ON oi.order_id = o.order_id
JOIN bronze_products p ON oi.product_id = p.product_id
WHERE oi.quantity > 0
"""
