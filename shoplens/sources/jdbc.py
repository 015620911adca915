"""The shop's relational database as a source and a sink, over JDBC.

Reads are split over key ranges so that each Spark task reads its own slice
of the table in parallel; the bounds come from one small MIN/MAX query
unless given.  Spark's JDBC writer only inserts, so the score load stages
the day's rows in a table of their own and then merges them into the score
table with one insert-or-update statement run by the caller's database
client.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Queries of the shop's extract step: valid orders, and products with their
# category name.
VALID_ORDERS_QUERY = (
    "SELECT order_id, customer_id, order_date, total_amount, status "
    "FROM shop_orders WHERE status <> 'cancelled'"
)
PRODUCTS_QUERY = (
    "SELECT p.product_id, p.name, p.brand, p.price, c.name AS category "
    "FROM shop_products p JOIN product_categories c ON c.category_id = p.category_id"
)

SCORE_COLUMNS = (
    "customer_id",
    "snapshot_date",
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score",
    "segment",
)


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    num_partitions: int,
    properties: Mapping[str, str],
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Rows of `query`, read by `num_partitions` tasks over ranges of `partition_column`."""
    table = f"({query}) shop_extract"
    if bounds is None:
        limits = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=dict(properties),
        ).first()
        bounds = (int(limits["lo"] or 0), int(limits["hi"] or 0))
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=bounds[0],
        upperBound=bounds[1] + 1,
        numPartitions=num_partitions,
        properties=dict(properties),
    )


def extract_orders(spark: SparkSession, url: str, properties: Mapping[str, str], num_partitions: int = 8) -> DataFrame:
    return read_query(spark, url, VALID_ORDERS_QUERY, "order_id", num_partitions, properties)


def extract_products(spark: SparkSession, url: str, properties: Mapping[str, str], num_partitions: int = 8) -> DataFrame:
    return read_query(spark, url, PRODUCTS_QUERY, "product_id", num_partitions, properties)


def score_upsert_statement(score_table: str, staging_table: str) -> str:
    """Insert-or-update on (customer_id, snapshot_date), keeping the row id of matches."""
    cols = ", ".join(SCORE_COLUMNS)
    updates = ", ".join(f"{c} = VALUES({c})" for c in SCORE_COLUMNS[2:])
    return (
        f"INSERT INTO {score_table} ({cols}) SELECT {cols} FROM {staging_table} "
        f"ON DUPLICATE KEY UPDATE {updates}"
    )


def load_scores(
    scores: DataFrame,
    url: str,
    properties: Mapping[str, str],
    execute: Callable[[str], None],
    score_table: str = "rfm_results",
    staging_table: str = "rfm_results_staging",
) -> None:
    """Stage the day's scores over JDBC, then merge them with one statement.

    `execute` runs a SQL statement on the database (the caller's client).
    Re-running the load merges the same rows again and changes nothing.
    """
    scores.select(*SCORE_COLUMNS).write.jdbc(
        url, staging_table, mode="overwrite", properties=dict(properties)
    )
    execute(score_upsert_statement(score_table, staging_table))
