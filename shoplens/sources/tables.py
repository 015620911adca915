"""Reading the shop tables.

`ShopTables` reads each table once with its declared schema and offers two
views of it: `raw(name)`, every stored row, and `table(name)`, one row per key.

Extract rows that share a key are exact copies, so de-duplicating whole rows
(`distinct`) leaves exactly one row per key.  Unlike keeping the first row per key,
this lets filters on any column move below the shuffle and needs no sort.

Rows are first dealt by the column that they are usually joined on (`DEALT_BY`), in
which copies agree too.  So one shuffle serves the de-duplication and the join after
it, and a task that reads a file passes its rows on without holding them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.files import stored_bytes
from shoplens.session import size_shuffles
from shoplens.sources.schemas import TABLES

# Rows take about so many times their size in a Parquet file when they are shuffled.
SHUFFLED_TO_STORED = 4


# The column that each table's rows are joined on most.
DEALT_BY = {
    "shop_customers": "customer_id",
    "product_categories": "category_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "order_lines": "order_id",
    "lookup_responses": "term",
    "rfm_snapshots": "customer_id",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All stored rows of one shop table, read with its declared schema."""
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


class ShopTables:
    """Lazily read, de-duplicated shop tables under one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        if base_dir:
            # Order lines are by far the largest table.
            size_shuffles(spark, SHUFFLED_TO_STORED * stored_bytes(spark, table_path(base_dir, "order_lines")))

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def dealt(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """Every stored row, with equal values of the table's `DEALT_BY` column in one partition."""
        df = self.raw(name)
        return (df.select(*columns) if columns else df).repartition(DEALT_BY[name])

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """One row per key; with `columns` (which must include the key and `DEALT_BY`), only those columns.

        Projecting before de-duplicating is exact because copies agree in
        every column, and it lets the scan read, and the shuffle carry, only
        the columns a job uses.
        """
        return self.dealt(name, columns).distinct()

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def categories(self) -> DataFrame:
        # Promised unique on its key, and fixed in size.
        return self.raw("product_categories")

    @property
    def products(self) -> DataFrame:
        # Promised unique on its key.
        return self.raw("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def responses(self) -> DataFrame:
        # Every attempt is kept: several attempts per term are expected.
        return self.raw("lookup_responses")

    @property
    def scores(self) -> DataFrame:
        return self.raw("rfm_snapshots")


# Tables joined on order_id, and the key their prepared copies are bucketed by.
ORDER_KEYED = ("shop_orders", "order_lines")


def write_bucketed_copy(
    spark: SparkSession, base_dir: str, target_dir: str, database: str, buckets: int
) -> None:
    """Write de-duplicated orders and lines bucketed and sorted by order_id.

    Each table becomes a catalog table `database.<name>` stored under
    `target_dir/<name>`.  Jobs reading both through `ShopTables.from_catalog`
    then join orders to lines, and de-duplicate them, without a shuffle: the
    bucketing already places every order id in one known bucket of each
    table.  Run it once per load; the other tables are copied as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target_dir}'")
    source = ShopTables(spark, base_dir)
    for name in TABLES:
        writer = source.table(name).write.mode("overwrite").option(
            "path", os.path.join(target_dir, name)
        )
        if name in ORDER_KEYED:
            writer = writer.bucketBy(buckets, "order_id").sortBy("order_id")
        writer.saveAsTable(f"{database}.{name}")


class CatalogShopTables(ShopTables):
    """Shop tables read from a catalog database written by `write_bucketed_copy`.

    The prepared tables hold one row per key already; `table` still
    de-duplicates whole rows, which on a bucketed table needs no shuffle.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, base_dir="")
        self.database = database

    def raw(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def dealt(self, name: str, columns: list[str] | None = None) -> DataFrame:
        # Buckets keep the rows of an order together already.
        df = self.raw(name)
        return df.select(*columns) if columns else df


CATALOG_PREFIX = "catalog:"


def open_tables(spark: SparkSession, source: str) -> ShopTables:
    """Shop tables from a folder of Parquet files, or `catalog:<database>` for prepared tables."""
    if source.startswith(CATALOG_PREFIX):
        return CatalogShopTables(spark, source[len(CATALOG_PREFIX):])
    return ShopTables(spark, source)
