"""Ready-to-run jobs: each reads the shop tables under `base_dir` and returns a DataFrame.

Every function here has the signature `(spark, base_dir, **parameters)` and
wires the table readers to one plan from `shoplens.plans`.  `base_dir` is a
folder of Parquet tables, or `catalog:<database>` for tables prepared by
`shoplens.sources.tables.write_bucketed_copy` (orders and lines bucketed by
order id, so their joins need no shuffle).  Parameters
default to the shop's reporting conventions: scores are computed for
`REPORT_DATE`, the day after the order extract closes.

Jobs that write tables (`cascade_delete`, `constraint_audit`,
`customer_anonymisation`, `order_total_refresh`, `product_enrichment_run`, `shop_database_build`)
write under a new folder of the shared checkpoint folder unless an output
folder is given.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.plans import accounts, approx, baskets, campaigns, dashboard, enrichment, forecast, history
from shoplens.plans import maintenance, preferences, quality, reports, rfm, snapshots
from shoplens.plans.snapshots import conform_scores, read_scores
from shoplens.session import work_dir
from shoplens.sources.schemas import ORDER_LINES
from shoplens.sources.tables import CATALOG_PREFIX, ShopTables, open_tables, table_path

# Scores and recency are computed as of the day after the order extract ends.
REPORT_DATE = "2026-07-01"
CORE_TABLES = maintenance.CORE_TABLES
AUDITED_TABLES = CORE_TABLES + ["rfm_snapshots"]


def _tables(spark: SparkSession, base_dir: str) -> ShopTables:
    return open_tables(spark, base_dir)


def _orders(t: ShopTables, *columns: str) -> DataFrame:
    """Orders with only the columns a job reads, one row per order."""
    return t.table("shop_orders", ["order_id", *columns])


def _people(t: ShopTables, *columns: str) -> DataFrame:
    """Customers with only the columns a job shows, one row per customer."""
    return t.table("shop_customers", ["customer_id", *columns])


def _raw(t: ShopTables, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in names}


def _unique(t: ShopTables, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: t.table(name) for name in names}


# ------------------------------------------------------------------ reports


def valid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.valid_orders(_tables(spark, base_dir).orders)


def delivered_orders(
    spark: SparkSession, base_dir: str, status: str = "delivered", min_amount: str = "50.00"
) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.delivered_orders(t.orders, _people(t, "last_name", "first_name"), status, min_amount)


def top_customers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    t = _tables(spark, base_dir)
    orders = _orders(t, "customer_id", "total_amount", "status")
    return reports.top_customers(orders, _people(t, "last_name", "first_name", "city"), k)


def repeat_customers(spark: SparkSession, base_dir: str, more_than: int = 3) -> DataFrame:
    t = _tables(spark, base_dir)
    orders = _orders(t, "customer_id", "total_amount", "status")
    return reports.repeat_customers(orders, _people(t, "last_name", "first_name"), more_than)


def city_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.city_product_sales(
        _orders(t, "customer_id", "status"), t.dealt("order_lines"), _people(t, "city"), t.products, t.categories
    )


def above_average_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    orders = _orders(t, "customer_id", "total_amount", "status")
    return reports.above_average_customers(orders, _people(t, "last_name", "first_name", "city"))


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.product_catalog(t.products, t.categories)


def category_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.category_revenue(t.orders, t.dealt("order_lines"), t.products, t.categories)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_revenue(_tables(spark, base_dir).orders)


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_breakdown(_orders(_tables(spark, base_dir), "total_amount", "status"))


def product_sales_rank(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.product_sales_rank(t.orders, t.dealt("order_lines"), t.products, k)


def customer_first_last_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_first_last_order(
        _orders(_tables(spark, base_dir), "customer_id", "order_date", "status")
    )


def city_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.city_revenue(_orders(t, "customer_id", "total_amount", "status"), _people(t, "city"))


# ---------------------------------------------------------------------- RFM


def rfm_quantile(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.rfm_quantile(_tables(spark, base_dir).orders, as_of)


def rfm_ntile(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    t = _tables(spark, base_dir)
    people = _people(t, "last_name", "first_name", "email", "city")
    return rfm.publish_rfm_view(rfm.rfm_ntile(t.orders, people, as_of))


def rfm_base(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    t = _tables(spark, base_dir)
    return rfm.rfm_base(t.orders, _people(t, "last_name", "first_name", "email"), as_of)


def rfm_leaderboard(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.rfm_leaderboard(rfm_ntile(spark, base_dir, as_of))


def rfm_segment_sizes(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.segment_sizes(rfm_ntile(spark, base_dir, as_of))


def rfm_method_diff(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.rfm_method_diff(_tables(spark, base_dir).orders, as_of)


def score_preview(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return rfm.score_preview(rfm_quantile(spark, base_dir), k)


def segment_revenue(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.segment_revenue(rfm_quantile(spark, base_dir, as_of))


def score_distribution(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    return rfm.score_distribution(
        rfm_quantile(spark, base_dir, as_of), rfm_ntile(spark, base_dir, as_of)
    )


def segment_city_mix(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    t = _tables(spark, base_dir)
    scores = rfm.rfm_quantile(t.orders, as_of)
    return rfm.segment_city_mix(scores, _people(t, "city"))


def surrogate_keys(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    t = _tables(spark, base_dir)
    return rfm.surrogate_keys(rfm.rfm_quantile(t.orders, as_of), t.scores)


# ---------------------------------------------------------------- dashboard


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    if base_dir.startswith(CATALOG_PREFIX):
        return conform_scores(_tables(spark, base_dir).scores)
    return read_scores(spark, table_path(base_dir, "rfm_snapshots"))


def snapshot_read(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scores(spark, base_dir)


def filter_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.filter_options(_scores(spark, base_dir))


def filtered_scores(
    spark: SparkSession,
    base_dir: str,
    segments: Sequence[str] | None = ("Champions", "Loyaux"),
    recency_range: Sequence[int] | None = (0, 180),
) -> DataFrame:
    return dashboard.filtered_scores(_scores(spark, base_dir), segments, recency_range)


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.scatter_points(_scores(spark, base_dir))


def segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_counts(_scores(spark, base_dir))


def filtered_segment_counts(
    spark: SparkSession,
    base_dir: str,
    segments: Sequence[str] | None = ("Potentiels", "A risque", "Inactifs"),
    recency_range: Sequence[int] | None = (30, 400),
) -> DataFrame:
    chosen = dashboard.filtered_scores(_scores(spark, base_dir), segments, recency_range)
    return dashboard.segment_counts(chosen)


def monetary_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    return dashboard.monetary_histogram(_scores(spark, base_dir), bins)


def rf_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.rf_heatmap(_scores(spark, base_dir))


def dashboard_refresh(
    spark: SparkSession,
    base_dir: str,
    segments: Sequence[str] | None = None,
    recency_range: Sequence[int] | None = None,
) -> DataFrame:
    return dashboard.dashboard_refresh(_scores(spark, base_dir), segments, recency_range).summary()


def segment_migration(
    spark: SparkSession, base_dir: str, from_date: str = "2026-05-01", to_date: str = "2026-06-01"
) -> DataFrame:
    return dashboard.segment_migration(_scores(spark, base_dir), from_date, to_date)


def segment_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_trend(_scores(spark, base_dir))


def segment_label_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.segment_label_check(_scores(spark, base_dir))


def approx_monetary_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.approx_monetary_percentiles(_scores(spark, base_dir))


def approx_monetary_quintiles(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE
) -> DataFrame:
    return approx.approx_monetary_quintiles(_tables(spark, base_dir).orders, as_of)


def approx_buyers_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return approx.approx_buyers_per_city(t.orders, _people(t, "city"))


# --------------------------------------------------------------- enrichment


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment.search_terms(product_catalog(spark, base_dir))


def parse_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment.parse_responses(_tables(spark, base_dir).responses)


def enriched_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return enrichment.enriched_products(t.products, t.categories, t.responses)


def brand_grade_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrichment.brand_grade_coverage(enriched_products(spark, base_dir))


def graded_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return enrichment.graded_product_sales(
        t.orders, t.dealt("order_lines"), enriched_products(spark, base_dir)
    )


def product_enrichment_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    out = out_dir or work_dir(spark, "enrichment")
    return enrichment.run_product_enrichment(
        t.products, t.categories, t.responses, f"{out}/lookup_responses", f"{out}/enriched_products"
    )


def run_summary(spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE) -> DataFrame:
    """Counts the daily run reports: valid orders, catalog, graded products, scored buyers."""
    t = _tables(spark, base_dir)
    enriched = enrichment.enriched_products(t.products, t.categories, t.responses)
    scored = rfm.rfm_quantile(t.orders, as_of)
    return spark.range(1).select(
        reports.valid_orders(t.orders).select(F.count(F.lit(1))).scalar().alias("valid_order_count"),
        reports.product_catalog(t.products, t.categories)
        .select(F.count(F.lit(1)))
        .scalar()
        .alias("product_count"),
        enriched.select(F.count("nutriscore")).scalar().alias("graded_count"),
        scored.select(F.count(F.lit(1))).scalar().alias("scored_count"),
    )


# -------------------------------------------------------------- maintenance


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return maintenance.order_totals(t.orders, t.dealt("order_lines"))


def order_total_refresh(spark: SparkSession, base_dir: str, target_path: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    target = target_path or work_dir(spark, "shop_orders")
    return maintenance.refresh_order_totals(t.orders, t.dealt("order_lines"), target)


def total_mismatch_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.total_mismatch_audit(t.orders, t.dealt("order_lines"))


def cascade_delete(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete every cancelled order with its lines; returns the surviving lines.

    The order and line tables without the deleted rows are written to
    `out_dir/shop_orders` and `out_dir/order_lines`.
    """
    t = _tables(spark, base_dir)
    deleted = maintenance.cancelled_order_keys(t.orders)
    result = maintenance.cascade_delete(t.orders, t.lines, deleted)
    out = out_dir or work_dir(spark, "cascade-delete")
    result.orders.write.mode("overwrite").parquet(f"{out}/shop_orders")
    result.lines.write.mode("overwrite").parquet(f"{out}/order_lines")
    lines = spark.read.schema(ORDER_LINES).parquet(f"{out}/order_lines")
    return lines.select("line_id", "order_id", "product_id", "quantity", "unit_price")


def blocked_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deletion requests for products out of stock that order lines still use."""
    t = _tables(spark, base_dir)
    return maintenance.blocked_deletes(maintenance.zero_stock_products(t.products), t.raw("order_lines"))


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return maintenance.table_counts(_raw(t, CORE_TABLES), CORE_TABLES)


def shop_database_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return maintenance.build_shop_database(_raw(t, CORE_TABLES), out_dir or work_dir(spark, "shop-db"))


# ------------------------------------------------------------------- audits


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_audit(_unique(_tables(spark, base_dir), CORE_TABLES))


def duplicate_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return quality.duplicate_key_audit(_raw(t, AUDITED_TABLES), _unique(t, AUDITED_TABLES))


def range_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.range_audit(_unique(_tables(spark, base_dir), CORE_TABLES))


def domain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.domain_audit(_unique(_tables(spark, base_dir), CORE_TABLES))


def orphan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_audit(_unique(_tables(spark, base_dir), AUDITED_TABLES))


def constraint_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    out = out_dir or work_dir(spark, "constraint-audit")
    return quality.constraint_audit(
        _raw(t, AUDITED_TABLES), _unique(t, AUDITED_TABLES), f"{out}/report", f"{out}/quarantine"
    )


# ------------------------------------------------------------ added reports


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.cohort_revenue(t.orders, _people(t, "signup_date"))


def basket_size_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.basket_size_trend(t.orders, t.dealt("order_lines"))


def brand_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return reports.brand_revenue(_orders(t, "customer_id", "status"), t.dealt("order_lines"), t.products)


def win_back_candidates(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE, min_days: int = 90
) -> DataFrame:
    t = _tables(spark, base_dir)
    people = _people(t, "last_name", "first_name", "email")
    return dashboard.win_back_candidates(_scores(spark, base_dir), t.orders, people, as_of, min_days)


def segment_downgrades(
    spark: SparkSession, base_dir: str, from_date: str = "2026-05-01", to_date: str = "2026-06-01"
) -> DataFrame:
    return dashboard.segment_downgrades(_scores(spark, base_dir), from_date, to_date)


def daily_run(
    spark: SparkSession,
    base_dir: str,
    table_path: str,
    as_of: str | _dt.date | None = None,
    enrich: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole daily run: optional enrichment branch, scoring and the score-table load.

    Returns one row with the counts the run reports: valid orders read,
    catalog products, graded products (null without enrichment) and scored
    customers.  Scoring never reads the enrichment, so the two branches are
    independent.
    """
    t = _tables(spark, base_dir)
    graded = None
    if enrich:
        counts = product_enrichment_run(spark, base_dir, out_dir).collect()[0]
        graded = int(counts["graded_count"])
    run = snapshots.rfm_daily_run(spark, t.orders, table_path, as_of)
    valid = reports.valid_orders(t.orders).count()
    catalog = reports.product_catalog(t.products, t.categories).count()
    return spark.createDataFrame(
        [(valid, catalog, graded, run.scored_count)],
        "valid_order_count bigint, product_count bigint, graded_count bigint, scored_count bigint",
    )


# ------------------------------------------- history, baskets and accounts


def rfm_history_backfill(
    spark: SparkSession,
    base_dir: str,
    first: str = "2023-02-01",
    last: str = REPORT_DATE,
    table_path: str | None = None,
) -> DataFrame:
    """Scores at every month start, written to a history table."""
    orders = _orders(_tables(spark, base_dir), "customer_id", "order_date", "total_amount", "status")
    dates = history.month_starts(first, last)
    return history.backfill_history(orders, dates, table_path or work_dir(spark, "score-history"))


def bought_together(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = _tables(spark, base_dir)
    return baskets.bought_together(_orders(t, "status"), t.dealt("order_lines"), t.products, k)


def account_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, base_dir)
    return accounts.merge_accounts(t.orders, _people(t, "email"), out_dir or work_dir(spark, "account-merge"))


def deletion_requests(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete customers without a valid order and all categories, as far as nothing refers to them."""
    t = _tables(spark, base_dir)
    tables = _unique(t, ["shop_customers", "shop_orders"]) | _raw(
        t, ["product_categories", "shop_products", "rfm_snapshots"]
    )
    requested = {
        "shop_customers": accounts.without_valid_order(_people(t), _orders(t, "customer_id", "status")),
        "product_categories": t.categories.select("category_id"),
    }
    return accounts.delete_unreferenced(tables, requested, out_dir or work_dir(spark, "deletions"))


def customer_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return preferences.customer_preferences(
        _people(t), _orders(t, "customer_id", "status"), t.dealt("order_lines"), t.products, t.categories
    )


def reorder_forecast(spark: SparkSession, base_dir: str, as_of: str | _dt.date = "2026-04-01") -> DataFrame:
    return forecast.reorder_forecast(
        _orders(_tables(spark, base_dir), "customer_id", "order_date", "status"), as_of
    )


def product_recommendations(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    t = _tables(spark, base_dir)
    return baskets.product_recommendations(
        _orders(t, "customer_id", "status"), t.dealt("order_lines"), t.products, k
    )


# ------------------------------------------------- campaigns, personal data


def campaign_control_group(
    spark: SparkSession, base_dir: str, as_of: str | _dt.date = REPORT_DATE, seed: int = 1
) -> DataFrame:
    return campaigns.control_group(rfm_quantile(spark, base_dir, as_of), seed)


def customer_anonymisation(
    spark: SparkSession, base_dir: str, keep_from: str | _dt.date = "2023-07-01", target_path: str | None = None
) -> DataFrame:
    t = _tables(spark, base_dir)
    target = target_path or work_dir(spark, "shop_customers")
    return campaigns.anonymise_customers(t.customers, t.raw("shop_orders"), keep_from, target)


def decimal_range_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    lines = t.table("order_lines", ["line_id", "order_id", "quantity", "unit_price"])
    return quality.decimal_range_audit(_orders(t, "customer_id", "total_amount", "status"), lines)
