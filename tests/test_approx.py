"""Approximate reports stay within their stated accuracy of the exact answers."""

from shoplens import jobs
from shoplens.plans import approx, reports
from shoplens.sources.tables import ShopTables


def test_quintile_cut_points_and_monotonic_scores(spark, data_root):
    base = str(data_root / "sf0.01")
    got = approx.approx_monetary_quintiles(ShopTables(spark, base).orders, "2026-07-01").toPandas()
    got = got.sort_values(["monetary", "customer_id"]).reset_index(drop=True)
    assert got["m_score"].is_monotonic_increasing
    n = len(got)
    values = got["monetary"].astype(float).tolist()
    for score in range(2, 6):
        first = got.index[got["m_score"] >= score].min()
        cut = values[first - 1]  # the largest value not above the cut point
        ranks = [i + 1 for i, v in enumerate(values) if v == cut]
        target = (score - 1) * n / 5
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_buyers_per_city_within_five_percent(spark, data_root):
    base = str(data_root / "sf0.01")
    got = {r["city"]: r["buyers"] for r in jobs.approx_buyers_per_city(spark, base).collect()}
    exact = {r["city"]: r["buyers"] for r in jobs.city_revenue(spark, base).collect() if r["buyers"] > 0}
    assert set(got) == set(exact)
    for city, count in exact.items():
        assert abs(got[city] - count) <= 0.05 * count


def test_quintiles_on_tiny_inputs_stay_in_range(spark):
    import datetime as dt
    from decimal import Decimal

    from shoplens.sources.schemas import ORDERS

    for n in (1, 2, 3, 7):
        rows = [(i, i, dt.date(2026, 6, 1), Decimal(10 * i), "delivered") for i in range(1, n + 1)]
        got = approx.approx_monetary_quintiles(spark.createDataFrame(rows, ORDERS), "2026-07-01")
        scores = [r["m_score"] for r in got.orderBy("monetary").collect()]
        assert len(scores) == n
        assert scores == sorted(scores) and all(1 <= s <= 5 for s in scores)
