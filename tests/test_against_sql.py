"""Every query that has reference SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from oracle import PLANS_DIR, compare, reference_sql
from shoplens import jobs

NAMES = sorted(p.stem for p in PLANS_DIR.glob("*.sql"))
# Scales that tell the two quintile rules apart and exercise scoring at size.
RFM_NAMES = ["rfm_quantile", "rfm_ntile", "rfm_method_diff", "score_distribution", "rfm_leaderboard"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, data_root, name):
    base = str(data_root / "odd")
    assert compare(getattr(jobs, name)(spark, base), reference_sql(name), base) == []


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, data_root, name):
    base = str(data_root / "sf0.001")
    assert compare(getattr(jobs, name)(spark, base), reference_sql(name), base) == []
