"""RFM segment labels.

A customer's total score (3-15) maps to one of five marketing segments.  The
thresholds and labels below are the shop's own; they are defaults that a
caller can replace.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Lowest total score of each segment, best segment first, and the label of
# everything below the last threshold (a null score included).
SEGMENT_THRESHOLDS: tuple[tuple[int, str], ...] = (
    (13, "Champions"),
    (10, "Loyaux"),
    (7, "Potentiels"),
    (5, "A risque"),
)
FALLBACK_SEGMENT = "Inactifs"
SEGMENTS = tuple(label for _, label in SEGMENT_THRESHOLDS) + (FALLBACK_SEGMENT,)


def segment_label(
    score: Column | str,
    thresholds: tuple[tuple[int, str], ...] = SEGMENT_THRESHOLDS,
    fallback: str = FALLBACK_SEGMENT,
) -> Column:
    """CASE chain from a total score to its segment; null falls through."""
    col = F.col(score) if isinstance(score, str) else score
    expr = None
    for low, label in thresholds:
        expr = F.when(col >= low, label) if expr is None else expr.when(col >= low, label)
    return F.lit(fallback) if expr is None else expr.otherwise(fallback)


def register_segment_function(spark: SparkSession, name: str = "segment_for_score") -> None:
    """Publish the mapping as a SQL function for SQL users.

    A SQL function is inlined by the optimizer, so it stays inside generated
    code; no Python worker is involved.
    """
    cases = " ".join(f"WHEN score >= {low} THEN '{label}'" for low, label in SEGMENT_THRESHOLDS)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(score INT) RETURNS STRING "
        f"RETURN CASE {cases} ELSE '{FALLBACK_SEGMENT}' END"
    )
