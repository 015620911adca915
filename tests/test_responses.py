"""Parsing stored search-service responses.

All response bodies here are made up for the test.
"""

import datetime as dt

from shoplens.functions.text import search_term
from shoplens.plans.enrichment import parse_responses
from shoplens.sources.schemas import LOOKUP_RESPONSES

T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def parse(spark, rows):
    df = spark.createDataFrame(rows, LOOKUP_RESPONSES)
    return {r["term"]: (r["http_status"], r["nutriscore"], r["ecoscore"], r["match_count"])
            for r in parse_responses(df).collect()}


def test_failures_give_no_grades_and_zero_count(spark):
    got = parse(spark, [
        ("timeout", None, None, T0),
        ("server", 500, '{"count": 4, "products": [{"nutriscore_grade": "a"}]}', T0),
        ("truncated", 200, '{"count": 3, "produc', T0),
        ("html", 200, "<html><body>busy</body></html>", T0),
        ("array", 200, "[]", T0),
    ])
    assert got == {
        "timeout": (None, None, None, 0),
        "server": (500, None, None, 0),
        "truncated": (200, None, None, 0),
        "html": (200, None, None, 0),
        "array": (200, None, None, 0),
    }


def test_success_cases(spark):
    got = parse(spark, [
        ("two", 200, '{"count": 9, "products": [{"nutriscore_grade": "b", "ecoscore_grade": "c"},'
                     ' {"nutriscore_grade": "e", "ecoscore_grade": "e"}]}', T0),
        ("no_eco", 200, '{"count": 2, "products": [{"nutriscore_grade": "d"}]}', T0),
        ("empty", 200, '{"count": 7, "products": []}', T0),
        ("null_list", 200, '{"count": 7, "products": null}', T0),
        ("text_count", 201, '{"count": "7", "products": [{"nutriscore_grade": "a", "ecoscore_grade": "a"}]}', T0),
        ("no_count", 200, '{"products": [{"nutriscore_grade": "a", "ecoscore_grade": "b"}]}', T0),
    ])
    assert got == {
        "two": (200, "b", "c", 9),
        "no_eco": (200, "d", None, 2),
        "empty": (200, None, None, 7),
        "null_list": (200, None, None, 7),
        "text_count": (201, "a", "a", 0),
        "no_count": (200, "a", "b", 0),
    }


def test_latest_attempt_wins_and_success_breaks_ties(spark):
    later = T0 + dt.timedelta(hours=1)
    got = parse(spark, [
        ("retry", 503, "<html>busy</html>", T0),
        ("retry", 200, '{"count": 1, "products": [{"nutriscore_grade": "a", "ecoscore_grade": "a"}]}', later),
        ("regressed", 200, '{"count": 1, "products": [{"nutriscore_grade": "a", "ecoscore_grade": "a"}]}', T0),
        ("regressed", None, None, later),
        ("tie", None, None, T0),
        ("tie", 200, '{"count": 3, "products": [{"nutriscore_grade": "c", "ecoscore_grade": "c"}]}', T0),
    ])
    assert got["retry"] == (200, "a", "a", 1)
    assert got["regressed"] == (None, None, None, 0)
    assert got["tie"] == (200, "c", "c", 3)


def test_the_whole_body_is_one_object(spark):
    got = parse(spark, [
        ("tail", 200, '{"count": 3, "products": []}</html>', T0),
        ("closed", 200, '{"count": 3}] x', T0),
        ("two", 200, '{"count": 3}, {"count": 4}', T0),
        ("spaces", 200, ' {"count": 3}\n', T0),
        ("repeated", 200, '{"count": 3, "count": 4}', T0),
    ])
    assert {term: row[3] for term, row in got.items()} == {
        "tail": 0, "closed": 0, "two": 0, "spaces": 3, "repeated": 4}


def test_search_terms_lose_all_outer_white_space(spark):
    df = spark.createDataFrame([("\u00a0 Brand", "Name\u2003\x1c"), (None, "\tA\u00a0b ")], "brand string, name string")
    assert [r[0] for r in df.select(search_term()).collect()] == ["Brand Name", "A\u00a0b"]


def test_odd_bodies(spark):
    got = parse(spark, [
        ("nested", 200, '{"count": 3, "products": [{"nutriscore_grade": "a", "x": {"k": 1, "k": 2}}]}', T0),
        ("later_junk", 200, '{"count": 3, "products": [{"nutriscore_grade": "a"}, "junk", 5]}', T0),
        ("first_junk", 200, '{"count": 3, "products": ["junk", {"nutriscore_grade": "a"}]}', T0),
        ("number", 200, '{"count": 3.0, "products": [{"nutriscore_grade": 7, "ecoscore_grade": "b"}]}', T0),
        ("quotes", 200, "{'count': 3}", T0),
    ])
    assert got == {
        "nested": (200, "a", None, 3),
        "later_junk": (200, "a", None, 3),
        "first_junk": (200, None, None, 3),
        "number": (200, None, "b", 0),
        "quotes": (200, None, None, 0),
    }
