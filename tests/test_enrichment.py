"""Search terms, enrichment joins and the live fetch with an injected fetcher.

Search terms and responses here are made up for the test.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from shoplens.plans import enrichment, reports
from shoplens.sources.schemas import CATEGORIES, LOOKUP_RESPONSES, PRODUCTS

T0 = dt.datetime(2026, 6, 1, 9, 0)


def catalog(spark):
    products = spark.createDataFrame([
        (1, " Rose Cream ", 1, Decimal("5.00"), 1, "Lumo "),
        (2, "Clay  Mask", 1, Decimal("6.00"), 1, None),
        (3, "Rose Cream", 1, Decimal("7.00"), 1, "Lumo"),
        (4, "Orphan", 9, Decimal("1.00"), 1, "X"),
    ], PRODUCTS)
    categories = spark.createDataFrame([(1, "Skincare", None)], CATEGORIES)
    return reports.product_catalog(products, categories)


def test_search_terms(spark):
    got = {r["product_id"]: r["term"] for r in enrichment.search_terms(catalog(spark)).collect()}
    assert got == {1: "Lumo   Rose Cream", 2: "Clay  Mask", 3: "Lumo Rose Cream"}


def test_enrichment_never_drops_a_product(spark):
    responses = spark.createDataFrame([
        ("Lumo Rose Cream", 200, '{"count": 2, "products": [{"nutriscore_grade": "a", "ecoscore_grade": "b"}]}', T0),
    ], LOOKUP_RESPONSES)
    parsed = enrichment.parse_responses(responses)
    got = {r["product_id"]: (r["nutriscore"], r["match_count"]) for r in enrichment.enrich_catalog(catalog(spark), parsed).collect()}
    assert got == {1: (None, 0), 2: (None, 0), 3: ("a", 2)}


def test_lookup_fetch_once_per_distinct_term(spark):
    requested = []

    def fake_fetch(url):
        requested.append(url)
        return (200, '{"count": 1, "products": []}') if "Clay" in url else (None, None)

    got = enrichment.lookup_fetch(catalog(spark), fetcher=fake_fetch, parallelism=2, pause_seconds=0).collect()
    assert sorted((r["term"], r["http_status"]) for r in got) == [
        ("Clay  Mask", 200), ("Lumo   Rose Cream", None), ("Lumo Rose Cream", None)]
    assert all(r["fetched_at"] is not None for r in got)


def test_request_url_encodes_the_term(spark):
    df = spark.createDataFrame([("Petal & Pine Crème 50ml",)], "term string")
    url = df.select(enrichment.request_url("term")).collect()[0][0]
    assert url == ("https://world.openfoodfacts.org/cgi/search.pl?search_terms=Petal+%26+Pine+Cr%C3%A8me+50ml"
                   "&search_simple=1&action=process&json=1&page_size=1")


def test_an_interrupted_fetch_is_resumed(spark, scratch):
    """Each call leaves a file, as the calls are made in other processes; the answers are made up."""
    asked, log = f"{scratch}/asked", f"{scratch}/log"
    os.makedirs(asked)

    def fetcher(broken):
        def fetch(url):
            if broken and "Clay" in url:
                raise ConnectionAbortedError("the run stops here")
            open(tempfile.mkstemp(dir=asked, prefix="clay-" if "Clay" in url else "rose-")[1], "w").close()
            return (503, "busy") if broken and "+++" in url else (200, '{"count": 1}')

        return fetch

    one_by_one = {"pause_seconds": 0, "terms_per_write": 1}
    products = catalog(spark)
    assert enrichment.fetch_missing(products, log, fetcher(False), **one_by_one).count() == 3
    assert enrichment.fetch_missing(products, log, fetcher(False), **one_by_one).count() == 3
    assert len(os.listdir(asked)) == 3

    log = f"{scratch}/second-log"
    with pytest.raises(Exception, match="the run stops here"):
        enrichment.fetch_missing(products, log, fetcher(True), **one_by_one)
    stored = enrichment.read_attempts(spark, log)
    answered = {r["term"] for r in stored.where("http_status = 200").collect()}
    before = len(os.listdir(asked))
    after = enrichment.fetch_missing(products, log, fetcher(False), **one_by_one)
    assert len(os.listdir(asked)) - before == 3 - len(answered)
    assert {r["term"] for r in after.where("http_status = 200").collect()} == {
        "Clay  Mask", "Lumo   Rose Cream", "Lumo Rose Cream"}
