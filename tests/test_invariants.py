"""Laws that must hold between analyses, and parameters beyond the standard ones."""

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import customers, sales
from tillroll.plans import params as P
from tillroll.sources.store import load_store

STORE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def store(spark):
    return load_store(spark, STORE)


def _total_revenue(store):
    return float(store.invoice.agg(F.sum("total")).first()[0])


def test_customer_counts_sum_to_patrons(store):
    assert customers.customers_by_country(store).agg(F.sum("num_customers")).first()[0] == store.patron.count()


def test_top_two_per_state_keeps_ties(store):
    got = sales.top_per_location(store, dims=("genre",), location="billing_state", n=2)
    per_state = got.groupBy("billing_state").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("revenue").alias("d"))
    assert per_state.where(F.col("d") > 2).count() == 0
    assert per_state.where(F.col("n") < 1).count() == 0


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_top_sellers_for_one_country(store):
    got = sales.top_sellers(store, n=3, dims=("genre",), country=P.HOME_COUNTRY)
    ranks = [r.rank for r in got.orderBy("rank").collect()]
    assert ranks == [1, 2, 3]
