"""What one task gets doesn't grow with the table."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.operators import common, customers
from tillroll.sources.store import load_store


@pytest.fixture()
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100)
    store = load_store(spark, data_dir("sf0.001"))
    return store, -(-store.invoice_line.count() // 100)


def test_pairs_of_one_quantity_are_sorted_in_many_tasks(spark):
    found = customers.customer_track_quantities(load_store(spark, data_dir("sf0.01")))
    tasks = found.where("total_quantity = 1").groupBy(F.spark_partition_id()).count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert tasks.count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
