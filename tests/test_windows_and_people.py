"""Campaign windows, item sets, merged customers and table files against brute force and hand-worked cases.

All rows are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.plans import jobs
from tillroll.sources.schemas import SCHEMAS, TABLES
from tillroll.sources.store import SchemaMismatch, Store, table_scan


def frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def store_of(spark, **tables):
    return Store(**{name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})


NOON = dt.datetime(2020, 5, 10, 12)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def busy(spark):
    """Campaigns and purchases on a few days, many of them at the very same hours."""
    draw = random.Random(4)
    places = [None, "USA", "Chile"]
    campaigns = []
    for i in range(40):
        start = NOON + draw.randint(0, 150) * HOUR
        campaigns.append(dict(campaign_id=i, name="c", channel="email", start_ts=start, end_ts=start + draw.choice([0, 1, 12, 24, 60]) * HOUR, country=draw.choice(places)))
    invoices = [
        dict(invoice_id=i, customer_id=draw.choice([None, *range(60)]), invoice_date=NOON + draw.randint(-80, 220) * HOUR,
             billing_country=draw.choice(places), total=Decimal(1), billing_address="x")
        for i in range(150)
    ]
    patrons = [dict(customer_id=i, first_name="a", address="b", country=draw.choice(places)) for i in range(0, 60, 2)]
    events = []
    for i in range(400):
        at = NOON + draw.randint(-80, 220) * HOUR
        events.append(dict(event_id=i, customer_id=draw.choice([None, *range(60)]), ts=at, received_ts=at, campaign_id=draw.randint(0, 41),
                           action=draw.choice(["purchase", "view"]), amount=draw.choice([None, Decimal(draw.randint(1, 9))])))
    return store_of(spark, campaign=campaigns, invoice=invoices, patron=patrons, activity=events), campaigns, invoices, patrons, events


def test_a_file_without_a_column_fails_the_load(spark, tmp_path):
    for name in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    assert table_scan(spark, str(tmp_path), "genre").count() == 25
    more = spark.range(3).select(F.col("id").alias("genre_id"))
    more.write.mode("append").parquet(f"{tmp_path}/genre.parquet")
    with pytest.raises(SchemaMismatch):
        table_scan(spark, str(tmp_path), "genre")
    with pytest.raises(SchemaMismatch):
        jobs.store_table_load(spark, str(tmp_path))
    with pytest.raises(KeyError):
        table_scan(spark, str(tmp_path), "no such table")
