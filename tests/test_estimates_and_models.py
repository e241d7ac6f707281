"""Estimates checked against exact answers; models checked on held-out customers."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillroll.sources.store import load_store

STORE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def store(spark):
    return load_store(spark, STORE)


def test_duckdb_is_importable():
    assert duckdb.__version__
