"""Curated load: quarantine counts, bucketed invoice tables and shuffle-free joins on invoice id."""

import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir

STORE = data_dir("sf0.001")


def test_loading_fails_on_a_schema_mismatch(spark):
    import pytest

    from tillroll.sources.store import SchemaMismatch, conform, read_table

    genre = read_table(spark, STORE, "genre")
    with pytest.raises(SchemaMismatch, match="genre_id is string"):
        conform(genre.withColumn("genre_id", F.col("genre_id").cast("string")), "genre")
    with pytest.raises(SchemaMismatch, match="missing column name"):
        conform(genre.drop("name"), "genre")
