"""tillroll: store sales analytics on Apache Spark.

The library turns the tables of a digital music store (catalogue, staff,
customers, invoices, invoice lines, campaigns and a raw activity feed) into
analyses: data-quality reports, revenue and best-seller rankings, regional
breakdowns, churn and inactivity, tenure and lifetime-value segments,
co-purchase baskets, trends, campaign measurement, streaming ingestion and a
few MLlib models.  Every analysis is a lazy ``DataFrame`` built from
``pyspark.sql`` built-ins, so Catalyst plans it and the same code runs on a
laptop or a cluster.

Layout:

* ``sources``   declared table schemas, the ``Store`` loader, curated writes and sinks
* ``functions`` small column helpers (money, calendar months, text normalisation)
* ``operators`` the analyses, one module per subject
* ``plans``     runnable jobs ``(spark, data_dir)`` with the standard parameters,
                and the suite that runs them all
* ``streaming`` Structured Streaming jobs over the activity feed and invoice batches
"""

__version__ = "0.1.0"
