"""Runnable jobs: each reads the store under ``data_dir`` and runs one analysis.

Every function takes ``(spark, data_dir)`` and returns a DataFrame, using
the standard parameters of ``plans.params``.  Jobs that must persist
something (curated tables, exports, profiles, repaired tables) write under
``tillroll.session.output_dir`` and return what they read back.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approx, baskets, campaign_windows, campaigns, customers, forecast, graph, models, people, playlists, quality,
    retention, sales, sales_fact, staff, trends,
)
from tillroll.plans import params as P
from tillroll.session import output_dir
from tillroll.sources import curated
from tillroll.sources.sinks import export_result as export_to, read_back, write_table
from tillroll.sources.schemas import TABLES
from tillroll.sources.store import check_parts, load_store, read_table
from tillroll.sources.store import table_scan as scan_table
from tillroll.streaming import activity as activity_stream
from tillroll.streaming import upsert
from tillroll.streaming.common import check_input, table_files, table_stream


def names() -> list[str]:
    """The names of all jobs of this module."""
    jobs = inspect.getmembers(sys.modules[__name__], inspect.isfunction)
    return [n for n, job in jobs if job.__module__ == __name__ and not n.startswith("_") and job is not names]


def _store(spark: SparkSession, data_dir: str):
    return load_store(spark, data_dir)


# Sources, sinks and data quality ------------------------------------------------------------


def store_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate all ten tables (quarantining bad rows) and report counts per table.

    Invoices and lines are bucketed by invoice id into as many buckets as
    the session has shuffle partitions, so later joins on invoice id through
    ``curated.load_curated_store`` skip the shuffle.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = _store(spark, data_dir)
    for name in TABLES:
        check_parts(read_table(spark, data_dir, name), name)
    return curated.load_curated(spark, store, output_dir(spark, "store_table_load"), buckets=buckets)


def table_scan(spark: SparkSession, data_dir: str, name: str = "invoice_line") -> DataFrame:
    """All rows and columns of one store table, as stored."""
    return scan_table(spark, data_dir, name)


def sales_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item sold, written as the table that other analyses query."""
    fact, path = sales_fact.sales_fact(_store(spark, data_dir)), output_dir(spark, "sales_fact")
    write_table(fact, path)
    return read_back(spark, path, fact)


def customer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per person, with all of the person's invoices; writes both tables."""
    return people.customer_merge(_store(spark, data_dir), output_dir(spark, "customer_merge"))


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeated rows, repeated keys and NULL cells per table, written as a table."""
    audit = quality.data_quality_audit(_store(spark, data_dir))
    path = output_dir(spark, "data_quality_audit")
    write_table(audit, path)
    return read_back(spark, path, audit)


def invoice_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """invoice_line without repeated loads, written as the repaired line table."""
    repaired = quality.dedup_lines(_store(spark, data_dir))
    path = output_dir(spark, "invoice_line_dedup")
    write_table(repaired, path)
    return read_back(spark, path, repaired)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_store(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(_store(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fill_missing(
        _store(spark, data_dir).patron, {"company": "unknown", "state": "unknown", "fax": "unknown"}
    )


def album_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the album table and add a nullable INT release_year to its schema."""
    album = _store(spark, data_dir).album
    return curated.add_nullable_column(
        spark, album, output_dir(spark, "album_release_year"), "tillroll_album", "release_year", "INT"
    )


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by location exported as Parquet partitioned by billing country, read back."""
    result = sales.revenue_by_location(_store(spark, data_dir))
    exact = result.withColumn("total_revenue", F.col("total_revenue").cast("decimal(38,2)"))
    back = export_to(exact, output_dir(spark, "export_result"), ("billing_country",))
    return back.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def orphan_references_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_references(_store(spark, data_dir))


def invoice_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invoice_total_reconciliation(_store(spark, data_dir))


def price_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_drift_report(_store(spark, data_dir))


def customer_dedup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_dedup_candidates(_store(spark, data_dir))


# Sales --------------------------------------------------------------------------------------


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_tracks(_store(spark, data_dir), P.HOME_COUNTRY, P.TOP_TRACKS)


def revenue_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_by_location(_store(spark, data_dir))


def genre_share_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.genre_share_with_artists(_store(spark, data_dir), P.HOME_COUNTRY)


def genre_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.genre_rank(_store(spark, data_dir), P.HOME_COUNTRY)


def albums_to_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.albums_to_promote(_store(spark, data_dir), P.HOME_COUNTRY, P.ALBUMS_TO_PROMOTE)


def genre_sales_outside(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.genre_sales_outside(_store(spark, data_dir), P.HOME_COUNTRY)


def customer_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_order_stats(_store(spark, data_dir))


def country_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_order_stats(_store(spark, data_dir))


def country_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_purchase_summary(_store(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_sellers(_store(spark, data_dir), P.TOP_SELLERS)


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.market_comparison(_store(spark, data_dir), P.HOME_COUNTRY)


def top_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_per_location(_store(spark, data_dir))


def top_artists_albums_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling artist and album per billing country, to plan local promotions."""
    return sales.top_per_location(_store(spark, data_dir), ("artist", "album"))


def top_artists_albums_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling artist and album per billing country, those with unknown quantities included."""
    return sales.top_per_location(_store(spark, data_dir), dims=("artist", "album"), unknown_quantity=0)


def country_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_revenue_share(_store(spark, data_dir))


def country_customer_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_customer_averages(_store(spark, data_dir))


def revenue_rollup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_rollup_by_location(_store(spark, data_dir))


def country_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_scorecard(_store(spark, data_dir))


def composer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.composer_revenue(_store(spark, data_dir))


def unsold_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.unsold_tracks(_store(spark, data_dir))


def media_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.media_type_sales(_store(spark, data_dir))


def back_dated_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.back_dated_invoices(_store(spark, data_dir))


# Customers ----------------------------------------------------------------------------------


def customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customers_by_city(_store(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customers_by_country(_store(spark, data_dir))


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_count(_store(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_per_country(_store(spark, data_dir), P.TOP_CUSTOMERS)


def customer_track_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_track_quantities(_store(spark, data_dir))


def multi_genre_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.multi_genre_customers(_store(spark, data_dir), P.MIN_GENRES)


def customer_spend_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_spend_by_date(_store(spark, data_dir))


def customer_distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_distinct_tracks(_store(spark, data_dir))


def top_track_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_track_per_customer(_store(spark, data_dir))


def frequency_value_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.frequency_value_correlation(_store(spark, data_dir))


def tenure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.tenure_segments(_store(spark, data_dir))


def tenure_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.tenure_habits(_store(spark, data_dir))


def lifetime_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.lifetime_value_segments(_store(spark, data_dir))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.repeat_customers(_store(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_store(spark, data_dir))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per customer, written as a table and read back."""
    profile = customers.customer_360(_store(spark, data_dir), P.INACTIVE_MONTHS)
    path = output_dir(spark, "customer_360")
    write_table(profile, path)
    return read_back(spark, path, profile)


# Retention ----------------------------------------------------------------------------------


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_rate(_store(spark, data_dir), P.EARLY_WINDOW, P.LATE_WINDOW)


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by(_store(spark, data_dir), "billing_country", P.EARLY_WINDOW, P.LATE_WINDOW)


def churn_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by(_store(spark, data_dir), "billing_city", P.EARLY_WINDOW, P.LATE_WINDOW)


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_by(_store(spark, data_dir), "billing_state", P.EARLY_WINDOW, P.LATE_WINDOW)


def cohort_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_churn(_store(spark, data_dir), P.EARLY_WINDOW, P.LATE_WINDOW)


def customer_churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the early window's customers that bought nothing in the late one, per country of residence."""
    return retention.cohort_churn(_store(spark, data_dir), P.EARLY_WINDOW, P.LATE_WINDOW, by="country")


def customer_churn_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.customer_churn_by_group(_store(spark, data_dir), P.EARLY_WINDOW, P.LATE_WINDOW)


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.inactive_customers(_store(spark, data_dir), P.INACTIVE_MONTHS)


def segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.segment_risk(_store(spark, data_dir), P.INACTIVE_MONTHS)


def lapsed_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.lapsed_customer_profile(_store(spark, data_dir), P.INACTIVE_MONTHS)


def churn_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.churn_factors(_store(spark, data_dir), P.INACTIVE_MONTHS)


def spending_drop_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.spending_drop_by_segment(_store(spark, data_dir))


# Baskets ------------------------------------------------------------------------------------


def mixed_baskets_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.mixed_baskets_genre(_store(spark, data_dir))


def mixed_baskets_album(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.mixed_baskets_album(_store(spark, data_dir))


def mixed_baskets_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.mixed_baskets_artist(_store(spark, data_dir))


def basket_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_pivot(_store(spark, data_dir), P.PIVOT_GENRES)


def co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.co_purchase_pairs(_store(spark, data_dir), P.MIN_PAIR_COUNT)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres, artists and albums that are often bought three or more at a time."""
    return baskets.frequent_item_sets(_store(spark, data_dir))


def artist_affinity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.artist_affinity_components(_store(spark, data_dir), P.MIN_PAIR_COUNT)


# Playlists ----------------------------------------------------------------------------------


def playlist_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return playlists.playlist_sales(_store(spark, data_dir))


def playlist_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    return playlists.playlist_curation(_store(spark, data_dir), P.PLAYLIST_ADDITIONS, P.MIN_PAIR_COUNT)


# Trends -------------------------------------------------------------------------------------


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.new_customers_by_month(_store(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales(_store(spark, data_dir))


def store_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of the whole store with the change since the month before."""
    return trends.monthly_sales(_store(spark, data_dir), by=None)


def store_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_monthly_revenue(_store(spark, data_dir))


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_spend_trend(_store(spark, data_dir))


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.genre_trend(_store(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_active_customers(_store(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention_matrix(_store(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.purchase_intervals(_store(spark, data_dir))


def discount_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.discount_reach(_store(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue expected in each billing country over the next year."""
    return forecast.sales_forecast(_store(spark, data_dir))


# Staff --------------------------------------------------------------------------------------


def employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.employee_sales(_store(spark, data_dir))


def support_rep_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.support_rep_portfolio(_store(spark, data_dir))


def agent_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.agent_customer_overlap(_store(spark, data_dir))


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.management_chain(_store(spark, data_dir))


def team_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.team_sales_rollup(_store(spark, data_dir))


# Campaigns and activity ---------------------------------------------------------------------


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_reach(_store(spark, data_dir))


def campaign_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_reactivation(_store(spark, data_dir), P.REACTIVATION_GAP_DAYS)


def campaign_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_windows.campaign_sales_lift(_store(spark, data_dir))


def campaign_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_windows.campaign_acquisition(_store(spark, data_dir))


def campaign_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_windows.campaign_overlap_report(_store(spark, data_dir))


def campaign_discount_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_windows.campaign_discount_uptake(_store(spark, data_dir))


def campaign_matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_windows.campaign_matched_comparison(_store(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_attribution(_store(spark, data_dir), P.ATTRIBUTION_DAYS)


def late_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.late_activity_report(_store(spark, data_dir))


def activity_props_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Props validation per event; invalid events are written to a quarantine table with their raw text."""
    props = campaigns.activity_props(_store(spark, data_dir))
    write_table(
        props.where(F.col("props_status") == "invalid").select("event_id", "props"),
        output_dir(spark, "activity_props_quarantine"),
    )
    return props.drop("props")


# Estimates ----------------------------------------------------------------------------------


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers(_store(spark, data_dir))


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_invoice_quantiles(_store(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_tracks(_store(spark, data_dir))


# Streams ------------------------------------------------------------------------------------


def _stream_base(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable output folder of a streaming job for one input folder, so a rerun resumes it."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{output_dir(spark, name)}/{digest}"


def _activity_tables(spark: SparkSession, data_dir: str) -> activity_stream.ActivityTables:
    """The tables that follow the activity feed of one folder; all streaming analyses of the feed share them."""
    base, files = _stream_base(spark, "activity_stream", data_dir), table_files(data_dir, "activity")
    check_input(spark, files, base)
    tables = activity_stream.ActivityTables(spark, base, P.SESSION_GAP_MINUTES)
    return tables.follow(table_stream(spark, files, "activity"))


def activity_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly-once event table from the activity feed read as a stream."""
    return _activity_tables(spark, data_dir).events()


def live_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per campaign tag, kept current by the activity stream."""
    return _activity_tables(spark, data_dir).funnel()


def hourly_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per hour of event time, kept current by the activity stream."""
    return _activity_tables(spark, data_dir).hourly()


def customer_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browsing sessions, kept current by the activity stream."""
    return _activity_tables(spark, data_dir).customer_sessions()


def daily_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales table kept current by merging the invoice stream batch by batch."""
    base, files = _stream_base(spark, "daily_revenue_upsert", data_dir), table_files(data_dir, "invoice")
    check_input(spark, files, base)
    return upsert.daily_revenue_upsert(spark, table_stream(spark, files, "invoice"), base)


# Models -------------------------------------------------------------------------------------


def clv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.clv_prediction(_store(spark, data_dir))


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_risk_model(_store(spark, data_dir))


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.track_recommendations(_store(spark, data_dir))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_segments_kmeans(_store(spark, data_dir))


def analysis_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every store analysis and write each result to its own CSV folder."""
    from tillroll.plans.suite import analysis_suite_run as run_suite

    return run_suite(spark, data_dir)
