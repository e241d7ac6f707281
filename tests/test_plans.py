"""Physical plans: no Cartesian products, Python only for NFC, filters reach the scan."""

import pytest

from tests.conftest import data_dir
from tillroll.plans import jobs

STORE = data_dir("sf0.001")
USES_NFC = {"composer_revenue", "customer_dedup_candidates"}
LAZY = [
    "top_tracks", "revenue_by_location", "genre_share_with_artists", "genre_rank", "albums_to_promote",
    "genre_sales_outside", "country_purchase_summary", "top_sellers", "market_comparison", "top_per_location",
    "country_revenue_share", "country_customer_averages", "revenue_rollup_by_location", "country_scorecard",
    "composer_revenue", "unsold_tracks", "customers_by_city", "top_customers_per_country",
    "customer_track_quantities", "multi_genre_customers", "customer_spend_by_date", "customer_distinct_tracks",
    "top_track_per_customer", "frequency_value_correlation", "tenure_segments", "tenure_habits",
    "lifetime_value_segments", "repeat_customers", "customer_360", "churn_rate", "churn_by_country",
    "cohort_churn", "inactive_customers", "segment_risk", "lapsed_customer_profile", "mixed_baskets_genre",
    "basket_pivot", "co_purchase_pairs", "new_customers_by_month", "monthly_sales", "customer_spend_trend",
    "genre_trend", "monthly_active_customers", "cohort_retention_matrix", "purchase_intervals",
    "discount_reach", "employee_sales", "support_rep_portfolio", "agent_customer_overlap", "campaign_reach", "campaign_reactivation",
    "campaign_sales_lift", "campaign_attribution", "late_activity_report", "activity_props_extract",
    "orphan_references_report", "invoice_total_reconciliation", "price_drift_report",
    "customer_dedup_candidates", "null_profile", "duplicate_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, STORE))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in USES_NFC:
        assert "ArrowEvalPython" not in plan


def test_country_filter_reaches_the_scan(spark):
    plan = _plan(jobs.genre_rank(spark, STORE))
    assert "PushedFilters: [IsNotNull(billing_country), EqualTo(billing_country,USA)" in plan


def test_churn_windows_reach_the_scan(spark):
    plan = _plan(jobs.churn_rate(spark, STORE))
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(invoice_date" in plan
