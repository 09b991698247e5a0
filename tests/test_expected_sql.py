"""Each query against its DuckDB statement over the same feeds, on a small scale and on odd rows."""

import pytest

from funnelworks.plans import checks, expected_sql, pipeline, reports
from tests.compare import diff
from tests.conftest import data_dir

READ_ONLY = {
    name: getattr(reports, name)
    for name in """clean_customers clean_channels clean_products clean_web_events clean_lead_events clean_orders
    derive_event_date line_revenue order_lines_on_day fact_with_calendar daily_sessions daily_leads daily_orders
    daily_funnel order_headers daily_completed_revenue weekly_completed_revenue running_revenue ytd_revenue
    wow_revenue wow_revenue_iso_weeks yoy_daily_revenue yoy_weekly_revenue total_revenue revenue_for_year
    revenue_on_date orders_on_date running_revenue_on_date wow_for_date yoy_on_date yoy_two_dates yoy_for_year
    yoy_two_years same_week_last_year same_week_last_year_aligned latest_running_revenue latest_wow latest_yoy
    metric_requests stage_events weekly_stage_counts weekly_stage_pivot weekly_conversion
    weekly_conversion_merged_weeks wow_stage_counts wow_stage_counts_gap_filled customer_funnel
    channel_performance product_sales top_customers top_products funnel_kpis funnel_progression
    running_revenue_vs_last_year revenue_yoy_growth monthly_revenue_comparison revenue_by_region
    signup_cohort_activity slice_star lead_stage_durations landing_lag_profile session_depth channel_wow_revenue
    channel_attribution customer_path_conversion""".split()
}
READ_ONLY.update(
    check_not_null=checks.check_not_null,
    check_domains=checks.check_domains,
    check_unique=checks.check_unique,
    check_foreign_keys=checks.check_foreign_keys,
    dim_insert_new=checks.dim_insert_new,
    table_row_counts=pipeline.table_row_counts,
    table_preview=pipeline.table_preview,
    unresolved_order_lines=checks.unresolved_order_lines,
)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_read_only_query_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    assert diff(READ_ONLY[name](spark, folder), folder, getattr(expected_sql, name.upper())) is None
