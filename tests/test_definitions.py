"""Tests that every query expressible in SQL returns the same rows as its reference SQL definition."""

import pytest

from fleetgauge.analytics import queries as analytics
from fleetgauge.dashboard import queries as dashboard
from fleetgauge.definitions import load_definition
from fleetgauge.plans import queries as plans
from fleetgauge.quality import queries as quality
from fleetgauge.streaming import queries as streaming
from tests import awkward_fleet
from tests.comparison import assert_same_rows, run_sql
from tests.samples import write_tables

QUERY_DEFINITIONS = {
    plans.silver_rebuild: "valid_readings",
    plans.gold_hourly_rebuild: "hourly_metrics",
    plans.gold_health_rebuild: "server_health",
    plans.gold_location_rebuild: "location_performance",
    plans.scheduled_refresh: "control_totals",
    plans.bronze_backfill_merge: "backfilled_readings",
    plans.bronze_retention: "retention_summary",
    plans.server_purge: "purged_layers",
    plans.silver_deduplicated: "deduplicated_readings",
    plans.silver_quarantine: "quarantined_rows",
    plans.server_identity_history: "identity_versions",
    streaming.ingest_messages: "accepted_deliveries",
    streaming.ingest_rejects: "refused_messages",
    streaming.messages_to_gold: "health_after_ingest",
    streaming.stream_silver: "valid_deliveries",
    streaming.stream_dedup_messages: "accepted_messages",
    streaming.stream_gold_hourly: "hourly_metrics",
    streaming.stream_gold_health: "server_health",
    streaming.stream_gold_location: "location_performance",
    streaming.stream_closed_hours: "closed_hours",
    streaming.stream_sliding_load: "sliding_load",
    streaming.stream_latest_state: "latest_state",
    streaming.stream_reporting_sessions: "reporting_sessions",
    streaming.stream_overload_alerts: "overload_alerts",
    streaming.stream_baseline_anomalies: "cpu_alerts",
    dashboard.dashboard_export: "plotted_numbers",
    dashboard.dashboard_filter_options: "filter_options",
    dashboard.panel_worst_servers: "worst_servers",
    dashboard.panel_kpis: "gauges",
    dashboard.panel_hourly_load: "hourly_load",
    dashboard.panel_traffic_long: "traffic_long",
    dashboard.panel_location_summary: "location_summary",
    dashboard.panel_cpu_heatmap: "cpu_heatmap",
    dashboard.health_bands: "health_bands",
    dashboard.selections_worst_servers: "worst_servers_per_selection",
    dashboard.selections_hourly_load: "hourly_load_per_selection",
    dashboard.selections_cpu_heatmap: "cpu_heatmap_per_selection",
    dashboard.selections_overview: "coverage_per_selection",
    quality.validation_report: "validation_report",
    quality.raw_column_profile: "column_profile",
    quality.message_schema_drift: "schema_drift",
    quality.message_delivery_audit: "delivery_audit",
    quality.fleet_coverage: "fleet_coverage",
    quality.ingest_delay_percentiles: "ingest_delay_percentiles",
    quality.refresh_freshness: "refresh_freshness",
    quality.refresh_run_report: "refresh_runs",
    quality.metric_distribution_drift: "distribution_drift",
    quality.reporting_gaps: "reporting_gaps",
    quality.stuck_sensors: "stuck_sensors",
    quality.sender_clock_faults: "clock_faults",
    quality.label_variants: "label_variants",
    quality.metric_outages: "metric_outages",
    analytics.high_utilization_episodes: "high_utilization_episodes",
    analytics.high_utilization_duration: "high_utilization_duration",
    analytics.location_overload_windows: "location_overload_windows",
    analytics.server_usage_percentiles: "server_usage_percentiles",
    analytics.health_trend: "health_trend",
    analytics.unhealthy_streaks: "unhealthy_streaks",
    analytics.worst_servers_by_location: "worst_servers_by_location",
    analytics.fleet_rollup: "fleet_rollup",
    analytics.traffic_concentration: "traffic_concentration",
    analytics.hourly_series_filled: "filled_hours",
    analytics.chart_downsample: "chart_points",
    analytics.rolling_cpu_anomalies: "rolling_anomalies",
    analytics.peer_cpu_outliers: "peer_outliers",
    analytics.metric_correlations: "metric_correlations",
    analytics.memory_growth_trend: "memory_growth",
    analytics.cpu_level_shifts: "level_shifts",
    analytics.smoothed_cpu: "smoothed_hours",
    analytics.logical_server_groups: "logical_groups",
    analytics.robust_cpu_baseline: "robust_baselines",
    analytics.location_failover_headroom: "failover_headroom",
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    invalid_dir = awkward_fleet.write_invalid_dataset(
        tmp_path_factory.mktemp("nothing_valid")
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "nothing_valid": invalid_dir}


@pytest.mark.parametrize("data", ["sample", "awkward", "nothing_valid"])
@pytest.mark.parametrize("query", QUERY_DEFINITIONS)
def test_query_matches_sql_definition(spark, folders, concurrently, query, data):
    def check(query, data):
        expected = run_sql(load_definition(QUERY_DEFINITIONS[query]), folders[data])
        assert (
            expected.num_rows or data == "nothing_valid"
        ), "the data gives this query nothing to find"
        assert_same_rows(query(spark, folders[data]), expected)

    concurrently(check)


def test_empty_table_profile_includes_every_column(spark, tmp_path):
    empty_dataset_dir = write_tables(tmp_path)
    expected = run_sql(load_definition("column_profile"), empty_dataset_dir)
    assert expected["total_rows"].to_pylist() == [0] * 11
    assert_same_rows(quality.raw_column_profile(spark, empty_dataset_dir), expected)
