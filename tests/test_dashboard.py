"""Tests for dashboard filters, panels and export, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from fleetgauge.dashboard import bulk, panels, queries
from fleetgauge.dashboard.export import export_dashboard
from fleetgauge.dashboard.selection import Selection
from fleetgauge.operators import gold
from fleetgauge.plans.incremental import refresh_incrementally
from tests.samples import timestamp_at, make_dataframe, make_reading, silver, values

FIRST_DAY = date(2025, 3, 1)

# The location that resembles SQL injection is synthetic test data.
FLEET_READINGS = [
    make_reading("old"),
    make_reading("web", timestamp_at(days=1)),
    make_reading("untyped", timestamp_at(days=1), server_type=None),
    make_reading(
        "quoted", timestamp_at(days=1), server_type="gpu", location="') OR true --"
    ),
]


@pytest.mark.parametrize(
    ("selection", "servers"),
    [
        (Selection(), ["quoted", "web"]),
        (Selection([], []), ["quoted", "untyped", "web"]),
        (Selection(server_types=["web", "web", None]), ["web"]),
        (Selection(server_types=["Web"]), []),
        (Selection(locations=["') OR true --"]), ["quoted"]),
        (Selection(metric_date=FIRST_DAY), ["old"]),
        (Selection(metric_date=date(2020, 1, 1)), []),
    ],
)
def test_selection_matches_exactly_and_empty_list_disables_filter(
    spark, selection, servers
):
    assert (
        values(selection.apply(silver(spark, FLEET_READINGS)), "server_id") == servers
    )


def test_null_scores_sort_first_in_table_last_in_chart_and_kpis_use_only_worst_servers(
    spark,
):
    rows = [
        make_reading(str(cpu), cpu_usage=cpu, memory_usage=50.0)
        for cpu in (10.0, 70.0, None, 90.0)
    ]
    worst_df = panels.worst_servers(gold.server_health(silver(spark, rows)), limit=3)
    assert values(worst_df, "position", "avg_daily_cpu", "bar_position") == [
        (1, None, 3),
        (2, 90.0, 1),
        (3, 70.0, 2),
    ]
    assert values(panels.kpis(worst_df), "kpi", "display_text", "band") == [
        ("cpu", "80.00%", "red"),
        ("health", "48.00", "red"),
        ("memory", "50.00%", "orange"),
    ]


def test_band_lower_bounds_are_inclusive(spark):
    usage = [(0.0, 50.0), (45.0, 80.0), (49.875, 79.875), (None, 1.0)]
    rows = [
        make_reading(str(cpu), cpu_usage=cpu, memory_usage=memory)
        for cpu, memory in usage
    ]
    bands_df = panels.health_bands(gold.server_health(silver(spark, rows)))
    assert [
        row[1:]
        for row in values(
            bands_df, "server_id", "health_band", "cpu_band", "memory_band"
        )
    ] == [
        ("green", "green", "orange"),
        ("orange", "green", "red"),
        ("red", "green", "orange"),
        (None, None, "green"),
    ]


def test_server_hours_are_weighted_equally_and_null_traffic_rows_are_preserved(spark):
    rows = [make_reading("a", cpu_usage=0.0, network_in=None)] * 9 + [
        make_reading("b", cpu_usage=80.0, network_in=None)
    ]
    load_df = panels.hourly_load(gold.hourly_metrics(silver(spark, rows)))
    assert values(load_df, "avg_cpu") == [40.0]
    traffic_rows = values(
        panels.traffic_long(load_df), "traffic_type", "traffic_volume"
    )
    assert traffic_rows == [("total_net_in", None), ("total_net_out", 5000.0)]


def test_export_writes_all_panels_for_selection(spark, warehouse):
    warehouse.bronze.append(
        make_dataframe(
            spark, [*FLEET_READINGS, make_reading("elsewhere", location="europe")]
        )
    )
    refresh_incrementally(warehouse)
    exported = export_dashboard(
        warehouse, Selection(locations=["asia"], metric_date=FIRST_DAY)
    ).panels

    assert set(exported) == {
        "filter_options",
        "worst_servers",
        "kpis",
        "hourly",
        "traffic",
        "location",
        "heatmap",
    }
    assert all(
        warehouse.open(f"dashboard_{name}").read().columns == exported[name].columns
        for name in exported
    )
    assert values(exported["worst_servers"], "server_name") == ["name-old"]
    assert values(exported["hourly"], "total_net_in") == [400.0]
    assert exported["heatmap"].collect() == [("asia", [("web", 10.0)])]

    input_files = queries.panel_location_summary(spark, warehouse.root).inputFiles()
    assert input_files and all(
        "gold_location" in path and "2025-03-02" in path for path in input_files
    )


def test_export_reports_no_data_for_empty_warehouse(warehouse, caplog):
    dashboard = export_dashboard(warehouse)
    assert not dashboard.has_data and "No data" in caplog.text
    assert dashboard.plotted_numbers().isEmpty()


def test_exported_heatmap_includes_all_selected_server_types(spark, warehouse):
    cpu_by_type = {"gpu": 1.0, "Web": 2.0, "web": 3.0, "cache": 4.0}
    rows = [
        make_reading(server_type, server_type=server_type, cpu_usage=cpu)
        for server_type, cpu in cpu_by_type.items()
    ]
    warehouse.bronze.append(make_dataframe(spark, rows))
    refresh_incrementally(warehouse)
    heatmap_df = export_dashboard(
        warehouse, Selection(server_types=["gpu", "web", "Web"])
    ).panels["heatmap"]
    assert heatmap_df.collect() == [
        ("asia", [("Web", 2.0), ("gpu", 1.0), ("web", 3.0)])
    ]


def test_bulk_panels_return_expected_rows_per_selection(spark):
    readings_df = silver(
        spark,
        [
            make_reading("moved", cpu_usage=20.0),
            make_reading("moved", location="europe", cpu_usage=60.0),
            make_reading("hot", server_type="gpu", cpu_usage=95.0),
            make_reading("untyped", server_type=None),
        ],
    )
    selections = [
        {},
        {"server_types": ["web", "web"], "locations": ["europe"]},
        {"server_types": [None]},
    ]
    requests_df = make_dataframe(
        spark,
        [{"selection_id": n} | filters for n, filters in enumerate(selections)],
        "panel_selections",
    )
    health_df = gold.server_health(readings_df)
    hourly_df = gold.hourly_metrics(readings_df)

    worst_rows = values(
        bulk.worst_servers(requests_df, health_df, limit=2),
        "selection_id",
        "position",
        "server_health_score",
    )
    assert worst_rows == [(0, 1, 34.0), (0, 2, 68.0), (1, 1, 68.0)]
    load_rows = values(
        bulk.hourly_load(requests_df, hourly_df),
        "selection_id",
        "server_type",
        "avg_cpu",
        "total_net_in",
    )
    assert load_rows == [
        (0, "gpu", 95.0, 400.0),
        (0, "web", 40.0, 800.0),
        (1, "web", 60.0, 400.0),
    ]
    overview_rows = values(
        bulk.overview(requests_df, health_df),
        "selection_id",
        "num_servers",
        "num_readings",
        "high_readings",
    )
    assert overview_rows == [(0, 2, 3, 1), (1, 1, 1, 0), (2, 0, 0, 0)]
    assert sorted(bulk.cpu_heatmap(requests_df, hourly_df).collect()) == [
        (0, 1, 1, "asia", "gpu", 1, 95.0),
        (0, 1, 2, "asia", "web", 1, 20.0),
        (0, 2, 1, "europe", "gpu", 0, None),
        (0, 2, 2, "europe", "web", 1, 60.0),
        (1, 1, 1, "europe", "web", 1, 60.0),
    ]
