"""Export all dashboard panels for one selection, so that a front end only has to read a few small tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fleetgauge.concurrency import run_concurrently
from fleetgauge.dashboard import panels
from fleetgauge.dashboard.selection import DEFAULT_SELECTION, Selection
from fleetgauge.functions import clock
from fleetgauge.operators.joins import union_all
from fleetgauge.sources.tables import Table
from fleetgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ITEM_KEYS = ("position", "server_type", "location", "hour_of_day")

_PLOTTED_MEASURES = {
    "worst_servers": panels.HEALTH_MEASURES,
    "hourly": (*panels.HOURLY_MEANS, *panels.HOURLY_SUMS),
    "location": ("avg_cpu", "avg_memory", "high_util_count", "high_util_pct"),
}


@dataclass(frozen=True)
class Dashboard:
    """An exported dashboard: its selection, its stored panels by name, and whether gold had any rows."""

    selection: Selection
    panels: dict[str, DataFrame]
    has_data: bool

    def plotted_numbers(self) -> DataFrame:
        """Return the KPIs and the measures of the three main panels in long format, one value per row."""

        def unpivot_panel(name: str, measures: tuple[str, ...]) -> DataFrame:
            panel = self.panels[name]
            id_columns = [column for column in _ITEM_KEYS if column in panel.columns]
            return panel.unpivot(
                id_columns, list(measures), "measure", "measure_value"
            ).withColumn("panel", lit(name))

        kpi_values = self.panels["kpis"].selectExpr(
            "'kpis' AS panel", "kpi AS measure", "kpi_value AS measure_value"
        )
        measure_values = union_all(
            [
                kpi_values,
                *(
                    unpivot_panel(*panel_spec)
                    for panel_spec in _PLOTTED_MEASURES.items()
                ),
            ]
        )
        selected_date = clock.date_literal(self.selection.metric_date).alias(
            "metric_date"
        )
        return measure_values.select(
            "panel", *_ITEM_KEYS, "measure", "measure_value", selected_date
        )


def export_dashboard(
    warehouse: Warehouse,
    selection: Selection = DEFAULT_SELECTION,
    gold_tables: dict[str, Table] | None = None,
) -> Dashboard:
    """Compute every panel from `gold_tables` (by default the warehouse's) and overwrite `dashboard_<panel>`."""
    gold_tables = gold_tables or warehouse.gold
    health, hourly, locations = (
        gold_tables[name].read()
        for name in ("gold_health", "gold_hourly", "gold_location")
    )
    has_data = bool(gold_tables["gold_health"].snapshot().folders)
    if not has_data:
        log.warning(
            "No data: the gold tables of %s are empty, and so are the panels.",
            warehouse.root,
        )
    selection = selection.resolve(health)

    def store_panels(
        builders: dict[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        def store_panel(name: str) -> tuple[str, DataFrame]:
            return name, warehouse.store(f"dashboard_{name}", builders[name]())

        return dict(
            run_concurrently(
                warehouse.spark, *[partial(store_panel, name) for name in builders]
            )
        )

    base_panels = store_panels(
        {
            "filter_options": partial(panels.filter_options, health),
            "worst_servers": partial(panels.worst_servers, health, selection),
            "hourly": partial(panels.hourly_load, hourly, selection),
            "location": partial(panels.location_summary, locations, selection),
        }
    )
    derived_panels = store_panels(
        {
            "kpis": partial(panels.kpis, base_panels["worst_servers"]),
            "traffic": partial(panels.traffic_long, base_panels["hourly"]),
            "heatmap": partial(panels.heatmap_rows, base_panels["location"]),
        }
    )
    return Dashboard(selection, base_panels | derived_panels, has_data)
