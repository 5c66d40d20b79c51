"""Evaluate a table of dashboard requests in one job, with the same filter semantics as `Selection`.

Gold is first reduced to a few fact rows per cell (date, server type and location), so requests are
never joined to the full server-level data. Identical requests are deduplicated. Requests are matched to
cells by an equi-join: each filter list expands to the join keys it selects, and each cell label to the
join keys it satisfies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    explode,
    expr,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from fleetgauge.dashboard.panels import HOURLY_MEANS, HOURLY_SUMS, WORST_SERVERS_LIMIT
from fleetgauge.functions.health import worst_first_order
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.schemas import LABEL_COLUMNS
from fleetgauge.sources.scratch import materialize

_CELL_KEYS = ("metric_date", "server_type", "location")


def _filter_join_keys(filter_column: str) -> Column:
    value_keys_sql = f"transform(array_sort(array_distinct(array_compact({filter_column}))), value -> '=' || value)"
    return expr(
        f"CASE WHEN {filter_column} IS NULL THEN array('known') WHEN size({filter_column}) = 0 THEN array('any') "
        f"ELSE {value_keys_sql} END"
    )


def _label_join_keys(label_column: str) -> Column:
    return expr(
        f"if({label_column} IS NULL, array('any'), array('any', 'known', '=' || {label_column}))"
    )


def _join_selections_to_facts(
    selections: DataFrame, facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each selection's date and `request` hash (shared by identical selections), and the facts per request."""
    facts = materialize(facts)
    requests = selections.select(
        "selection_id",
        coalesce("metric_date", facts.agg(F.max("metric_date")).scalar()).alias(
            "metric_date"
        ),
        _filter_join_keys("server_types").alias("type_token"),
        _filter_join_keys("locations").alias("location_token"),
    ).withColumn(
        "request",
        expr(
            "unhex(sha2(to_json(struct(metric_date, type_token, location_token)), 256))"
        ),
    )

    request_keys = (
        requests.drop("selection_id")
        .distinct()
        .withColumn("type_token", explode("type_token"))
        .withColumn("location_token", explode("location_token"))
    )
    keyed_facts = facts.withColumn(
        "type_token", explode(_label_join_keys("server_type"))
    )
    keyed_facts = keyed_facts.withColumn(
        "location_token", explode(_label_join_keys("location"))
    )
    matches = request_keys.join(
        keyed_facts, ["metric_date", "type_token", "location_token"]
    )
    return (
        requests.selectExpr("selection_id", "metric_date AS selected_date", "request"),
        matches,
    )


def worst_servers(
    selections: DataFrame, health: DataFrame, limit: int = WORST_SERVERS_LIMIT
) -> DataFrame:
    """Compute the worst-servers panel for every selection. Only the worst `limit` rows per cell can qualify."""
    columns = [*LABEL_COLUMNS, "metric_date", "server_health_score"]
    candidates = top_per_group(
        health.select(columns), _CELL_KEYS, worst_first_order(), limit
    ).drop("position")
    requests, matches = _join_selections_to_facts(selections, candidates)
    results = top_per_group(
        matches.select("request", *columns), ["request"], worst_first_order(), limit
    )
    return join_null_safe(requests, results, ["request"]).select(
        "selection_id", "position", *columns
    )


def hourly_load(selections: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the hourly panel for every selection."""
    sums = [
        expr(f"sum({column}) AS {name}")
        for name, column in (HOURLY_MEANS | HOURLY_SUMS).items()
    ]
    counts = [
        expr(f"count({column}) AS {name}_count")
        for name, column in HOURLY_MEANS.items()
    ]
    requests, matches = _join_selections_to_facts(
        selections, hourly.groupBy(*_CELL_KEYS, "hour_of_day").agg(*sums, *counts)
    )

    results = matches.groupBy("request", "server_type", "hour_of_day").agg(
        *[
            expr(f"try_divide(sum({name}), sum({name}_count)) AS {name}")
            for name in HOURLY_MEANS
        ],
        *[expr(f"sum({name}) AS {name}") for name in HOURLY_SUMS],
    )
    return join_null_safe(requests, results, ["request"]).drop(
        "request", "selected_date"
    )


def cpu_heatmap(selections: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the heatmap for every selection, with one row per combination of matched location and server type."""
    agg_exprs = expr("sum(num_metrics) AS readings"), expr(
        "try_divide(sum(cpu_sum), sum(cpu_count)) AS avg_cpu"
    )
    requests, matches = _join_selections_to_facts(
        selections, hourly.groupBy(*_CELL_KEYS).agg(*agg_exprs)
    )
    cells = materialize(
        matches.select("request", "location", "server_type", "readings", "avg_cpu")
    )

    def build_axis(label_column: str, position_column: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy("request").orderBy(label_column)
        )
        return (
            cells.select("request", label_column)
            .distinct()
            .withColumn(position_column, position.cast("bigint"))
        )

    grids = build_axis("location", "row_position").join(
        build_axis("server_type", "column_position"), "request"
    )
    results = join_null_safe(
        grids, cells, ["request", "location", "server_type"], "left"
    ).fillna(0, ["readings"])
    return join_null_safe(requests, results, ["request"]).select(
        "selection_id",
        "row_position",
        "column_position",
        "location",
        "server_type",
        "readings",
        "avg_cpu",
    )


def overview(selections: DataFrame, health: DataFrame) -> DataFrame:
    """Return each selection's date, whether it has data, and its server and reading counts.

    A server whose type or location changed appears in several cells but must be counted once. Servers
    are therefore grouped by `footprint`, a 128-bit hash of the set of cells they appeared in that day.
    A request matches all servers with a given hash or none, and there are few distinct hashes
    regardless of fleet size.
    """
    server_cells = health.groupBy("server_id", *_CELL_KEYS).agg(
        expr("sum(total_metrics) AS num_readings"),
        expr("sum(high_utilization_minutes) AS high_readings"),
    )
    cell_json = to_json(struct(*_CELL_KEYS))
    server_day_window = Window.partitionBy("server_id", "metric_date")
    cell_set_hash = array(
        [
            bit_xor(xxhash64(lit(salt), cell_json)).over(server_day_window)
            for salt in (1, 2)
        ]
    )
    reading_sums = [
        expr(f"sum({name}) AS {name}") for name in ("num_readings", "high_readings")
    ]
    grouped_cells = server_cells.withColumn("footprint", cell_set_hash).groupBy(
        *_CELL_KEYS, "footprint"
    )
    requests, matches = _join_selections_to_facts(
        selections, grouped_cells.agg(expr("count(*) AS servers"), *reading_sums)
    )

    cell_set_totals = matches.groupBy("request", "footprint", "servers").agg(
        *reading_sums
    )
    results = cell_set_totals.groupBy("request").agg(
        expr("sum(servers) AS num_servers"), *reading_sums
    )
    return join_null_safe(requests, results, ["request"], "left").selectExpr(
        "selection_id",
        "selected_date",
        "num_readings IS NOT NULL AS has_data",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("num_servers", "num_readings", "high_readings")
        ],
    )
