"""Test the physical plan properties that determine whether the jobs scale on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id, timestamp_seconds

from fleetgauge.analytics import capacity, peers
from fleetgauge.analytics import queries as analytics
from fleetgauge.concurrency import ensure_parallelism
from fleetgauge.dashboard import queries as dashboard
from fleetgauge.operators import gold
from fleetgauge.operators.decode import filter_accepted, decode_readings
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.silver import deduplicate_readings
from fleetgauge.quality import queries as quality
from fleetgauge.sources.datasets import read_messages, read_valid_readings
from fleetgauge.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.samples import make_reading, values
from tests.task_metrics import collect_task_metrics


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_silver_avoids_shuffle_and_pushes_down_validation_filters(spark, sample_dir):
    readings = read_valid_readings(spark, sample_dir)
    assert "Exchange" not in get_plan_operators(readings)
    assert re.search(
        r"PushedFilters: .*IsNotNull\(server_id\).*LessThanOrEqual\(cpu_usage",
        get_query_plan(readings),
    )


@pytest.mark.parametrize(
    ("name", "shuffles"), [("gold_hourly", 1), ("gold_health", 1), ("gold_location", 2)]
)
def test_gold_aggregates_before_shuffle_and_prunes_columns(
    spark, sample_dir, name, shuffles
):
    gold_df = gold.AGGREGATES[name](read_valid_readings(spark, sample_dir))
    operators = get_plan_operators(gold_df)
    assert operators.count("Exchange") == shuffles and operators.index(
        "HashAggregate"
    ) < operators.index("Exchange")
    assert "ingest_timestamp" not in get_query_plan(gold_df)


def test_panel_pushes_down_date_filter_and_uses_top_n_sort(spark, sample_dir):
    panel_df = dashboard.panel_worst_servers(spark, sample_dir)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp", get_query_plan(panel_df)
    )
    assert "TakeOrderedAndProject" in get_plan_operators(panel_df)


def test_filters_on_decoded_messages_do_not_reparse_json(spark, sample_dir):
    decoded_df = decode_readings(read_messages(spark, sample_dir))
    filtered_df = filter_accepted(decoded_df).where(
        "cpu_usage > 5 AND timestamp IS NOT NULL"
    )
    assert (
        get_query_plan(filtered_df).count("from_json(")
        == get_query_plan(decoded_df).count("from_json(")
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.selections_worst_servers,
        dashboard.selections_hourly_load,
        dashboard.selections_overview,
        dashboard.selections_cpu_heatmap,
        quality.metric_distribution_drift,
        quality.refresh_freshness,
        quality.fleet_coverage,
        quality.message_delivery_audit,
        analytics.peer_cpu_outliers,
        analytics.rolling_cpu_anomalies,
        analytics.robust_cpu_baseline,
    ],
)
def test_queries_avoid_cartesian_joins_and_python_udfs(
    spark, awkward_dir, concurrently, query
):
    def check_plan(query):
        assert not re.search(
            "Cartesian|NestedLoop|Python|Pandas",
            " ".join(get_plan_operators(query(spark, awkward_dir))),
        )

    concurrently(check_plan)


def test_skewed_join_key_is_split_across_tasks_without_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.shuffle.partitions", 50)
    skewed_df = session.range(120_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )

    joined_df = join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assignments = (
        joined_df.select("id", "key", spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    hot_rows_per_task = assignments[assignments.key.isna()].task.value_counts()
    assert hot_rows_per_task.sum() == 40_000 and hot_rows_per_task.max() < 10_000


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_plan_operators(
        ensure_parallelism(spark.range(100, numPartitions=cores))
    )
    assert ensure_parallelism(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == min(cores, 4)


def test_usage_percentiles_scan_input_once(spark, awkward_dir):
    readings = read_valid_readings(spark, awkward_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    usage_df = readings.select("server_id", "cpu_usage", "memory_usage")
    assert capacity.usage_percentiles(
        usage_df.mapInArrow(count_rows, usage_df.schema)
    ).collect()
    assert rows_scanned.value == readings.count()


def generate_hourly_cpu(spark, num_servers: int, num_patterns: int) -> DataFrame:
    """Generate four days of hourly CPU values per server. The series repeat every `num_patterns` servers."""
    return spark.range(num_servers * 96).selectExpr(
        "format_string('%04d', id div 96) AS server_id",
        "timestamp_seconds(id % 96 * 3600) AS timestamp",
        f"50 + xxhash64(id % {num_patterns * 96}) / 1e18 AS cpu_usage",
    )


def test_peer_search_shuffle_scales_linearly_with_fleet_size(spark, tmp_path):
    def measure_shuffle_bytes(num_servers):
        def run_search():
            peers_df = peers.find_co_moving_servers(
                generate_hourly_cpu(spark, num_servers, num_servers), list_servers=50
            )
            assert len(peers_df.collect()) == 3 * num_servers

        return collect_task_metrics(
            spark, tmp_path / str(num_servers), run_search
        ).shuffled_bytes

    assert measure_shuffle_bytes(450) < 1.2 * 4.5 * measure_shuffle_bytes(100)


def test_peers_are_independent_of_shard_and_batch_size_and_break_ties_by_lowest_id(
    spark, monkeypatch
):
    expected = peers.find_co_moving_servers(
        generate_hourly_cpu(spark, 120, 10), list_servers=5
    ).toArrow()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(peers, "SHARE_VALUES", 24 * 96)
    peers_df = peers.find_co_moving_servers(
        generate_hourly_cpu(session, 120, 10), list_servers=5
    )
    assert_same_rows(peers_df, expected)
    assert values(peers_df.where("server_id = '0010'"), "position", "peer_id") == [
        (1, "0000"),
        (2, "0020"),
        (3, "0030"),
    ]


def make_single_partition_readings(
    spark, num_rows: int, seconds_expr: str = "id"
) -> DataFrame:
    """Return materialized test readings in one partition, differing only in the timestamp set by `seconds_expr`."""
    fields = {name: lit(value) for name, value in make_reading().items()}
    fields["timestamp"] = timestamp_seconds(expr(seconds_expr))
    return materialize(spark.range(num_rows).withColumns(fields)).coalesce(1)


def test_deduplication_memory_stays_bounded_as_input_split_grows(spark, tmp_path):
    def measure_task_memory(num_rows):
        def deduplicate():
            deduplicate_readings(
                make_single_partition_readings(spark, num_rows), task_rows=10_000
            ).write.format("noop").mode("append").save()

        return collect_task_metrics(
            spark, tmp_path / str(num_rows), deduplicate
        ).task_memory

    assert measure_task_memory(400_000) < 1.5 * measure_task_memory(100_000)


def test_skewed_duplicates_are_fully_counted_without_overloading_one_task(
    spark, tmp_path
):
    def deduplicate():
        deduplicated_df = deduplicate_readings(
            make_single_partition_readings(
                spark, 60_000, "if(id < 20000, 0, id div 2)"
            ),
            task_rows=4000,
        )
        assert values(deduplicated_df.groupBy("copies").count(), "copies", "count") == [
            (2, 20_000),
            (20_000, 1),
        ]

    assert collect_task_metrics(spark, tmp_path / "log", deduplicate).task_rows < 6000
