"""Entity resolution for machines whose server id changes across restarts, renames and moves."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from fleetgauge.operators.components import connected_components
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.sources.scratch import materialize


def logical_groups(readings: DataFrame) -> DataFrame:
    """Group server ids into connected components, linking ids that share a name and location."""
    lifetime_aggs = [
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    ]
    observations = readings.withColumns(
        {"first_seen": col("timestamp"), "last_seen": col("timestamp")}
    )
    aliases = materialize(
        observations.groupBy("server_id", "server_name", "location").agg(*lifetime_aggs)
    )

    valid_aliases = aliases.filter("server_name != '' AND location != ''")
    components = connected_components(
        valid_aliases.selectExpr("server_id AS node", "(server_name, location) AS link")
    )

    servers = (
        aliases.groupBy("server_id")
        .agg(*lifetime_aggs)
        .join(components.withColumnRenamed("node", "server_id"), "server_id", "left")
        .withColumn("component", coalesce("component", "server_id"))
    )
    servers = materialize(servers)
    groups = servers.groupBy("component").agg(
        expr("min(server_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("min(first_seen) AS group_first_seen"),
        expr("max(last_seen) AS group_last_seen"),
    )
    return join_null_safe(
        servers.select("server_id", "component"), groups, ["component"]
    ).drop("component")
