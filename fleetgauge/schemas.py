"""Column groups and schema definitions for the inputs and the bronze, silver and gold tables."""

LABEL_COLUMNS = ("server_id", "server_name", "server_type", "location")
PERCENT_METRICS = ("cpu_usage", "memory_usage")
VOLUME_METRICS = ("disk_io", "network_in", "network_out")
METRICS = (*PERCENT_METRICS, *VOLUME_METRICS)
READING_FIELDS = (*LABEL_COLUMNS, "timestamp", *METRICS)
BRONZE_COLUMNS = (*READING_FIELDS, "ingest_timestamp")

# Server types that senders are configured with, sorted alphabetically to match the heatmap columns.
SERVER_TYPES = ("application", "cache", "database", "file", "web")

_LABELS_SCHEMA = (
    "server_id string, server_name string, server_type string, location string"
)

READING_SCHEMA = f"""
    {_LABELS_SCHEMA}, timestamp timestamp,
    cpu_usage double, memory_usage double, disk_io double, network_in double, network_out double"""

MESSAGES_SCHEMA = (
    "message_id bigint, publish_time timestamp, attr_server_id string, payload binary"
)

FLEET_SERVERS_SCHEMA = (
    f"{_LABELS_SCHEMA}, producer_id bigint, frequency_ms bigint, started_at timestamp"
)

PANEL_SELECTIONS_SCHEMA = """
    selection_id bigint, requested_at timestamp,
    server_types array<string>, locations array<string>, metric_date date"""

REFRESH_ATTEMPTS_SCHEMA = """
    attempt_id bigint, scheduled_at timestamp, task_name string, try_number int,
    run_state string, started_at timestamp, ended_at timestamp"""

BRONZE_SCHEMA = f"{READING_SCHEMA}, ingest_timestamp timestamp"

BRONZE_MESSAGES_SCHEMA = f"message_id bigint, publish_time timestamp, {BRONZE_SCHEMA}"

REJECTED_MESSAGES_SCHEMA = (
    f"{MESSAGES_SCHEMA}, reason string, ingest_timestamp timestamp"
)

REJECTED_LINES_SCHEMA = (
    "source_file string, unreadable_line binary, reason string, loaded_at timestamp"
)

QUARANTINE_SCHEMA = f"{BRONZE_SCHEMA}, failed_columns string"

SILVER_SCHEMA = f"""
    {READING_SCHEMA}, processing_delay_ms bigint, is_high_utilization boolean, metric_date date, hour_of_day bigint,
    ingest_timestamp timestamp, silver_processing_timestamp timestamp"""

DEDUPLICATED_SILVER_SCHEMA = (
    f"{BRONZE_SCHEMA}, last_ingest_timestamp timestamp, copies bigint"
)

# Store sums and counts alongside the averages, so new readings can be merged without rescanning old ones.
USAGE_TOTALS_SCHEMA = (
    "cpu_sum double, cpu_count bigint, memory_sum double, memory_count bigint"
)
DISK_TOTALS_SCHEMA = "disk_sum double, disk_count bigint"

GOLD_HOURLY_SCHEMA = f"""
    {_LABELS_SCHEMA}, metric_date date, hour_of_day bigint, num_metrics bigint,
    avg_cpu_usage double, max_cpu_usage double, avg_memory_usage double, max_memory_usage double,
    avg_disk_io double, total_network_in double, total_network_out double, high_utilization_count bigint,
    gold_processing_timestamp timestamp, {USAGE_TOTALS_SCHEMA}, {DISK_TOTALS_SCHEMA}"""

GOLD_HEALTH_SCHEMA = f"""
    {_LABELS_SCHEMA}, metric_date date, avg_daily_cpu double, avg_daily_memory double,
    peak_cpu double, peak_memory double, total_metrics bigint,
    high_utilization_minutes bigint, high_utilization_percentage double,
    daily_network_in double, daily_network_out double,
    gold_processing_timestamp timestamp, server_health_score double, {USAGE_TOTALS_SCHEMA}"""

GOLD_LOCATION_SCHEMA = """
    location string, server_type string, metric_date date, num_servers bigint,
    avg_cpu_usage double, avg_memory_usage double, avg_disk_io double,
    total_network_in double, total_network_out double,
    high_utilization_count bigint, high_utilization_percentage double, gold_processing_timestamp timestamp"""

GOLD_SCHEMAS = {
    "gold_hourly": GOLD_HOURLY_SCHEMA,
    "gold_health": GOLD_HEALTH_SCHEMA,
    "gold_location": GOLD_LOCATION_SCHEMA,
}

LOCATION_SERVERS_SCHEMA = f"""
    location string, server_type string, metric_date date, server_id string, readings bigint,
    high_utilization_count bigint, total_network_in double, total_network_out double,
    {USAGE_TOTALS_SCHEMA}, {DISK_TOTALS_SCHEMA}"""

# Internal columns that are stored but excluded from reports.
BOOKKEEPING_COLUMNS = (
    "silver_processing_timestamp",
    "gold_processing_timestamp",
    "cpu_sum",
    "cpu_count",
    "memory_sum",
    "memory_count",
    "disk_sum",
    "disk_count",
)
