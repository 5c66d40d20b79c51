"""Test that tables compress well when server ID cardinality exceeds Parquet's dictionary capacity."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge.sources.streams import read_archive_stream
from fleetgauge.sources.warehouse import Warehouse
from fleetgauge.streaming import ingest
from tests.comparison import assert_same_rows
from tests.samples import make_dataframe, make_reading

NUM_SERVERS = 10_000
ID_BYTES = 32


def test_high_cardinality_archive_compresses_below_raw_id_size(plain_spark, tmp_path):
    # One JSON line per synthetic server, containing only its ID.
    servers_df = plain_spark.range(NUM_SERVERS, numPartitions=1).selectExpr(
        "md5(string(id)) AS server_id"
    )
    archive_dir = str(tmp_path / "archive")
    warehouse = Warehouse(plain_spark, str(tmp_path / "warehouse"))
    servers_df.write.json(archive_dir)
    ingest.start_json_load(
        read_archive_stream(plain_spark, archive_dir), warehouse
    ).awaitTermination()

    assert_same_rows(warehouse.bronze.read().select("server_id"), servers_df)
    assert (
        sum(file.stat().st_size for file in Path(warehouse.root).rglob("*.parquet"))
        < 0.7 * NUM_SERVERS * ID_BYTES
    )


@pytest.mark.parametrize("by_date", [None, "timestamp"])
@pytest.mark.parametrize(("chosen", "expected"), [(None, "ZSTD"), ("snappy", "SNAPPY")])
def test_tables_use_zstd_unless_codec_is_configured(
    plain_spark, tmp_path, by_date, chosen, expected
):
    if chosen:
        plain_spark.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = make_dataframe(plain_spark, [make_reading()]).coalesce(1)
    Warehouse(plain_spark, str(tmp_path)).table("readings", df.schema, by_date).append(
        df
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == expected
