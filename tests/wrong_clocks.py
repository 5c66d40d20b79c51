"""Two days of synthetic readings. Each day starts with a sender whose faulty clock gives each reading a different date."""

from pathlib import Path

from tests.samples import timestamp_at, make_reading, write_tables

NUM_WRONG_DATES = 40
READINGS_PER_DAY = 40_000
NUM_VALID_READINGS = 2 * (NUM_WRONG_DATES + READINGS_PER_DAY)

# Sorting one day's readings takes about twice this many bytes.
UNSORTED_WRITE_MEMORY_LIMIT = 100 * READINGS_PER_DAY


def write(data_dir: Path) -> str:
    """Create a data directory with all readings in one file, preceded by a reading with a null timestamp."""
    rows = [make_reading("undated", None)]
    for day in range(2):
        rows += [
            make_reading(
                "wrong",
                timestamp_at(days=-days_back - 1),
                ingest_timestamp=timestamp_at(days=day),
            )
            for days_back in range(NUM_WRONG_DATES)
        ]
        rows += [
            make_reading("right", timestamp_at(days=day, milliseconds=offset_ms))
            for offset_ms in range(READINGS_PER_DAY)
        ]
    return write_tables(data_dir, raw_readings=rows)
