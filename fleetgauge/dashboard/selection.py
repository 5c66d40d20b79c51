"""The user's selection in the dashboard's three filters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetgauge.functions import clock
from fleetgauge.operators.silver import get_latest_date


@dataclass(frozen=True)
class Selection:
    """Selected server types, locations and date.

    None selects the default: any non-null type or location, and the latest date. An empty list
    disables the filter entirely. Values are matched exactly and never interpolated into SQL.
    """

    server_types: Sequence[str] | None = None
    locations: Sequence[str] | None = None
    metric_date: clock.Day | None = None

    def resolve(self, df: DataFrame) -> "Selection":
        """Return this selection with an unset date defaulted to the latest date in `df`, if any."""
        return (
            replace(self, metric_date=get_latest_date(df))
            if self.metric_date is None
            else self
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this selection. For a stored gold table, only the selected date's files are read."""
        use_latest_date = self.metric_date is None
        day = (
            df.agg(F.max("metric_date")).scalar()
            if use_latest_date
            else clock.date_literal(self.metric_date)
        )
        predicate = _label_filter("server_type", self.server_types) & _label_filter(
            "location", self.locations
        )
        return df.filter((col("metric_date") == day) & predicate)


def _label_filter(column: str, values: Sequence[str] | None) -> Column:
    if values is None:
        return col(column).isNotNull()
    return col(column).isin(list(values)) if values else lit(True)


DEFAULT_SELECTION = Selection()
