"""Z-score outlier detection for CPU usage relative to a baseline."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Values more than this many standard deviations from their baseline are outliers.
Z_SCORE_THRESHOLD = 3

# In percentage points. Without this floor, any fluctuation on a server with near-constant usage would be an outlier.
MIN_DEVIATION = 1


def z_score(value: str, mean: str, stddev: str) -> Column:
    """Compute the signed z-score, using a standard deviation of at least `MIN_DEVIATION`."""
    return expr(f"({value} - {mean}) / greatest({stddev}, {MIN_DEVIATION})")


def is_outlier(score: str) -> Column:
    """Check whether the absolute z-score exceeds the threshold, at six decimals to ignore floating-point error."""
    # The first comparison short-circuits the expensive decimal rounding for almost all rows.
    return expr(
        f"abs({score}) > {Z_SCORE_THRESHOLD} AND round(abs({score}), 6) > {Z_SCORE_THRESHOLD}"
    )
