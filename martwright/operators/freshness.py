"""Source freshness checks based on the time since the latest load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import elapsed_seconds


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and error thresholds for a source's age. Without ``error_after``, a stale source only warns."""

    warn_after: timedelta
    error_after: timedelta | None = None

    def status(self, age_seconds: Column) -> Column:
        """Return 'pass', 'warn' or 'error'. A null age gets the most severe status the thresholds allow."""
        status = F.when(age_seconds <= self.warn_after.total_seconds(), "pass")
        if self.error_after is None:
            return status.otherwise("warn")
        return status.when(
            age_seconds <= self.error_after.total_seconds(), "warn"
        ).otherwise("error")


def check_freshness(
    df: DataFrame,
    loaded_at: Column | str,
    thresholds: FreshnessThresholds,
    check_times: Sequence[datetime],
) -> DataFrame:
    """Return the age and status of the latest load at each check time, using a single scan of one column."""
    return (
        df.agg(F.max(loaded_at).alias("max_loaded_at"))
        .select(
            F.explode(F.lit(list(check_times))).alias("checked_at"), "max_loaded_at"
        )
        .withColumn("age_seconds", elapsed_seconds("max_loaded_at", "checked_at"))
        .withColumn("status", thresholds.status(F.col("age_seconds")))
    )
