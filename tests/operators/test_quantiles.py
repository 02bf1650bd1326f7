import math
import random
import statistics

from martwright.operators.quantiles import median, percentile, with_cumulative_counts
from tests.support.rows import collect_by_key, make_df


def test_quantiles_match_python_reference(spark, either_size):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.randrange(-100, 100) for _ in range(size))
        for size in (1, 2, 3, 10, 20, 401)
    }
    rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ] + [(0, None)]
    histogram = (
        make_df(spark, rows, "key int, value int").groupBy("key", "value").count()
    )

    actual = (
        with_cumulative_counts(histogram, ["key"], "value", "count")
        .groupBy("key")
        .agg(median("value").alias("median"), percentile("value", 95).alias("p95"))
    )

    expected = {
        size: (statistics.median(group), group[math.ceil(size * 0.95) - 1])
        for size, group in groups.items()
    }
    assert collect_by_key(actual, "key", "median", "p95") == expected | {
        0: (None, None)
    }
