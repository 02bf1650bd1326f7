import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators.latest import latest_per_key
from martwright.operators.windows import (
    Lead,
    Lag,
    Rank,
    RunningDecimalSum,
    RunningSum,
    SkewAwareWindows,
    PartitionSum,
    with_windows,
)
from tests.support.rows import make_df
from tests.support.sql import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return skewed data with two hot keys (one null), many small keys, tied scores and frequent null labels."""
    rng = random.Random(1)
    values = [
        (
            rng.choice(["large", None, f"small-{rng.randrange(60)}"]),
            serial,
            rng.choice([None, *range(15)]),
            rng.choice([None, "x", "y"]),
            Decimal(rng.randrange(10**26)).scaleb(-9),
        )
        for serial in rng.sample(range(600), 600)
    ]
    return make_df(
        spark,
        values,
        "key string, serial bigint, score int, label string, amount decimal(38,9)",
    )


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("keys", [["key"], []], ids=["per_key", "whole_table"])
class TestAgainstPlainWindows:
    def test_lag_and_lead(self, rows, keys):
        order_by = [F.desc("score"), "serial"]
        window = Window.partitionBy(*keys).orderBy(*order_by)
        expected = rows.withColumns(
            {
                "before": F.lag("label").over(window),
                "after": F.lead("label").over(window),
            }
        )
        assert_same_rows(
            with_windows(
                rows, keys, order_by, before=Lag("label"), after=Lead("label")
            ),
            expected,
        )

    def test_step_runs_before_window_functions(self, rows, keys):
        def deduplicate_by_score(df):
            return latest_per_key(df, [*keys, "score"], ["serial"])

        window = Window.partitionBy(*keys).orderBy("score")
        actual = with_windows(
            rows,
            keys,
            ["score"],
            step=deduplicate_by_score,
            from_storage=True,
            after=Lead("serial"),
        )
        assert_same_rows(
            actual,
            deduplicate_by_score(rows).withColumn(
                "after", F.lead("serial").over(window)
            ),
        )

    def test_ranks_and_sums_with_ties(self, rows, keys):
        window = Window.partitionBy(*keys).orderBy("score")
        expected = rows.withColumns(
            {
                "rank": F.rank().over(window).cast("bigint"),
                "so_far": F.sum("serial").over(window),
                "amount_so_far": F.sum("amount").over(window),
                "total": F.sum("amount").over(Window.partitionBy(*keys)),
            }
        )
        functions = {
            "so_far": RunningSum("serial"),
            "amount_so_far": RunningDecimalSum("amount"),
            "total": PartitionSum("amount"),
        }
        assert_same_rows(
            with_windows(rows, keys, ["score"], rank=Rank(), **functions), expected
        )


def test_windows_can_be_chained_across_a_filter(rows, huge):
    skew_aware = SkewAwareWindows.of(rows, ["key"])
    assert skew_aware.crowded.select("key").distinct().count() == 2
    label_changed = "label is distinct from before"
    actual = (
        skew_aware.with_windows(["serial"], before=Lag("label"))
        .where(label_changed)
        .with_windows(["serial"], until=Lead("serial"))
    )

    window = Window.partitionBy("key").orderBy("serial")
    changes = rows.withColumn("before", F.lag("label").over(window)).where(
        label_changed
    )
    assert_same_rows(
        actual.rows(), changes.withColumn("until", F.lead("serial").over(window))
    )


def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, -1, id div 6) as key", "id"
    )
    ranked_df = with_windows(skewed_df, ["key"], ["id"], number=Rank()).withColumn(
        "task", F.spark_partition_id()
    )
    tasks = (
        ranked_df.where("key = -1")
        .groupBy("task")
        .agg(F.count("*"), F.expr("every(number = id / 3 + 1)"))
        .collect()
    )
    assert sum(row_count for _, row_count, _ in tasks) == 200_000
    assert all(
        row_count < 70_000 and ranks_match for _, row_count, ranks_match in tasks
    )
