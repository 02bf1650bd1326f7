from martwright.operators.reconcile import collect_differences, reconcile
from tests.support.rows import make_df


def make_layers(spark, **totals: tuple) -> dict:
    return {
        layer: make_df(spark, [row], "items bigint, value bigint")
        for layer, row in totals.items()
    }


def test_difference_reports_metric_name_and_both_values(spark):
    reconciled = reconcile(
        make_layers(spark, staging=(3, 10), good=(3, 10), bad=(3, 11))
    )
    assert collect_differences(reconciled) == ["value is 10 in staging but 11 in bad"]


def test_null_as_zero_applies_only_to_listed_columns(spark):
    reconciled = reconcile(
        make_layers(spark, staging=(0, 0), mart=(None, None)), null_as_zero=["value"]
    )
    assert collect_differences(reconciled) == ["items is 0 in staging but null in mart"]
