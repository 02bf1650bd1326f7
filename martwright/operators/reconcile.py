"""Reconcile totals across layers that should represent the same rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.stacking import union_with_label


class ReconciliationError(RuntimeError):
    """Raised when a written table's totals do not match its input."""


def reconcile(
    layers: Mapping[str, DataFrame], null_as_zero: Collection[str] = ()
) -> DataFrame:
    """Compare each layer's single row of totals against the first layer.

    Each output row has its ``layer`` and a list of ``differences``, each naming a metric and both values.
    Comparisons are null-safe; metrics in ``null_as_zero`` treat null as zero.
    """
    base_layer, base_df = next(iter(layers.items()))
    metrics = base_df.columns

    def describe_mismatch(metric: str) -> Column:
        expected = F.col("_base")[metric]
        actual = F.col(metric)
        message = F.format_string(
            f"{metric} is %s in {base_layer} but %s in %s", expected, actual, "layer"
        )
        if metric in null_as_zero:
            expected = F.zeroifnull(expected)
            actual = F.zeroifnull(actual)
        return F.when(~expected.eqNullSafe(actual), message)

    # The collected list has only one entry per layer.
    combined_df = union_with_label("layer", layers).agg(
        F.collect_list(F.struct("layer", *metrics)).alias("_layers"),
        F.max(F.when(F.col("layer") == base_layer, F.struct(*metrics))).alias("_base"),
    )
    differences = F.array_compact(F.array(*map(describe_mismatch, metrics))).alias(
        "differences"
    )
    return combined_df.select(F.inline("_layers"), "_base").select(
        "layer", *metrics, differences
    )


def collect_differences(reconciled_df: DataFrame) -> list[str]:
    """Collect the differences from all layers. Returns an empty list if the totals match."""
    return [
        difference for row in reconciled_df.collect() for difference in row.differences
    ]
