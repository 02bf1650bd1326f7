"""Column-level data quality tests for a model: not null, unique and accepted values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DataTest:
    """A test on a single column. Create instances with ``not_null``, ``unique`` or ``accepted_values``."""

    name: str
    column: str
    accepted: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.name}({self.column})"

    def suspects(self) -> Column:
        """Return a predicate for rows that may fail the test. All tests except 'not_null' ignore nulls."""
        value = F.col(self.column)
        if self.name == "not_null":
            return value.isNull()
        return value.isNotNull() & ~value.isin(*self.accepted)


def not_null(*columns: str) -> list[DataTest]:
    """Create a not-null test per column. Each row with a null counts as one failure."""
    return [DataTest("not_null", column) for column in columns]


def unique(*columns: str) -> list[DataTest]:
    """Create a uniqueness test per column. Each duplicated value counts as one failure."""
    return [DataTest("unique", column) for column in columns]


def accepted_values(values: Sequence[str], *columns: str) -> list[DataTest]:
    """Create an accepted-values test per column. Each distinct value not in ``values`` counts as one failure."""
    return [DataTest("accepted_values", column, tuple(values)) for column in columns]


@dataclass(frozen=True)
class DataTestResult:
    """A model's row count and the failure count of each failed test."""

    row_count: int
    failures: dict[str, int]


_ROW_COUNT_TEST_NO = -1


def _count_suspect_values(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Count the failing values of all tests in one scan, with the total row count under ``_ROW_COUNT_TEST_NO``."""

    def build_entry(test_no: int, value: Column) -> Column:
        return F.struct(
            F.lit(test_no).alias("test_no"), value.cast("string").alias("value")
        )

    entries = [
        F.when(test.suspects(), build_entry(test_no, F.col(test.column)))
        for test_no, test in enumerate(tests)
    ]
    unique_test_nos = [
        test_no for test_no, test in enumerate(tests) if test.name == "unique"
    ]
    return (
        df.select(
            F.inline(F.array(build_entry(_ROW_COUNT_TEST_NO, F.lit(None)), *entries))
        )
        .where("test_no is not null")
        .groupBy("test_no", "value")
        .agg(F.count("*").alias("occurrences"))
        .where(~F.col("test_no").isin(unique_test_nos) | (F.col("occurrences") > 1))
    )


def _count_failures(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row with ``row_count`` and an array of ``failures`` per test, even for empty input."""

    def sum_expr(test_no: int, measure: str) -> str:
        return f"coalesce(sum(if(test_no = {test_no}, {measure}, 0)), 0)"

    failures = (
        sum_expr(i, "occurrences" if test.name == "not_null" else "1")
        for i, test in enumerate(tests)
    )
    return _count_suspect_values(df, tests).selectExpr(
        f"{sum_expr(_ROW_COUNT_TEST_NO, 'occurrences')} as row_count",
        f"array({', '.join(failures)}) as failures",
    )


def _lookup_by_test_no(values: Sequence[str]) -> Column:
    return F.lit(list(values))[F.col("test_no")]


def failing_values(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each value that fails a test, cast to string, with its occurrence count."""
    return (
        _count_suspect_values(df, tests)
        .where(F.col("test_no") != _ROW_COUNT_TEST_NO)
        .select(
            _lookup_by_test_no([test.column for test in tests]).alias("column_name"),
            "value",
            "occurrences",
        )
    )


def failure_report(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test, including passing tests, with its failure count and status."""
    return (
        _count_failures(df, tests)
        .select(F.posexplode("failures").alias("test_no", "failures"))
        .select(
            _lookup_by_test_no([test.column for test in tests]).alias("column_name"),
            _lookup_by_test_no([test.name for test in tests]).alias("test_name"),
            "failures",
            F.expr("if(failures = 0, 'pass', 'fail')").alias("status"),
        )
    )


def run_tests(df: DataFrame, tests: Sequence[DataTest]) -> DataTestResult:
    """Run the tests eagerly so that a job can decide whether to continue."""
    counts = _count_failures(df, tests).first()
    return DataTestResult(
        counts.row_count,
        {str(test): count for test, count in zip(tests, counts.failures) if count},
    )


def _required_columns(tests: Sequence[DataTest]) -> list[str]:
    return list(dict.fromkeys(test.column for test in tests if test.name == "not_null"))


def null_columns(tests: Sequence[DataTest]) -> Column:
    """Return an array of the column names for which a row fails a not-null test."""
    return F.array_compact(
        F.array(
            *(F.when(F.isnull(column), column) for column in _required_columns(tests))
        )
    )


def filter_complete_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return the rows that pass all not-null tests."""
    return df.where(
        " and ".join(f"{column} is not null" for column in _required_columns(tests))
    )


def filter_incomplete_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return the rows that fail any not-null test, listing those tests in ``failed_tests``."""
    failed_tests = F.transform(
        null_columns(tests), lambda column: F.format_string("not_null(%s)", column)
    )
    incomplete_df = df.where(
        " or ".join(f"{column} is null" for column in _required_columns(tests))
    )
    return incomplete_df.withColumn("failed_tests", failed_tests)
