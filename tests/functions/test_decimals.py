import operator
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from martwright.functions.decimals import (
    DECIMAL,
    exact_add,
    exact_multiply,
    exact_subtract,
    plain_text,
    ratio,
)
from tests.support.rows import evaluate_column_function


def random_amount(rng: random.Random) -> Decimal:
    return Decimal(f"{rng.choice('+-')}{rng.randrange(10 ** rng.randint(1, 38))}e-9")


def exact_result(operation, left: Decimal, right: Decimal) -> Decimal | None:
    with localcontext(prec=100):
        result = operation(left, right).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        return result if abs(result) < 10**29 else None


@pytest.mark.parametrize(
    ("function", "operation"),
    [
        (exact_add, operator.add),
        (exact_subtract, operator.sub),
        (exact_multiply, operator.mul),
    ],
)
def test_arithmetic_is_exact_over_full_decimal_range(spark, function, operation):
    rng = random.Random(1)
    pairs = [(random_amount(rng), random_amount(rng)) for _ in range(2_000)]
    pairs += [
        (Decimal("1000.01"), Decimal("0.12345678")),
        (Decimal("-0.000000001"), Decimal("0.5")),
    ]
    expected = [exact_result(operation, *pair) for pair in pairs]
    assert (
        evaluate_column_function(spark, function, pairs, DECIMAL, DECIMAL) == expected
    )


@pytest.mark.parametrize("function", [exact_add, exact_subtract, exact_multiply])
def test_arithmetic_propagates_nulls(spark, function):
    assert evaluate_column_function(
        spark, function, [(None, Decimal(1)), (Decimal(1), None)], DECIMAL, DECIMAL
    ) == [None, None]


def test_plain_text_formats_nine_decimal_places(spark):
    amounts = [Decimal(0), Decimal("-12.5"), Decimal("1e-9")]
    assert evaluate_column_function(spark, plain_text, amounts, DECIMAL) == [
        "0.000000000",
        "-12.500000000",
        "0.000000001",
    ]


def test_ratio_returns_null_for_zero_or_null_denominator(spark):
    assert evaluate_column_function(
        spark, ratio, [(1, 3), (1, 0), (1, None)], "bigint", "bigint"
    ) == [1 / 3, None, None]
