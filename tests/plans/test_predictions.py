"""Tests for the prediction models, covering holdout error and data leakage."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from martwright import queries
from martwright.plans.history.versions import build_deal_timelines
from martwright.plans.predictions import categories
from martwright.plans.predictions.deal_models import TRAIN_BEFORE, get_initial_states
from martwright.sources.raw import read_raw
from tests.support.rows import (
    collect_by_key,
    make_deal_row,
    make_product_row,
    write_tables,
)

WON = {"is_closed": "true", "is_closed_won": "true"}
LOST = {"is_closed": "true", "is_closed_lost": "true"}


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def openings(spark, data) -> pd.DataFrame:
    return to_indexed_pandas(
        get_initial_states(
            build_deal_timelines(read_raw(spark, data, "raw_deals")), TRAIN_BEFORE
        )
    )


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(df.columns[0])


def mean_squared_errors(
    scores: pd.Series, label: pd.Series, group: pd.Series, is_training: pd.Series
) -> list[float]:
    """Return the holdout MSE of the scores and of a baseline that predicts each group's training mean."""
    assert (
        set(scores.index) == set(label.index[~is_training])
        and np.isfinite(scores).all()
    )
    training_labels = label.where(is_training)
    baseline_scores = (
        training_labels.groupby(group, dropna=False)
        .transform("mean")
        .fillna(training_labels.mean())
    )
    return [
        ((predicted - label[~is_training]) ** 2).mean()
        for predicted in (scores, baseline_scores)
    ]


def reported_errors(
    output: str, load=lambda path: PipelineModel.load(path).stages
) -> list[float]:
    (report_path,) = Path(output).glob("*/*/quality.json")
    assert load(str(report_path.parent / "model"))
    metrics = json.loads(report_path.read_text())
    return [metrics["model"], metrics["baseline"]]


def test_win_model_beats_deal_source_win_rate_baseline(spark, data, openings, output):
    scores = to_indexed_pandas(
        queries.deal_win_model(spark, data, output)
    ).win_probability
    model_mse, baseline_mse = mean_squared_errors(
        scores, openings.won.astype(float), openings.deal_source, openings.is_training
    )
    assert scores.between(0, 1).all() and model_mse < baseline_mse
    assert reported_errors(output) == pytest.approx([model_mse, baseline_mse])


def test_cycle_model_beats_sales_pipeline_mean_baseline(spark, data, openings, output):
    scores = np.log1p(
        to_indexed_pandas(queries.deal_cycle_model(spark, data, output)).predicted_days
    )
    model_mse, baseline_mse = mean_squared_errors(
        scores,
        np.log1p(openings.actual_days),
        openings.pipeline_id,
        openings.is_training,
    )
    assert (scores >= 0).all() and model_mse < baseline_mse
    assert reported_errors(output) == pytest.approx(np.sqrt([model_mse, baseline_mse]))


def test_amount_model_beats_project_type_mean_baseline(spark, data, output):
    staged_df = queries.stg_deals(spark, data).where("deal_id is not null")
    deals = to_indexed_pandas(
        staged_df.selectExpr(
            "deal_id", "ln(amount) as label", "project_type", "created_at"
        )
    )
    is_training = deals.label.notna() & (deals.created_at < TRAIN_BEFORE)
    scores = np.log(
        to_indexed_pandas(
            queries.deal_amount_model(spark, data, output)
        ).estimated_amount
    )
    model_mse, baseline_mse = mean_squared_errors(
        scores, deals.label, deals.project_type, is_training
    )
    assert model_mse < baseline_mse
    assert reported_errors(output) == pytest.approx(np.sqrt([model_mse, baseline_mse]))


def test_category_model_beats_majority_class_baseline(spark, data, output):
    staged = to_indexed_pandas(
        queries.stg_products(spark, data).where(
            "product_id is not null and product_category != ''"
        )
    )
    training_counts = Counter(
        staged.product_category[staged.ingested_at < categories.TRAINING_CUTOFF]
    )
    scored = to_indexed_pandas(queries.product_category_model(spark, data, output))
    assert scored.predicted_category.isin(training_counts).all()
    holdout = scored[scored.index.isin(staged.index)]
    predictions = (
        holdout.predicted_category,
        max(training_counts, key=training_counts.get),
    )
    model_error, baseline_error = (
        (holdout.product_category != predicted).mean() for predicted in predictions
    )
    assert model_error < 0.3 < 0.7 < baseline_error
    reported = reported_errors(
        output, load=lambda path: spark.read.parquet(f"{path}/weights").count()
    )
    assert reported == pytest.approx([model_error, baseline_error])


def test_later_deal_versions_do_not_leak_into_scores(spark, tmp_path):
    rows = []
    for i in range(40):
        source, outcome = ("Referral", WON) if i % 2 else ("Cold call", LOST)
        rows += [
            make_deal_row(f"past-{i}", "2025-01-01", deal_source=source),
            make_deal_row(f"past-{i}", "2025-02-01", **outcome),
        ]
    rows += [
        make_deal_row(deal_id, "2026-01-01", deal_source="Cold call")
        for deal_id in ("still_open", "turned_around")
    ]
    rows += [
        make_deal_row("turned_around", "2026-02-01", deal_source="Referral", **WON)
    ]
    rows += [
        make_deal_row("referred", deal_source="Referral"),
        make_deal_row("unseen", deal_source="Fair", pipeline_id=None),
    ]
    data = write_tables(tmp_path, raw_deals=rows)

    probabilities = collect_by_key(
        queries.deal_win_model(spark, data), "deal_id", "win_probability"
    )

    assert (
        probabilities["turned_around"]
        == probabilities["still_open"]
        < probabilities["unseen"]
        < probabilities["referred"]
    )


@pytest.mark.parametrize("past_deals", [0, 1])
def test_scores_deals_with_zero_or_one_training_example(spark, tmp_path, past_deals):
    training_rows = [
        make_deal_row("past", "2025-01-01"),
        make_deal_row(
            "past", "2025-01-08", created_at="2025-01-01", amount="50", **WON
        ),
    ]
    data = write_tables(
        tmp_path, raw_deals=[*training_rows * past_deals, make_deal_row("new")]
    )
    expected = {
        queries.deal_win_model: ("win_probability", [0.5, 1]),
        queries.deal_cycle_model: ("predicted_days", [0, 7]),
        queries.deal_amount_model: ("estimated_amount", [1, 50]),
    }
    for query, (column, scores) in expected.items():
        assert collect_by_key(query(spark, data), "deal_id", column) == {
            "new": pytest.approx(scores[past_deals])
        }


@pytest.mark.parametrize(
    "known", [[], ["toys"], ["toys", "toys", "tools"]], ids=["none", "one", "two"]
)
def test_product_without_features_gets_training_category(spark, tmp_path, known):
    rows = [
        make_product_row(product_id, "2026-01-01", category=category)
        for product_id, category in enumerate(known)
    ]
    data = write_tables(
        tmp_path,
        raw_products=[*rows, make_product_row(9, title=None, price=None, category="")],
    )
    predicted = collect_by_key(
        queries.product_category_model(spark, data), "product_id", "predicted_category"
    )
    assert list(predicted) == [9] and predicted[9] in (known or [None])


def test_five_company_segments_explain_most_variance(spark, data):
    companies = to_indexed_pandas(queries.company_segments(spark, data))
    log_features = np.log1p(
        companies[["deal_count", "won_value", "open_value"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    clusters = scaled_features.groupby(companies.segment)
    assert (
        (scaled_features - clusters.transform("mean")) ** 2
    ).to_numpy().sum() <= 0.4 * math.prod(scaled_features.shape)
    assert list(clusters.groups) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("count", [1, 7])
def test_companies_with_identical_features_share_segment(spark, tmp_path, count):
    rows = [
        make_deal_row(str(i), primary_company_id=str(i), amount="0.7")
        for i in range(count)
    ]
    segments = collect_by_key(
        queries.company_segments(spark, write_tables(tmp_path, raw_deals=rows)),
        "company_id",
        "segment",
    )
    assert segments == {str(i): 1 for i in range(count)}


def test_classifies_1000_categories_using_full_hash_space(spark, tmp_path, output):
    def make_title(category_id: int) -> str:
        word = "".join("abcdefghij"[int(digit)] for digit in str(category_id))
        return f"{word} {word}x {word}y"

    rows = [
        make_product_row(i, "2026-01-01", title=make_title(i), category=str(i))
        for i in range(1_000)
    ]
    rows += [
        make_product_row(-i, title=make_title(i), category=None)
        for i in range(1, 1_000, 50)
    ]
    scored_df = queries.product_category_model(
        spark, write_tables(tmp_path / "data", raw_products=rows), output
    )
    predicted = collect_by_key(scored_df, "product_id", "predicted_category")
    assert predicted == {-i: str(i) for i in range(1, 1_000, 50)}
    weights = spark.read.parquet(f"{output}/product_category_model/*/model/weights")
    assert weights.groupBy().max("term").first()[0] > 0.99 * categories.NUM_HASH_BUCKETS
