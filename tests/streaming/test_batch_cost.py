"""Tests that a small micro-batch's cost is independent of table size and a large one is not processed twice."""

import pyarrow.parquet as pq
import pytest

from martwright.streaming import winners
from martwright.streaming.deals import (
    DealHistoryStream,
    LatestDealsStream,
    MonthlyMartStream,
)
from martwright.streaming.products import CatalogMartStream, ProductIngestStream
from tests.support.cost import count_input_rows, get_stage_metrics
from tests.support.rows import (
    make_arrow_table,
    make_deal_row,
    make_api_product,
    make_product_row,
    make_response_row,
)

SMALL, LARGE = 1_000, 10_000


def make_raw_row(source: str, key: int, day: str) -> dict:
    if source == "raw_deals":
        return make_deal_row(str(key), day, amount="1")
    if source == "raw_products":
        return make_product_row(key, day, price=float(key))
    return make_response_row(str(key), [make_api_product(key)], received_at=day)


@pytest.mark.parametrize(
    "stream",
    [
        LatestDealsStream,
        MonthlyMartStream,
        DealHistoryStream,
        CatalogMartStream,
        ProductIngestStream,
    ],
)
def test_rows_read_by_small_batch_do_not_scale_with_table_size(
    spark, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(winners, "PAGE_ROWS", 50)

    def measure_rows_read(table_size: int) -> int:
        job = stream(spark, str(tmp_path / f"output-{table_size}"))
        landing_dir = tmp_path / f"landing-{table_size}"
        landing_dir.mkdir()
        for day, keys in (
            ("2026-01-01", range(table_size)),
            ("2026-01-02", range(7, table_size, table_size // 10)),
        ):
            pq.write_table(
                make_arrow_table(
                    job.source, [make_raw_row(job.source, key, day) for key in keys]
                ),
                landing_dir / day,
            )
            query = job.follow(str(landing_dir)).trigger(availableNow=True).start()
            query.awaitTermination()
        return count_input_rows(spark, query.runId)

    rows_read_small = measure_rows_read(SMALL)
    rows_read_large = measure_rows_read(LARGE)
    assert 10 <= rows_read_large <= 1.5 * rows_read_small


def test_history_stream_shuffles_batch_once(spark, tmp_path, output):
    job = DealHistoryStream(spark, output)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for month in ("2026-01", "2026-02"):
        rows = [
            make_deal_row(str(key), f"{month}-{day:02d}")
            for key in range(250)
            for day in range(1, 21)
        ]
        pq.write_table(make_arrow_table(job.source, rows), landing_dir / month)
        query = job.follow(str(landing_dir)).trigger(availableNow=True).start()
        query.awaitTermination()
    shuffle_read_records = sum(
        stage.shuffleReadRecords() for stage in get_stage_metrics(spark, query.runId)
    )
    assert len(rows) <= shuffle_read_records <= 1.5 * len(rows)
