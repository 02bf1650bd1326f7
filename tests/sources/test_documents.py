import json

from martwright.cli import main
from martwright.sources.documents import DocumentSource, read_documents
from martwright.sources.raw import create_empty_raw_table
from martwright.sources.tables import read_table
from tests.support.rows import make_api_product, collect_sorted_tuples


def test_saved_documents_are_ingested_with_fallback(spark, tmp_path, output):
    # The error page and the response with the wrong payload shape are synthetic test data.
    documents = {
        "primary/monday.json": json.dumps([make_api_product(1)], indent=2),
        "fallback/monday.json": json.dumps({"products": [make_api_product(2)]}),
        "primary/tuesday.json": "<html>Back soon</html>",
        "fallback/tuesday.json": json.dumps(
            {"products": [make_api_product(3, title="Bouilloire é")]},
            ensure_ascii=False,
        ),
        "fallback/wednesday.json": "[]",
        "primary/notes.txt": "Not a payload",
    }
    for relative_path, text in documents.items():
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text(text, encoding="utf-8")
    sources = [
        DocumentSource("list", f"{tmp_path}/primary"),
        DocumentSource("object", f"{tmp_path}/fallback"),
    ]

    assert (
        read_documents(spark, sources).dtypes
        == create_empty_raw_table(spark, "product_responses").dtypes
    )
    assert (
        main(
            [
                "products",
                "--output",
                output,
                *(f"--source={shape}={folder}" for shape, folder in sources),
            ]
        )
        == 0
    )

    assert collect_sorted_tuples(
        read_table(spark, f"{output}/raw_products"), "id", "title"
    ) == [(1, "Kettle"), (3, "Bouilloire é")]
    assert collect_sorted_tuples(
        read_table(spark, f"{output}/ingestion_run_log"), "run_id", "status"
    ) == [
        ("monday", "success"),
        ("tuesday", "success"),
        ("wednesday", "failed"),
    ]
