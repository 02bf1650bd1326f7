"""URL filter tests. The hosts and URLs defined here are synthetic."""

import itertools

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm import url_filter
from martwright.llm.queries import URL_RULES, URL_VERDICTS_SQL, get_url_verdicts
from martwright.llm.url_filter import ALLOW, BLOCK, RuleIndex, UrlRule, apply_url_rules
from tests.llm.support import get_physical_plan
from tests.support.rows import collect_by_key, make_df, collect_sorted_tuples
from tests.support.sql import assert_same_rows


@pytest.fixture(params=["broadcast", "joined"])
def either_route(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(url_filter, "MAX_BROADCAST_RULES", 0)


def assert_matches_reference_sql(spark, data_dir) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"create view pages as select * from '{data_dir}/pages.parquet'"
        )
        assert_same_rows(
            get_url_verdicts(spark, str(data_dir)),
            pa.table(connection.sql(URL_VERDICTS_SQL)),
        )


def test_rule_index_matches_brute_force_on_sample(spark, corpus):
    assert_matches_reference_sql(spark, corpus)


def test_rule_index_matches_brute_force_on_edge_case_urls(
    spark, tmp_path, either_route
):
    schemes = ["http://", "://", "", "a://b://"]
    hosts = [
        "",
        "org",
        ".org",
        "A.Example.ORG",
        "xexample.org",
        "example.org:80",
        "example.org.",
        "É.com",
        "telecom",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/\n",
        "/ES/",
        "/en/1",
        "/en/10?x",
        "/x/es/",
        "?/es/",
        "#/de/",
        "/de/" + "x" * 100_000,
    ]
    urls = [None, *map("".join, itertools.product(schemes, hosts, paths))]
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    assert_matches_reference_sql(spark, tmp_path)


def test_wildcards_tie_breaking_and_default_verdict(spark, either_route):
    rules = [
        UrlRule(BLOCK, "ads*.test"),
        UrlRule(BLOCK, "*", "/*track*.gif"),
        UrlRule(ALLOW, "tie.test", "/a"),
        UrlRule(BLOCK, "tie.test", "/a"),
        UrlRule(ALLOW, "tie.test", ""),
    ]
    expected = {
        "http://x.adserver.test/": ("ads*.test/", BLOCK),
        "http://loads.test/": (None, "review"),
        "http://ads.other/.test/": (None, "review"),
        "http://any/img/untracked.gif": ("*/*track*.gif", BLOCK),
        "http://tie.test/about": ("tie.test/a", BLOCK),
        "http://tie.test": ("tie.test", ALLOW),
        "http://tie.testing": (None, "review"),
    }
    verdicts = apply_url_rules(
        make_df(spark, zip(expected), "url string"), rules, default="review"
    )
    assert collect_by_key(verdicts, "url", "rule", "verdict") == expected


def test_candidates_include_only_rules_indexed_by_url_tokens():
    rules = [UrlRule(BLOCK, f"site{i}.com", "/ads/") for i in range(5_000)]
    index = RuleIndex(rules, {"com": 1_000, "ads": 100, "site7": 3})
    assert index.candidates("www.site7.com", "/ads/1") == [rules[7]]
    assert index.candidates("other.com", "/ads/1") == []


def test_preserves_rows_and_other_columns_without_a_shuffle(spark):
    rows = [("http://a.org/", "old", 1, "kept")] * 2
    pages = make_df(spark, rows, "url string, host string, rule int, token string")
    verdicts = apply_url_rules(pages, URL_RULES)
    assert (
        collect_sorted_tuples(verdicts, "host", "rule", "token")
        == [("a.org", "org/", "kept")] * 2
    )
    assert "Exchange" not in get_physical_plan(verdicts)
    assert apply_url_rules(pages.limit(0), []).count() == 0


@pytest.mark.parametrize(
    "fields",
    [("deny", "org"), (BLOCK, "Example.org"), (BLOCK, ""), (BLOCK, "org", "es")],
)
def test_rejects_invalid_rules(fields):
    with pytest.raises(ValueError):
        UrlRule(*fields)
