"""Test URL verdicts against known values and a reference join, and check that the Bloom filter cascade is exact."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.llm import queries, statements
from farelake.llm.url_filter import BloomFilterCascade, TooManyKeysError, classify_urls
from tests.compare import assert_same_rows, physical_plan
from tests.llm.corpus import sort_rows, run_statement, with_clashing_columns
from tests.rows import values

# These URLs are synthetic test data.
EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/es/1?x=/en/1": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "x://org/a://b.com/de/\n": ("org", "/a://b.com/de/\n", "org/", "allow"),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
    "http://m.listed.com/en/": ("m.listed.com", "/en/", None, "block"),
    "http://m.listed.com/fr/": ("m.listed.com", "/fr/", "com/fr/", "allow"),
    "http://tie.net/": ("tie.net", "/", "tie.net", "block"),
    f"http://{'a.' * 9000}com/de/{'b' * 9000}": (
        f"{'a.' * 9000}com",
        f"/de/{'b' * 9000}",
        "com/de/",
        "block",
    ),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )


def test_sample_verdicts_match_sql_without_join_shuffle_or_python_udfs(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)

    assert_same_rows(
        verdicts_df, run_statement(statements.URL_VERDICTS, sample_dir, "pages")
    )
    assert not re.search("Join|Exchange|Python|Arrow", physical_plan(verdicts_df))


def test_handles_edge_case_urls_and_rules(spark):
    edge_cases = [
        ("TIE.net", None, "allow"),
        ("tie.net", "", "block"),
        (None, "/", "block"),
        ("org", "/en/2", None),
    ]
    rules_df = make_rules_df(spark, [*queries.URL_RULES * 2, *edge_cases])
    rows = [
        *enumerate(EXPECTED_VERDICTS),
        (0, next(iter(EXPECTED_VERDICTS))),
        (None, None),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )

    verdicts_df = classify_urls(
        pages_df,
        rules_df,
        spark.createDataFrame(pa.table({"host": ["listed.com", None, ""]})),
    )

    assert values(verdicts_df) == sort_rows(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in rows
    )


def test_handles_empty_rules_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        pa.table({"page_id": [1], "url": ["http://a.org/"]})
    )
    assert values(classify_urls(pages_df, make_rules_df(spark, []))) == [
        (1, "a.org", "/", None, "allow")
    ]
    assert classify_urls(
        pages_df.limit(0), make_rules_df(spark, queries.URL_RULES)
    ).isEmpty()


def test_sharded_cascades_match_single_cascade_despite_host_skew(spark):
    many_hosts = {
        f"http://site{n}.net/": "block" if n < 4 else "allow" for n in range(10)
    }
    skewed_host = {
        f"http://hot.net/{n:02}": "block" if n < 16 else "allow" for n in range(30)
    }
    urls = [*many_hosts, *skewed_host, None] * 2
    pages_df = spark.createDataFrame(
        pa.table({"page_id": range(len(urls)), "url": urls})
    )
    rules_df = make_rules_df(
        spark, [("hot.net", f"/{n:02}", "block") for n in range(16)]
    )
    blocklist_df = spark.range(4).selectExpr("concat('site', id, '.net') AS host")

    sharded_df = classify_urls(pages_df, rules_df, blocklist_df, max_keys=12)

    assert "Union" in physical_plan(sharded_df) and "Join" not in physical_plan(
        sharded_df
    )
    assert values(sharded_df) == values(classify_urls(pages_df, rules_df, blocklist_df))
    verdicts = {
        f"http://{host}{path}": verdict
        for _, host, path, _, verdict in values(sharded_df)
        if host
    }
    assert verdicts == many_hosts | skewed_host


def test_only_keys_present_in_universe_count_towards_max_keys(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    assert BloomFilterCascade.build(
        keys_df, keys_df.filter("length(key) = 1"), max_keys=10
    ).levels
    with pytest.raises(TooManyKeysError):
        BloomFilterCascade.build(keys_df, keys_df, max_keys=10)


def test_cascade_is_exact_over_universe_despite_high_false_positive_rate(spark):
    universe_df = spark.range(30_000).select(
        "id", F.concat(F.lit("key"), F.col("id")).alias("key")
    )
    keys_df = spark.range(0, 60_000, 7).select(
        F.concat(F.lit("key"), F.col("id")).alias("key")
    )

    cascade = BloomFilterCascade.build(keys_df, universe_df, error_rate=0.3)

    assert len(cascade.levels) >= 4
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("id") % 7 == 0)
    ).isEmpty()
