"""Tests for Bloom filter cascades and the URL rules that use them. The URLs are synthetic."""

import random
import re

from pyspark.sql.functions import col, expr, lit

from arearisk.llm import queries
from arearisk.llm.bloom_cascade import BloomCascade
from arearisk.llm.url_filter import apply_url_rules
from arearisk.runtime import create_literal_df
from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)

RULE_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_url_filter(pages, rules):
    for page_id, url in pages:
        after_scheme = (url or "").partition("://")[2]
        host = re.split("[/?#]", after_scheme)[0]
        host, path = plain.lower(host), re.split("[?#]", after_scheme[len(host) :])[0]
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(60_000).selectExpr("string(id % 50000) AS key")
    cascade = BloomCascade.of(universe.filter("int(key) % 25 = 0"), universe, 50_000)
    assert len(cascade.levels) > 2
    assert 64 * sum(len(level.words) for level in cascade.levels) < 16 * 2000
    assert universe.filter(
        cascade.contains(col("key")) != expr("int(key) % 25 = 0")
    ).isEmpty()


def test_sample_pages_match_reference_without_a_join(spark, tables, capsys):
    verdicts = queries.url_verdicts(spark, tables)
    pages = read_table_rows(tables, "pages", "page_id", "url")
    rules = spark.sql(queries.URL_RULES_SQL)
    assert sort_rows(verdicts) == sort_rows(
        reference_url_filter(pages, rules.collect())
    )
    verdicts.explain()
    assert not re.search("Join|Exchange|Python|Arrow|html", capsys.readouterr().out)


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "x://a.com?u=b://c/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/",
        "http://example.com/EN/",
        "http://notexample.com/en/",
    ]
    urls += ["http://example.com:80/en/", "http://a.net/es#/", "http://É.net/fr/\n?"]
    urls += ["://..net/es/", f"http://{'a.' * 20_000}example.com/en/{'x' * 100_000}"]
    rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    pages = with_conflicting_columns(
        create_literal_df(spark, rows, "page_id long, url string")
    )
    rules = spark.sql(queries.URL_RULES_SQL)
    actual = apply_url_rules(pages.withColumn("rule", lit(1)), rules)
    assert sort_rows(actual.select(*RESULT_COLUMNS)) == sort_rows(
        reference_url_filter(rows, rules.collect())
    )
    assert actual.first()[2 : 2 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS
    assert apply_url_rules(pages.limit(0), rules).collect() == []
    assert (
        apply_url_rules(pages, rules.limit(0), "block")
        .filter("verdict <> 'block'")
        .isEmpty()
    )


def test_applies_large_rule_list_in_multiple_passes(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_length):
        labels = rng.choices("abcde", k=rng.randint(max_length - 1, max_length))
        return ".".join(labels), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, max_length))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(200)
    ]
    rows = [
        (page_id, "https://" + "".join(generate_host_and_path(4)))
        for page_id in range(3000)
    ]
    pages = create_literal_df(spark, rows, "page_id long, url string")
    rules_df = create_literal_df(
        spark, [*rules, ("block", None, "/"), ("block", "", None)], RULE_SCHEMA
    )
    actual = apply_url_rules(pages, rules_df, rules_per_pass=100)
    assert sort_rows(actual.select(*RESULT_COLUMNS)) == sort_rows(
        reference_url_filter(rows, rules)
    )
