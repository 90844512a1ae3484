"""Tests for URL filtering rules and learned path templates."""

import pytest
from pyspark.sql import functions as F

from basinscope.llm.queries import URL_RULES
from basinscope.llm.url_filter import UrlRule, classify_urls
from tests.helpers import rows_of
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native_plan,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)


def pages(spark, rows):
    return make_dataframe(spark, rows, "url string, good boolean")


def make_slug(seed):
    return generate_text(seed, 4).replace(" ", "-")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://Example.COM/en/A?x=/y#z",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?next=http://b.net/es/", "example.com", "", None, "allow"),
        ("://net/fr/#top", "net", "/fr/", "net/fr/", "block"),
        ("http://ÉX.net:80/es/", "Éx.net:80", "/es/", None, "allow"),
        (
            f"http://long.invalid{'/a' * 50_000}",
            "long.invalid",
            "/a" * 50_000,
            None,
            "allow",
        ),
        *[(url, "", "", None, "allow") for url in ("example.net/es/1", "", None, None)],
    ]
    classified_df = classify_urls(
        pages(spark, [(case[0], None) for case in cases]), F.col("good"), URL_RULES
    )
    assert_native_plan(classified_df)
    assert sorted(
        rows_of(classified_df, "url", "host", "path", "rule", "verdict"), key=repr
    ) == sorted(cases, key=repr)


def test_merges_similar_branches_and_blocks_low_purity_templates(spark):
    def make_section_rows(name, is_good, host="a.invalid"):
        labels = [is_good] * 19 + [not is_good] + [None] * 10
        return [
            (f"http://{host}/{name}/{page}/{make_slug((name, page))}", label)
            for page, label in enumerate(labels)
        ]

    rows = [
        row
        for name in "news blog wiki help shop talk maps jobs".split()
        for row in make_section_rows(name, True)
    ]
    rows += (
        make_section_rows("tag", False)
        + make_section_rows("tag", True, "b.invalid")
        + make_section_rows("tag", False, "c.invalid")
    )
    rows += [
        ("http://d.invalid/0123456789abcdef0123", False),
        ("http://e.invalid/", None),
    ]
    classified_df = classify_urls(
        pages(spark, rows), F.col("good"), [UrlRule("allow", "c.invalid", "/")]
    )
    assert rows_of(classified_df.groupBy("host", "template", "verdict").count()) == [
        ("a.invalid", "/*/{n}/*", "allow", 240),
        ("a.invalid", "/tag/{n}/*", "block", 30),
        ("b.invalid", "/tag/{n}/*", "allow", 30),
        ("c.invalid", "/tag/{n}/*", "allow", 30),
        # Smoothing prevents a single negative label from blocking a template.
        ("d.invalid", "/*", "allow", 1),
        ("e.invalid", "/", "allow", 1),
    ]
    global_purity = (9 * 19 + 2) / (11 * 20 + 1)
    assert classified_df.filter("verdict = 'block'").first()["purity"] == pytest.approx(
        (1 + 10 * global_purity) / 30
    )


def test_handles_empty_input_column_conflicts_and_tied_rules(spark):
    assert classify_urls(pages(spark, []), F.col("good")).collect() == []
    rules = [UrlRule("block", "a.invalid", "/"), UrlRule("allow", "invalid", "/xy")]
    input_df = add_conflicting_columns(
        pages(spark, [("http://a.invalid/xy", True)]), "Host", "shape", "label"
    )
    classified_df = classify_urls(input_df, F.col("good"), rules)
    assert_conflicting_columns_preserved(classified_df, "shape", "label")
    assert classified_df.select("host", "verdict").first() == ("a.invalid", "block")
