"""Test URL classification by rules and learned path templates. All sites are fictitious."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ridelake.llm import corpus, urls
from ridelake.llm.urls import RULES, PathTreeConfig, classify_urls, url_verdicts
from ridelake.runtime import materialize, create_local_df
from tests.llm.corpora import collect_sorted_by_id


def judged(spark, labelled_urls: list[tuple], rules=(), tree=PathTreeConfig()) -> list:
    pages_df = create_local_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(labelled_urls)],
        "page_id int, url string, bad boolean",
    )
    return collect_sorted_by_id(
        classify_urls(pages_df, F.col("bad"), rules, tree), "page_id"
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.org/en/12?x=/es/": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21#top": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "x://com/de/a://b/c": ("com", "/de/a://b/c", "com/de/", "block"),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(
        spark, [(url, None) for url in expected], RULES, PathTreeConfig(levels=2)
    )
    assert [row[1:5] for row in rows] == list(expected.values())


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark):
    names = [first + second for first in "ghijk" for second in "mnopqrst"]
    labelled_urls = [(f"http://a.test/user/{name}/ads", True) for name in names]
    labelled_urls += [(f"http://a.test/user/{name}/bio", False) for name in names]
    labelled_urls += [
        (f"http://a.test/{lang}/{i}", i == 0)
        for lang in ("en", "fr")
        for i in range(50)
    ]
    labelled_urls += [(f"http://a.test/tag/{i}", True) for i in range(30)]
    labelled_urls += [
        ("http://b.test/tag/1", True),
        *((f"http://c.test/p/{i}", True) for i in range(40)),
    ]
    expected = {
        "http://a.test/user/zoe/ads": ("block", "a.test/user/*/ads"),
        "http://a.test/user/zoe/bio": ("allow", "a.test/user/*/bio"),
        "http://a.test/en/777": ("allow", "a.test/{fr,…}/*"),
        "http://a.test/tag/777/": ("block", "a.test/tag/*"),
        "http://b.test/tag/2": ("allow", "b.test/*/*"),
        "http://c.test/never-seen": ("block", "c.test/*"),
    }
    rows = judged(spark, [*((url, None) for url in expected), *labelled_urls])
    assert [(row.verdict, row.template) for row in rows[: len(expected)]] == list(
        expected.values()
    )


def test_last_tree_level_distinguishes_deep_paths_by_full_suffix(spark):
    deep_url = "http://a.test" + "/x" * 15
    rows = judged(
        spark,
        [(f"{deep_url}/bad", True), (f"{deep_url}/good", False)] * 30,
        tree=PathTreeConfig(levels=2),
    )
    assert [row.verdict for row in rows[:2]] == ["block", "allow"]


def test_classifies_sample_without_python_udfs_or_reading_html(
    spark, sample, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(urls, "materialize", explain_and_materialize)
    rows = collect_sorted_by_id(
        explain_and_materialize(url_verdicts(spark, sample)), "page_id"
    )
    assert not re.search("Python|Arrow|Pandas|html", capsys.readouterr().out)
    for page, row in zip(
        collect_sorted_by_id(corpus.table(spark, sample, "pages"), "page_id"),
        rows,
        strict=True,
    ):
        assert row[1:3] == re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        assert (
            row.rule
            or row.verdict == "allow"
            or set(re.split(r"\W", row.host)) & set(urls.SPAM_WORDS)
        )
