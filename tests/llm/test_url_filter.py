"""Test site rules against handwritten cases and mined rules against a brute-force search. All URLs are synthetic."""

from __future__ import annotations

import random
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.url_filter import filter_urls, label_by_host_words, mine_block_rules
from tests.llm.corpora import index_by_id, read_sample_rows, table, words
from tests.support.compare import tuples

LABELLED_URL_SCHEMA = "url string, blocked boolean"

CASES = [
    ("https://a.net/x", "a.net", "/x", "net/", "block"),
    (
        "HTTP://WWW.Example.NET/en/Page?q=/de/#top",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://planet/x", "planet", "/x", None, "allow"),
    ("https://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    ("https://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    ("https://a.net?to=http://b.org/fr/", "a.net", "", None, "allow"),
    ("a.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("https://a.net/" + "x" * 200_000, "a.net", "/" + "x" * 200_000, "net/", "block"),
]


def test_longest_matching_site_rule_applies_to_edge_cases_and_empty_input(spark):
    empty_rules_df = mine_block_rules(table(spark, [], LABELLED_URL_SCHEMA))
    pages_df = table(spark, [case[:1] for case in CASES], "url string")
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["row", "tokens", "verdict"], F.lit("mine"))
    )
    result_df = filter_urls(conflicting_columns_df, queries.SITE_RULES, empty_rules_df)
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, actual), key=str) == sorted(CASES, key=str)
    assert tuples(result_df.select("row", "tokens").distinct()) == [("mine", "mine")]
    assert filter_urls(pages_df.limit(0), [], empty_rules_df).collect() == []


def test_mines_exactly_the_minimal_itemsets_meeting_support_and_confidence(
    cramped_spark,
):
    rng = random.Random(0)
    baskets = [set(rng.sample("abcdefg", rng.randint(0, 5))) for _ in range(400)]
    labels = [
        ({"a", "b"} <= basket or {"c", "d", "e"} <= basket) != (rng.random() < 0.05)
        for basket in baskets
    ]
    rows = [
        (f"x://1/{'/'.join(basket)}/{n}", label)
        for n, (basket, label) in enumerate(zip(baskets, labels))
    ]

    expected = {}
    for tokens in (
        combination
        for size in range(1, 6)
        for combination in combinations("abcdefg", size)
    ):
        matched = [
            label for basket, label in zip(baskets, labels) if basket.issuperset(tokens)
        ]
        if sum(matched) >= max(8, 0.8 * len(matched)) and not any(
            set(rule) < set(tokens) for rule in expected
        ):
            expected[tokens] = (sum(matched) / 400, sum(matched) / len(matched))
    labelled_df = table(
        cramped_spark,
        [*rows, *rows[:50], (None, True), ("x://1/a", None)],
        LABELLED_URL_SCHEMA,
    )
    rules = mine_block_rules(
        labelled_df, min_support=0.02, min_confidence=0.8
    ).collect()
    assert {
        tuple(token[-1] for token in rule.tokens): rule[1:] for rule in rules
    } == expected
    assert {("a", "b"), ("c", "d", "e")} <= set(expected)


def test_mined_rules_classify_unseen_urls_unless_a_site_rule_matches(spark):
    deep_path = "/".join(words("folders", 40))
    examples = [
        (
            f"https://{host}.test/{deep_path}/{page}/{n}",
            (host, page) == ("free", "prize"),
        )
        for host in ("free", "news")
        for page in ("prize", "story")
        for n in range(5)
    ]
    rules = mine_block_rules(table(spark, examples, LABELLED_URL_SCHEMA))
    urls = [
        "https://free.io/Prize",
        "https://free.io/story",
        "https://prize.io/free",
        "https://free.org/fr/prize",
    ]
    results = index_by_id(
        filter_urls(
            table(spark, [(url,) for url in urls], "url string"),
            queries.SITE_RULES,
            rules,
        )
    )
    assert [results[url].verdict for url in urls] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert results[urls[0]].evidence == ["host:free", "path:prize"]


@pytest.mark.parametrize("depth", [8, 40])
def test_mines_rule_from_individually_weak_tokens_among_many_stronger_predictors(
    spark, depth
):
    folders = words("folders", depth)
    deep_path = "/".join(folders)
    examples = [(f"x://1/{deep_path}/free/prize/{n}", True) for n in range(5)]
    examples += [(f"x://1/{'/'.join(folders[: n + 1])}", False) for n in range(depth)]
    examples += [(f"x://1/{deep_path}/{word}", False) for word in ("free", "prize")]
    examples += [
        (f"x://1/{word}/{n}", False) for word in ("free", "prize") for n in range(60)
    ]
    rules = mine_block_rules(table(spark, examples, LABELLED_URL_SCHEMA)).collect()
    assert list(map(tuple, rules)) == [
        (["path:free", "path:prize"], 5 / len(examples), 1.0)
    ]


def test_level_wise_mining_matches_fp_growth(spark, monkeypatch):
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdefg", rng.randint(0, 5))) for _ in range(300)]
    true_rules = [{"g"}, {"a", "b"}, {"c", "d", "e"}]
    rows = [
        (f"x://1/{'/'.join(basket)}/{n}", any(map(basket.issuperset, true_rules)))
        for n, basket in enumerate(baskets)
    ]
    labelled_df = table(spark, rows, LABELLED_URL_SCHEMA)
    expected = sorted(mine_block_rules(labelled_df).collect())
    monkeypatch.setattr("linkloom.llm.url_filter._LONGEST_FP_BASKET", 1)
    assert sorted(mine_block_rules(labelled_df).collect()) == expected
    assert {len(rule.tokens) for rule in expected} >= {1, 2, 3}


def test_weak_labels_match_whole_host_words(spark):
    urls = ["https://big-casino.test/", "https://roads.test/casino", None]
    labelled_df = label_by_host_words(
        table(spark, [(url,) for url in urls], "url string")
    )
    assert dict(labelled_df.collect()) == dict(zip(urls, [True, False, False]))


def test_url_verdicts_match_urlsplit_and_weak_labels_on_sample_data(spark, sample_dir):
    results = index_by_id(queries.url_verdicts(spark, sample_dir))
    weak_labels = dict(
        label_by_host_words(spark.read.parquet(f"{sample_dir}/pages.parquet")).collect()
    )
    agreements = []
    for page in read_sample_rows(sample_dir, "pages"):
        row = results[page["page_id"]]
        parts = urlsplit(page["url"] or "")
        assert (row.host, row.path) == (parts.netloc.lower(), parts.path)
        if row.rule is None:
            agreements.append((row.verdict == "block") == weak_labels[page["url"]])
    assert sum(agreements) / len(agreements) == pytest.approx(1, abs=0.02)
