"""URL filtering with explicit site rules, falling back to association rules mined from labelled URLs.

Only built-in functions and Spark's FP-growth are used.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.corpus import lower_ascii
from linkloom.llm.selection import hash_sample
from linkloom.operators.joins import LookupTable, lookup
from linkloom.storage.workspace import (
    materialize,
    materialize_with_metrics,
    store_measured,
)

ALLOW, BLOCK = "allow", "block"

# Host keywords that usually indicate gambling, pornography, pill shops, spam or tracking.
SUSPICIOUS_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_URL = r"(?s)://([^/?#]*)([^?#]*)"
_TOKEN = r"[a-z\P{ASCII}]+"

# FP-growth enumerates every frequent subset of a basket. Above this basket size, the same rules are mined level-wise.
_LONGEST_FP_BASKET = 12


class SiteRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if missing."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = SUSPICIOUS_WORDS
) -> DataFrame:
    """Generate weak labels for unreviewed URLs: a ``url`` is ``blocked`` if any of its host tokens is in ``words``."""
    tokens = _tokenize_url(url_host(F.col("url")), F.lit(""))
    return pages.select(
        "url",
        F.arrays_overlap(tokens, F.lit([f"host:{word}" for word in words])).alias(
            "blocked"
        ),
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.9,
    min_count: int = 2,
    max_examples: int = 1_000_000,
) -> DataFrame:
    """Mine the minimal sets of host and path tokens that predict ``blocked`` for a labelled ``url``.

    Returns each rule's sorted ``tokens``, its ``support`` (the fraction of all examples that contain the tokens and are
    blocked, at least ``min_support`` and ``min_count`` examples) and its ``confidence``.

    Rules are fitted on a hash sample of at most ``max_examples`` distinct examples, using all of their tokens. Rows
    with nulls are ignored, and empty input returns no rules.
    """
    valid = labelled.select("url", F.col("blocked").cast("boolean")).dropna()
    sampled = hash_sample(valid, max_examples).repartition("url")
    examples, totals = materialize_with_metrics(
        sampled, n=F.count("*"), n_blocked=F.count_if("blocked")
    )
    min_blocked = max(min_support * totals["n"], min_count, 1)
    if totals["n_blocked"] < min_blocked:
        return labelled.sparkSession.sql(
            "SELECT array('') AS tokens, 0D AS support, 0D AS confidence LIMIT 0"
        )

    url = F.col("url")
    url_tokens = examples.withColumn(
        "token", F.explode(_tokenize_url(url_host(url), url_path(url)))
    )
    counts = url_tokens.groupBy("token").agg(
        F.count_if("blocked").alias("n_blocked"), F.count("*").alias("n")
    )
    frequent = materialize(counts.filter(F.col("n_blocked") >= min_blocked))
    singletons = frequent.select(F.array("token").alias("tokens"), "n", "n_blocked")
    confidence = F.col("n_blocked") / F.col("n")
    is_rule = confidence >= min_confidence

    # A token that is already a rule on its own cannot be part of another minimal rule.
    remaining = lookup(
        url_tokens, frequent.filter(~is_rule).select("token"), ["token"], "inner"
    )
    baskets = remaining.groupBy("url", "blocked").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    max_basket_size = F.coalesce(
        F.max(F.when(F.col("blocked"), F.size("tokens"))), F.lit(0)
    )
    baskets, metrics = materialize_with_metrics(
        baskets, n_blocked=F.count_if("blocked"), longest=max_basket_size
    )
    basket_counts = baskets.groupBy("tokens").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")
    )

    rules = singletons.filter(is_rule)
    if metrics["longest"] > _LONGEST_FP_BASKET:
        for mined in _mine_rules_by_size(
            materialize(basket_counts),
            singletons.filter(~is_rule),
            min_blocked,
            is_rule,
        ):
            rules = rules.unionByName(mined)
    elif metrics["longest"] > 1:
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=min((min_blocked - 1e-6) / metrics["n_blocked"], 1),
        )
        itemsets = fp_growth.fit(baskets.filter("blocked")).freqItemsets
        candidates = materialize(itemsets.select(F.sort_array("items").alias("tokens")))
        matched = _join_matching_rules(materialize(basket_counts), candidates)
        confident = materialize(
            _sum_counts_by_tokens(matched, F.col("rule.tokens")).filter(is_rule)
        )
        redundant = _join_matching_rules(confident.select("tokens"), confident).filter(
            "rule.tokens != tokens"
        )
        rules = rules.unionByName(
            confident.join(redundant.select("tokens"), "tokens", "left_anti")
        )
    return rules.select(
        "tokens",
        (F.col("n_blocked") / totals["n"]).alias("support"),
        confidence.alias("confidence"),
    )


def filter_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], block_rules: DataFrame
) -> DataFrame:
    """Classify each row by its ``url``, adding ``host``, ``path``, ``rule``, ``evidence`` and ``verdict`` columns.

    The longest match in ``site_rules`` takes precedence, with ties going to the first listed, and ``rule`` is its host
    and path. Otherwise the URL is blocked if it contains all tokens of any of the mined ``block_rules``, and allowed
    if not. ``evidence`` lists the tokens of the matching block rule with the highest confidence.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved, existing columns with
    the added names are overwritten, and empty input returns no rows.
    """
    url_parts = F.struct(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    parsed = pages.select(F.struct("*").alias("row"), url_parts.alias("place"))
    host = F.col("place.host")
    path = F.col("place.path")
    tokenized = parsed.withColumn("tokens", _tokenize_url(host, path))
    rank_key = F.struct("rule.confidence", "rule.support", "rule.tokens")
    matched = _join_matching_rules(
        materialize(tokenized.select("tokens").distinct()), block_rules
    )
    evidence = matched.groupBy("tokens").agg(
        F.max(rank_key)["tokens"].alias("evidence")
    )

    site_rule = _match_site_rule(host, path, site_rules)
    verdict = F.coalesce(
        site_rule["verdict"], F.when(F.col("evidence").isNotNull(), BLOCK), F.lit(ALLOW)
    )
    row = F.col("row")
    fields = {
        "host": host,
        "path": path,
        "rule": site_rule["name"],
        "evidence": F.col("evidence"),
        "verdict": verdict,
    }
    for name, value in fields.items():
        row = row.withField(name, value)
    return (
        lookup(tokenized, evidence, ["tokens"]).select(row.alias("row")).select("row.*")
    )


def _sum_counts_by_tokens(counts: DataFrame, tokens: Column) -> DataFrame:
    return counts.groupBy(tokens.alias("tokens")).agg(
        F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked")
    )


def _mine_rules_by_size(
    baskets: DataFrame, prefixes: DataFrame, min_blocked: float, is_rule: Column
) -> Iterator[DataFrame]:
    """Yield minimal rules level-wise (two tokens, then three and so on), extending the single-token ``prefixes``.

    An itemset that matches the same examples as one of its subsets is pruned: any rule containing it has a smaller
    equivalent with the same confidence. Segments of a long path that imply each other are therefore never combined.
    """
    while True:
        matched = _join_matching_rules(baskets, prefixes.select("tokens"))
        extensions = F.filter(
            "tokens", lambda token: token > F.array_max("rule.tokens")
        )
        extended = matched.withColumn("added", F.explode(extensions))
        counts = _sum_counts_by_tokens(
            extended, F.array_append("rule.tokens", F.col("added"))
        )
        subsets = F.transform(
            "tokens", lambda token: F.array_remove(F.col("tokens"), token)
        )
        exploded = counts.filter(F.col("n_blocked") >= min_blocked).withColumn(
            "part", F.explode(subsets)
        )
        joined = lookup(
            exploded,
            prefixes.selectExpr("tokens AS part", "n AS n_part"),
            ["part"],
            "inner",
        ).filter("n < n_part")
        pruned = (
            joined.groupBy("tokens", "n", "n_blocked")
            .count()
            .filter("count = size(tokens)")
            .drop("count")
        )
        itemsets, metrics = store_measured(pruned, n_stems=F.count_if(~is_rule))
        yield itemsets.filter(is_rule)
        if not metrics["n_stems"]:
            return
        prefixes = itemsets.filter(~is_rule)


def _tokenize_url(host: Column, path: Column) -> Column:
    """Return the distinct host and path tokens, prefixed with ``host:`` or ``path:``."""

    def tokenize(text: Column, part: str) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0),
            lambda word: F.concat(F.lit(f"{part}:"), word),
        )

    return F.array_distinct(
        F.concat(tokenize(host, "host"), tokenize(lower_ascii(path), "path"))
    )


def _match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    def compile_rule(rule: SiteRule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {rule.verdict!r}"
            )
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(compile_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose ``tokens`` are a subset of the row's tokens.

    An inverted index keys each rule by the token that appears in the fewest rules, so each row checks few candidates.
    """
    postings = materialize(
        rules.select(F.explode("tokens").alias("token"), F.struct("*").alias("rule"))
    )
    with_counts = lookup(postings, postings.groupBy("token").count(), ["token"])
    keyed_rules = with_counts.groupBy("rule").agg(
        F.min(F.struct("count", "token"))["token"].alias("token")
    )
    index = LookupTable(
        keyed_rules.groupBy("token").agg(F.collect_list("rule").alias("rules")),
        ["token"],
    )
    candidates = index.attach(df.withColumn("token", F.explode("tokens")), "inner")
    matching_rules = F.filter(
        "rules",
        lambda rule: F.size(F.array_except(rule["tokens"], F.col("tokens"))) == 0,
    )
    return candidates.select(*df.columns, F.explode(matching_rules).alias("rule"))
