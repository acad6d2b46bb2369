"""Secret detection in text. A high-recall regex extracts candidates, and a random forest filters out false positives.

Features cover a candidate's length, character transitions, dictionary word coverage, document path and context words.
Texts are scanned within their partitions; only candidates are shuffled.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import slice_by_bytes, map_records
from linkloom.llm.corpus import deduplicate_by_id, pack_rows
from linkloom.llm.selection import hash_sample, top_k_by_weight
from linkloom.llm.spans import merge_spans_column, replace_spans
from linkloom.storage.workspace import materialize_with_metrics, output_folder

# Candidate patterns. The first one to match at a position wins, so multi-part secrets are captured whole.
_SECRET_PATTERNS = (
    # The full body of a private key block.
    r"PRIVATE KEY(?: BLOCK)?-----(?P<key_block>[A-Za-z0-9+/=\\\s]{16,}+)(?=-----END)",
    # The username and password before the host in a URL.
    r"""://(?P<login>[^\s"'/?#:@]*+:[^\s"'/?#@]++)(?=@)""",
    # The header, claims and signature of a JSON Web Token (JWT).
    r"(?<![\w+/-])(?P<web_token>eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++)",
    # A value of 8 or more characters after "=" or ":", either quoted or up to the next delimiter. Excludes URLs.
    r"""[=:][ \t]{0,3}(?P<quote>["'])(?![\w+]*+:?//)(?P<quoted>[^\s"']{8,}+)(?P=quote)""",
    r"""[=:][ \t]{0,3}["']?(?!//)(?P<assigned>[!#-&*+\-./0-9?-Z^_a-z~]{7,}[!#-&*+\-/0-9?-Z^_a-z~]={0,2})""",
    # Any run of 16 or more Base64 or Base64URL characters.
    r"""(?<![\w+/-])(?P<bare>[\w+/-]{16,}+(?:={1,2}(?![\w"']))?)""",
)
_CANDIDATE = re.compile("|".join(_SECRET_PATTERNS), re.ASCII)
_WORD = re.compile(r"[a-z]+")
_CONTEXT_CHARS = 48

# Context words that indicate a credential or a harmless identifier, and path words that indicate sample data.
_SECRET_WORDS = frozenset(
    "access api apikey auth bearer credential key pass passwd password pwd secret token".split()
)
_HARMLESS_WORDS = frozenset(
    "checksum commit digest etag example hash id md revision sha uuid version".split()
)
_SAMPLE_PATH_WORDS = frozenset(
    "doc docs example examples fixture fixtures mock sample samples test tests".split()
)
_WORD_HASH_BUCKETS = 16

_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CLASS_OF = {
    char: index for index, members in enumerate(_CHARACTER_CLASSES) for char in members
}
_N_CLASSES = len(_CHARACTER_CLASSES) + 1

_LETTERS_ONLY = bytes(
    code if bytes([code]).isalpha() else ord(" ") for code in range(256)
).lower()
_SHORTEST_WORD, _LONGEST_WORD = 3, 24
_BYTES_PER_SLICE = 1 << 23
_TRAINING_PARTITIONS = 8


@dataclass(frozen=True)
class SecretScanner:
    """Classifies candidates with a ``forest`` and its feature ``dictionary``. Without a forest, all are secrets."""

    forest: RandomForestClassificationModel | None
    dictionary: Sequence[str]
    threshold: float = 0.5

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add ``probability`` and ``is_secret`` to rows with a ``candidate``, ``before``, ``after`` and ``path``."""
        input_df = candidates.drop("probability", "is_secret")
        if self.forest is None:
            return input_df.withColumns(
                {"probability": F.lit(1.0), "is_secret": F.lit(True)}
            )
        predictions = self.forest.transform(_with_features(input_df, self.dictionary))
        scored_df = predictions.select(
            "row.*", vector_to_array(F.col("probability"))[1].alias("probability")
        )
        return scored_df.withColumn("is_secret", F.col("probability") >= self.threshold)

    def scan(self, docs: DataFrame, path_column: str | None = None) -> DataFrame:
        """Find and classify candidates. Repartitions to avoid skew, since one dump can contain most of them."""
        return self.judge(
            find_candidates(docs, path_column).repartition("doc_id", "start")
        )


def find_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Extract one row per potential credential, for manual labelling or classification.

    Returns ``doc_id``, the code point offsets ``start`` and ``end``, the ``candidate``, the context ``before`` and
    ``after`` it, and the document's ``path``. Null and empty texts have no candidates, and a null path is treated as
    empty. IDs follow ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    path = (
        (F.col(path_column) if path_column else F.lit(None))
        .cast("string")
        .alias("path")
    )
    df = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"), path
    )
    schema = "doc_id long, start long, end long, candidate string, before string, after string, path string"
    return map_records(df, _extract_candidates, schema)


def find_most_frequent_words(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the ``size`` most frequent lowercased words of ASCII letters, breaking ties alphabetically."""
    partial_counts = docs.select("text").mapInArrow(_count_words, "word string, n long")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return [
        row["word"]
        for row in top_k_by_weight(counts, F.col("n"), size, ["word"]).collect()
    ]


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = 50_000,
    n_trees: int = 40,
    max_depth: int = 10,
    seed: int = 0,
    model_dir: str | None = None,
) -> SecretScanner:
    """Train on labelled ``findings``: ``candidate``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    Samples at most ``max_findings`` distinct findings by hash. Rows with a null candidate or label are dropped, and
    other nulls are treated as empty. Unless both classes occur, the scanner fails safe and flags every candidate.
    The model is saved to the new directory ``model_dir``, which defaults to one under ``spark.checkpoint.dir``.
    """
    columns = ["candidate", "before", "after", "path", "is_secret"]
    sampled_df = hash_sample(
        findings.select(*columns).dropna(subset=["candidate", "is_secret"]),
        max_findings,
        seed,
    )
    # Bagging samples by row position, so make the partitioning and row order deterministic.
    sorted_df = sampled_df.repartition(
        _TRAINING_PARTITIONS, *columns
    ).sortWithinPartitions(*columns)
    label = F.col("row.is_secret").cast("boolean").cast("double").alias("label")
    features_df = _with_features(sorted_df, dictionary).select("features", label)
    train_df, label_stats = materialize_with_metrics(
        features_df, lowest=F.min("label"), highest=F.max("label")
    )
    if label_stats["lowest"] == label_stats["highest"]:
        return SecretScanner(None, dictionary)
    # Save and reload the model to drop its training summary, which holds the session and cannot be sent to tasks.
    model_path = output_folder(findings.sparkSession, model_dir, "secret-forest")
    RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed).fit(
        train_df
    ).save(model_path)
    return SecretScanner(RandomForestClassificationModel.load(model_path), dictionary)


def redact_secrets(
    docs: DataFrame, scan_results: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret flagged in ``scan_results`` with ``replacement`` in ``text``, preserving all columns."""
    spans = merge_spans_column(F.collect_list(F.struct("start", "end"))).alias("spans")
    joined_df = pack_rows(deduplicate_by_id(docs)).join(
        scan_results.filter("is_secret").groupBy("doc_id").agg(spans), "doc_id", "left"
    )
    redacted = replace_spans(F.split("row.text", ""), F.col("spans"), replacement)
    text = F.when(F.col("spans").isNotNull(), redacted).otherwise(F.col("row.text"))
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _extract_candidates(docs: list[dict]) -> Iterator[dict]:
    for doc in docs:
        text = doc.pop("text") or ""
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(match.lastgroup)
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield doc | {
                "start": start,
                "end": end,
                "candidate": text[start:end],
                "before": before,
                "after": after,
            }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BYTES_PER_SLICE):
            texts = batch["text"][row_slice].drop_null().cast(pa.binary()).to_pylist()
            normalized = pa.array(
                [text.translate(_LETTERS_ONLY) for text in texts], pa.string()
            )
            words, counts = (
                pc.ascii_split_whitespace(normalized).flatten().value_counts().flatten()
            )
            lengths = pc.binary_length(words).to_numpy()
            has_valid_length = (lengths >= _SHORTEST_WORD) & (lengths <= _LONGEST_WORD)
            yield pa.record_batch({"word": words, "n": counts}).filter(has_valid_length)


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``features`` vector."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()
    broadcast_automaton = candidates.sparkSession.sparkContext.broadcast(automaton)

    def featurize_batch(
        candidate: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.fill_null("").to_pylist()
                for column in (candidate, before, after, path)
            )
        )
        return pa.array(
            [_extract_features(*row, broadcast_automaton.value) for row in rows],
            pa.list_(pa.float64()),
        )

    feature_array = F.arrow_udf(featurize_batch, "array<double>")(
        "candidate", "before", "after", "path"
    )
    return candidates.select(
        F.struct("*").alias("row"), array_to_vector(feature_array).alias("features")
    )


def _extract_features(
    candidate: str, before: str, after: str, path: str, automaton: ahocorasick.Automaton
) -> list[float]:
    size = max(len(candidate), 1)
    transitions = [0.0] * _N_CLASSES**2
    for first, second in pairwise(
        _CLASS_OF.get(char, _N_CLASSES - 1) for char in candidate
    ):
        transitions[first * _N_CLASSES + second] += 1 / size
    entropy = -sum(n / size * math.log2(n / size) for n in Counter(candidate).values())
    n_sequential = sum(
        0 <= ord(second) - ord(first) <= 1 for first, second in pairwise(candidate)
    )
    covered = np.zeros(size, bool)
    for end_index, length in (
        automaton.iter(candidate.lower()) if len(automaton) else ()
    ):
        covered[end_index + 1 - length : end_index + 1] = True

    left, right, path_words = (
        _WORD.findall(text.lower()) for text in (before, after, path)
    )
    contexts = (left[-1:], left[-3:], right[:2])
    return [
        len(candidate),
        entropy,
        n_sequential / size,
        sum(char in string.hexdigits for char in candidate) / size,
        np.count_nonzero(covered) / size,
        *transitions,
        float(before.rstrip(" \t\"'").endswith(("=", ":"))),
        *(
            len(keywords.intersection(context))
            for context in contexts
            for keywords in (_SECRET_WORDS, _HARMLESS_WORDS)
        ),
        len(_SAMPLE_PATH_WORDS.intersection(path_words)),
        *_hash_word_features(left[-2:] + right[:1]),
        *_hash_word_features(path_words),
    ]


def _hash_word_features(words: list[str]) -> list[float]:
    counts = [0.0] * _WORD_HASH_BUCKETS
    for word in words:
        counts[zlib.crc32(word.encode()) % _WORD_HASH_BUCKETS] += 1
    return counts
