"""Language identification with one interpolated Kneser-Ney character model per language.

Each task counts the character n-grams in its partition, then Spark aggregates the counts and derives the lower-order
continuation counts. A character's cost (negative log probability, in bits) is a sum of terms: a backoff penalty for
each of its contexts and a reduction for each known n-gram that ends with it.

Because costs are additive, scoring can be split into partial sums and the models need no pruning. The most frequent
terms are broadcast as size-bounded sorted hash arrays. The rest stay in a lookup table and are joined in as needed.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.binding import with_column_once
from linkloom.llm.anchors import window_hashes
from linkloom.llm.batches import (
    slice_by_bytes,
    broadcast_object,
    concat_text_bytes,
    expand_ranges,
    lists_by_row,
    map_texts,
)
from linkloom.llm.selection import split_by_size_budget
from linkloom.operators.joins import LookupTable, lookup
from linkloom.storage.workspace import materialize

UNDETERMINED = "und"

_SCORE_SCHEMA = "struct<costs: array<long>, n_chars: long, has_letter: boolean>"

# Costs are fixed-point integers, so sums do not depend on aggregation order.
_UNITS_PER_BIT = 1 << 24

# One past the last code point. Used as start-of-text padding and as the vocabulary size for unseen characters.
_START_SYMBOL = 0x110000
_SPACE = ord(" ")
_BYTES_PER_CHAR = 4
_BYTES_PER_SLICE = 1 << 20

# One fold of the training texts is held out from a trial model to estimate each language's scores on unseen texts.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5


@dataclass(frozen=True)
class _HashArray:
    """An array-backed map with sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each of ``keys``, or 0 if the key is missing."""
        if len(self.keys) == 0:
            return np.zeros(len(keys), self.values.dtype)
        indices = np.searchsorted(self.keys, keys)
        return self.values.take(indices, mode="clip") * (
            self.keys.take(indices, mode="clip") == keys
        )


class _EntropyProfile(NamedTuple):
    """A language's cross-entropy on n characters: mean ``usual_entropy``, variance ``variance + char_variance / n``."""

    usual_entropy: float = math.inf
    variance: float = 0.0
    char_variance: float = 0.0


class _CharNgrams:
    """Dictionary-encoded character n-grams: ``distinct`` holds rows of code points, ``which`` an index per position."""

    def __init__(self, texts: pa.Array, order: int):
        chars, offsets, self.has_letter = _normalise_texts(texts)
        self.lengths = np.diff(offsets)
        padded = np.insert(chars, np.repeat(offsets[:-1], order - 1), _START_SYMBOL)
        starts = expand_ranges(
            offsets[:-1] + (order - 1) * np.arange(len(texts)), self.lengths
        )
        encoded = pa.array(
            window_hashes(padded, order).take(starts)
        ).dictionary_encode()
        self.which = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[self.which] = starts
        self.distinct = padded[distinct_starts[:, None] + np.arange(order)]

    def terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted term keys and an index into them for each term type and distinct n-gram."""
        suffixes = [self.distinct[:, start:] for start in range(self.distinct.shape[1])]
        keys_by_type = [
            _term_keys(suffix, is_context)
            for suffix in suffixes
            for is_context in (False, True)
        ]
        keys, key_indices = np.unique(keys_by_type, return_inverse=True)
        return keys, key_indices.reshape(len(keys_by_type), -1)


@dataclass(frozen=True)
class _CommonTerms:
    """The broadcast part of the models: which terms are ``present``, and their ``costs`` per language."""

    order: int
    present: _HashArray
    costs: list[_HashArray]

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's per-language cost over the common terms, its length, and whether it contains a letter."""
        grams = _CharNgrams(texts, self.order)
        keys, key_indices = grams.terms()
        text_starts = np.cumsum(grams.lengths) - grams.lengths
        totals = np.empty((len(texts), len(self.costs)), np.int64)
        for total, lang_costs in zip(totals.T, self.costs):
            per_gram = round(
                math.log2(_START_SYMBOL) * _UNITS_PER_BIT
            ) + lang_costs.get(keys)[key_indices].sum(axis=0)
            total[:] = np.add.reduceat(per_gram.take(grams.which), text_starts)
        costs = lists_by_row(
            np.repeat(np.arange(len(texts)), len(self.costs)),
            pa.array(totals.ravel()),
            len(texts),
        )
        return pa.StructArray.from_arrays(
            [costs, grams.lengths, grams.has_letter], ["costs", "n_chars", "has_letter"]
        )

    def missing(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the text ``digest``, term ``key`` and count (``times``) of each non-broadcast term in each ``text``."""
        grams = _CharNgrams(batch["text"], self.order)
        keys, key_indices = grams.terms()
        is_missing = ~self.present.get(keys)
        rows = np.repeat(np.arange(len(batch)), grams.lengths)
        for indices in key_indices:
            positions = np.flatnonzero(is_missing[indices].take(grams.which))
            pairs, counts = np.unique(
                rows[positions] * len(keys) + indices[grams.which[positions]],
                return_counts=True,
            )
            row, term = np.divmod(pairs, len(keys))
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(row),
                    "key": keys[term],
                    "times": counts,
                }
            )


@dataclass(frozen=True)
class LanguageModels:
    """Models for ``languages`` (in code point order), split into ``common`` terms and an optional ``rare`` table.

    A text is rejected if its cross-entropy is more than ``tolerance`` standard deviations above its language's mean.
    """

    languages: dict[str, _EntropyProfile]
    common: _CommonTerms
    rare: LookupTable | None
    tolerance: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a ``guess`` struct with the ``lang`` of lowest ``cross_entropy`` (bits per character over ``n_chars``).

        ``score`` is that language's posterior probability among the known languages. ``rejected`` flags texts whose
        cross-entropy is implausibly high for it, such as texts in an unknown language. Null texts, texts without
        letters, and all texts if no language was fitted are ``UNDETERMINED`` and rejected, with a score of 0. Ties go
        to the first language in code point order.

        Each row is scored on its ``text`` alone, so null and duplicate ids have no effect. An existing ``guess`` column
        is replaced. Empty input returns an empty DataFrame.
        """
        common_bc = broadcast_object(docs.sparkSession, self.common)
        text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
        row = F.struct("*").alias("row")
        scores = map_texts(
            text,
            lambda texts: common_bc.value.measure(texts),
            _SCORE_SCHEMA,
            _BYTES_PER_SLICE,
        )
        if self.rare is None:
            rows = with_column_once(docs.select(row, "text"), "measured", scores)
        else:
            digest = F.unhex(F.sha2(text, 256)).alias("digest")
            partial_scores = docs.select(digest, scores.alias("measured")).distinct()
            rare_costs = self._rare_costs(
                docs.select(digest, text.alias("text")), common_bc
            )
            rows = lookup(
                docs.select(row, digest),
                self._completed(partial_scores, rare_costs),
                ["digest"],
            )
        return rows.select(
            F.col("row").withField("guess", self._guess(F.col("measured"))).alias("row")
        ).select("row.*")

    def _rare_costs(self, texts: DataFrame, common_bc: Broadcast) -> DataFrame:
        """Return a map from language to rare-term cost per ``digest``. Lookups are deduplicated before the join."""

        def find_missing_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slice_by_bytes(batch["text"], _BYTES_PER_SLICE):
                    yield from common_bc.value.missing(batch[rows])

        missing_terms = texts.mapInArrow(
            find_missing_terms, "digest binary, key long, times long"
        ).distinct()
        matched_terms = self.rare.attach(missing_terms, "inner").select(
            "digest", "times", F.inline("costs")
        )
        totals = matched_terms.groupBy("digest", "lang").agg(
            F.sum(F.col("times") * F.col("cost")).alias("cost")
        )
        return totals.groupBy("digest").agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "cost"))).alias("rare")
        )

    def _completed(self, partial_scores: DataFrame, rare_costs: DataFrame) -> DataFrame:
        def add_rare_cost(cost: Column, lang: Column) -> Column:
            return cost + F.coalesce(F.try_element_at("rare", lang), F.lit(0))

        scores = F.col("measured").withField(
            "costs", F.zip_with("measured.costs", self._names(), add_rare_cost)
        )
        return partial_scores.join(rare_costs, "digest", "left").select(
            "digest", scores.alias("measured")
        )

    def _names(self) -> Column:
        return F.lit(list(self.languages)).cast("array<string>")

    def _guess(self, scores: Column) -> Column:
        costs = F.when(scores["has_letter"], scores["costs"])
        n_chars = scores["n_chars"]
        min_cost = F.array_min(costs)
        best_idx = (F.array_position(costs, min_cost) - 1).cast("int")
        odds = F.aggregate(
            costs,
            F.lit(0.0),
            lambda acc, cost: acc + F.pow(2.0, (min_cost - cost) / _UNITS_PER_BIT),
        )
        profile = F.get(
            F.lit([list(p) for p in self.languages.values()]).cast(
                "array<array<double>>"
            ),
            best_idx,
        )
        mean_entropy, variance, char_variance = (
            profile[i] for i in range(len(_EntropyProfile._fields))
        )
        entropy = min_cost / _UNITS_PER_BIT / n_chars
        threshold = mean_entropy + self.tolerance * F.sqrt(
            variance + char_variance / n_chars
        )
        return F.struct(
            F.coalesce(F.get(self._names(), best_idx), F.lit(UNDETERMINED)).alias(
                "lang"
            ),
            F.coalesce(F.try_divide(F.lit(1), odds), F.lit(0.0)).alias("score"),
            entropy.alias("cross_entropy"),
            n_chars.alias("n_chars"),
            F.coalesce(entropy > threshold, F.lit(True)).alias("rejected"),
        )


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    discount: float = 0.75,
    false_rejection_rate: float = 1e-3,
    broadcast_terms: int = 2_000_000,
) -> LanguageModels:
    """Fit one model per ``lang`` on every n-gram in the full ``text`` of all ``docs``.

    Texts are lower-cased and runs of non-letters collapse to one space. The rejection threshold is calibrated on
    held-out texts to reject about ``false_rejection_rate`` of in-language texts; a language with too few texts to
    calibrate rejects nothing. At most ``broadcast_terms`` terms (up to 25 bytes each) are broadcast; this limit does
    not affect the result.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Empty input produces
    models with no languages.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "order must be positive, and discount must lie strictly between 0 and 1"
        )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = docs.select(
        "lang", F.make_valid_utf8("text").alias("text"), is_held_out.alias("held_back")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, held_back boolean, gram binary, n long",
    )
    counts = materialize(_count_all_orders(partial_counts, order))
    trial = _build_models(
        _compute_term_costs(counts.withColumn("n", F.col("n_trial")), discount),
        order,
        broadcast_terms,
    )
    predictions = trial.identify(labelled.filter("held_back")).select("lang", "guess")
    correct_predictions = (
        materialize(predictions).filter("lang = guess.lang").select("guess.*")
    )
    profiles, tolerance = _calibrate(correct_predictions, false_rejection_rate)
    models = _build_models(
        _compute_term_costs(counts, discount), order, broadcast_terms
    )
    return replace(models, languages=models.languages | profiles, tolerance=tolerance)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lower-case, space-terminated words. Return code points, offsets and a has-letter mask."""
    padded = [f"{text or ''} " for text in texts.cast(pa.large_string()).to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    raw = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_codes = np.flatnonzero(np.bincount(raw))
    char_map = np.full(unique_codes[-1] + 1, _SPACE, "<u4")
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    for code in unique_codes.tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    chars = char_map.take(raw)
    # Keep a space only after a letter, or as the sole character of a text with no letters.
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] |= ~np.logical_or.reduceat(keep_mask, offsets[:-1])
    idx = np.flatnonzero(keep_mask)
    return (
        chars.take(idx),
        np.searchsorted(idx, offsets),
        np.logical_or.reduceat(is_letter.take(raw), offsets[:-1]),
    )


def _term_keys(grams: np.ndarray, is_context: bool) -> np.ndarray:
    """Hash each row of code points to a key. With ``is_context``, hash its context (all but the last code point)."""
    chars = grams[:, :-1] if is_context else grams
    hashes = (
        window_hashes(chars.T, chars.shape[1])[0]
        if chars.shape[1]
        else np.zeros(len(chars), np.int64)
    )
    # Mix in the width, since window hashes collide across widths: "abc" has the same hash as "abbc".
    return hashes ^ (2 * grams.shape[1] + is_context)


def _utf32_term_keys(grams: pa.Array, is_context: pa.Array) -> pa.Array:
    """Compute ``_term_keys`` for variable-length UTF-32 n-grams."""
    data, offsets = concat_text_bytes(grams)
    sizes = np.diff(offsets)
    keys = np.empty(len(grams), np.int64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        chars = data[offsets[rows, None] + np.arange(size)].view("<u4")
        keys[rows] = np.where(
            is_context.take(rows), _term_keys(chars, True), _term_keys(chars, False)
        )
    return pa.array(keys)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
            .to_pylist()
        ):
            texts = batch["text"].filter(
                pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
            )
            for rows in slice_by_bytes(texts, _BYTES_PER_SLICE):
                grams = _CharNgrams(texts[rows], order)
                counts = np.bincount(
                    grams.which[np.repeat(grams.has_letter, grams.lengths)]
                )
                seen = np.flatnonzero(counts)
                buffers = [None, pa.py_buffer(grams.distinct[seen].tobytes())]
                encoded_grams = pa.Array.from_buffers(
                    pa.binary(_BYTES_PER_CHAR * order), len(seen), buffers
                )
                columns = {
                    name: pa.repeat(value, len(seen)) for name, value in group.items()
                }
                yield pa.record_batch(
                    columns
                    | {"gram": encoded_grams.cast(pa.binary()), "n": counts[seen]}
                )


def _count_all_orders(partial_counts: DataFrame, order: int) -> DataFrame:
    """Return ``n``, ``n_trial`` (excluding held-out texts) and ``uses`` (total occurrences) per ``lang`` and ``gram``.

    The highest order uses raw counts. Lower orders use continuation counts, i.e. distinct preceding characters.
    """
    n_trial = F.sum(F.when(~F.col("held_back"), F.col("n")).otherwise(0)).alias(
        "n_trial"
    )
    highest_order = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"), n_trial)
    )
    width = _BYTES_PER_CHAR * order
    suffixes = F.array(
        *(
            F.substring("gram", -_BYTES_PER_CHAR * size, width)
            for size in range(2, order + 1)
        )
    )
    exploded = highest_order.withColumn(
        "gram", F.explode(suffixes.cast("array<binary>"))
    )
    distinct = exploded.groupBy("lang", "gram").agg(
        F.max("n_trial").alias("n_trial"), F.sum("n").alias("uses")
    )
    by_suffix = distinct.groupBy(
        "lang", F.substring("gram", _BYTES_PER_CHAR + 1, width).alias("gram")
    )
    continuation_counts = by_suffix.agg(
        F.count("*"), F.count_if(F.col("n_trial") > 0), F.sum("uses")
    )
    return highest_order.withColumn("uses", F.col("n")).union(continuation_counts)


def _compute_term_costs(counts: DataFrame, discount: float) -> DataFrame:
    """Return each term's ``key``, ``uses``, and ``costs`` for the languages that contain it.

    An n-gram's probability is its discounted ``share`` plus its context's ``backoff`` weight times the lower-order
    probability. Its log probability is therefore the sum of the lower-order log probability, the log backoff weight,
    and a gain that is zero for unseen n-grams.
    """
    length = F.length("gram")
    seen = counts.filter("n > 0").withColumn(
        "context", F.substring("gram", F.lit(1), length - _BYTES_PER_CHAR)
    )
    context_stats = seen.groupBy("lang", "context").agg(
        F.sum("n").alias("total"),
        (discount * F.count("*") / F.sum("n")).alias("backoff"),
        F.sum("uses").alias("context_uses"),
        F.min("gram").alias("example"),
    )
    contexts = LookupTable(context_stats, ["lang", "context"])
    step = F.struct(
        length, ((F.col("n") - discount) / F.col("total")).alias("share"), "backoff"
    )
    steps = LookupTable(
        contexts.attach(seen, "inner").select("lang", "gram", step.alias("step")),
        ["lang", "gram"],
    )

    starts = F.sequence(F.lit(1), length, F.lit(_BYTES_PER_CHAR))
    suffix = F.explode(
        F.transform(starts, lambda start: F.substring("gram", start, length))
    )
    suffixes = steps.attach(
        seen.select("lang", "uses", F.col("gram").alias("whole"), suffix.alias("gram")),
        "inner",
    )
    chains = suffixes.groupBy("lang", "whole", "uses").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    top_step = F.element_at("steps", -1)
    lower_steps = F.slice("steps", 1, F.size("steps") - 1)
    lower_prob = F.aggregate(
        lower_steps,
        F.lit(1 / _START_SYMBOL),
        lambda acc, x: x["share"] + x["backoff"] * acc,
    )
    gain = 1 + top_step["share"] / (top_step["backoff"] * lower_prob)
    factors = chains.select(
        "lang", "whole", "uses", F.lit(False).alias("is_context"), gain.alias("factor")
    ).union(
        contexts.rows.select("lang", "example", "context_uses", F.lit(True), "backoff")
    )

    keyed = factors.withColumn(
        "key", F.arrow_udf(_utf32_term_keys, "long")("whole", "is_context")
    )
    cost = F.rint(-F.log2("factor") * _UNITS_PER_BIT).cast("long").alias("cost")
    return keyed.groupBy("key").agg(
        F.sum("uses").alias("uses"),
        F.collect_list(F.struct("lang", cost)).alias("costs"),
    )


def _build_models(terms: DataFrame, order: int, broadcast_terms: int) -> LanguageModels:
    """Build uncalibrated models with no rejection threshold. Each term is broadcast for all languages or for none."""
    terms = materialize(terms)
    languages = sorted(
        lang for (lang,) in terms.select(F.explode("costs.lang")).distinct().collect()
    )
    common, rare = split_by_size_budget(
        terms, F.col("uses"), F.size("costs"), broadcast_terms
    )
    table = common.select("key", F.inline("costs")).toArrow().sort_by("key")
    by_language = (table.filter(pc.equal(table["lang"], lang)) for lang in languages)
    costs = [
        _HashArray(lang_terms["key"].to_numpy(), lang_terms["cost"].to_numpy())
        for lang_terms in by_language
    ]
    keys = table["key"].unique().to_numpy()
    return LanguageModels(
        dict.fromkeys(languages, _EntropyProfile()),
        _CommonTerms(order, _HashArray(keys, np.ones(len(keys), bool)), costs),
        None if rare is None else LookupTable(rare.drop("uses"), ["key"]),
    )


def _calibrate(
    predictions: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, _EntropyProfile], float]:
    """Return per-language entropy profiles and the z-score tolerance that yields ``false_rejection_rate``.

    ``predictions`` holds the correctly classified held-out texts. Variance is regressed on inverse text length. The
    tolerance is the empirical quantile, floored at the normal quantile because small samples do not capture the tail.
    """
    entropy = F.col("cross_entropy")
    inverse_length = 1 / F.col("n_chars")
    slope = F.regr_slope(entropy**2, inverse_length) - 2 * F.avg(
        entropy
    ) * F.regr_slope(entropy, inverse_length)
    profile = F.struct(
        F.avg(entropy).alias("usual_entropy"),
        F.var_samp(entropy).alias("variance"),
        F.greatest(slope, F.lit(0.0)).alias("char_variance"),
    )
    by_language = predictions.groupBy("lang").agg(
        profile.alias("habit"), F.count(entropy).alias("n_texts")
    )
    profiles = LookupTable(
        by_language.filter(F.col("n_texts") >= _MIN_CALIBRATION_TEXTS), ["lang"]
    )
    stddev = F.sqrt(
        F.col("habit.variance") + F.col("habit.char_variance") * inverse_length
    )
    z_score = F.round(F.try_divide(entropy - F.col("habit.usual_entropy"), stddev), 2)
    quantile = (
        profiles.attach(predictions, "inner")
        .agg(F.percentile(z_score, 1 - false_rejection_rate))
        .first()[0]
    )
    tolerance = max(quantile or 0.0, NormalDist().inv_cdf(1 - false_rejection_rate))
    return {
        row["lang"]: _EntropyProfile(*row["habit"]) for row in profiles.rows.collect()
    }, tolerance
