"""Find exact and near-duplicate passages across documents using collinear chaining.

1. Select seeds from each document (by default, all shingles), densely enough that every passage contains one.
2. Join each occurrence of a seed to its earliest occurrence, so the number of matches grows linearly rather than
   quadratically with the number of copies.
3. Chain the matches for each document pair, and extend each chain's alignment as far as the actual words match.
4. Where seeds are dense enough for a passage that is not yet covered, use the rarest as probes against all earlier
   occurrences that could be the rarest seed of its source. Chain and align the candidates whose contexts share
   enough bigrams.
5. When a probe has many candidate sources, align the most similar first, then the rest for whatever remains uncovered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.llm.anchors import window_maxima
from linkloom.llm.batches import (
    chunk_records,
    expand_ranges,
    map_records,
    run_start_mask,
)
from linkloom.llm.corpus import WHITE_SPACE, deduplicate_by_id, pack_rows
from linkloom.llm.pair_alignment import (
    POSITION_DTYPE,
    Diagonals,
    align_pairs,
    split_by_group,
)
from linkloom.llm.parcels import by_address, serialize_chunks, deserialize_with_counts
from linkloom.llm.passage_rule import PassageRule
from linkloom.llm.seeds import (
    SEED_HIT_DTYPE,
    SeedIndex,
    Shard,
    ascending,
    lookup_indices,
)
from linkloom.llm.spans import remove_word_spans, merge_spans_column
from linkloom.llm.stretches import TextLayout, compact_segments
from linkloom.llm.surroundings import (
    ANY_LEVEL,
    AS_RARE_AS_NEXT,
    CANDIDATE_SCHEMA,
    HIGH_FANOUT_THRESHOLD,
    EXCERPT_SCHEMA,
    OCCURRENCE_SCHEMA,
    find_candidate_pairs,
    excerpt,
    build_anchor_bloom_filter,
    surround,
)
from linkloom.operators.joins import skew_safe_join
from linkloom.storage.workspace import releasing_shuffles, store, store_measured

_PASSAGE_SCHEMA = "doc_id long, start int, end int, source_id long, source_start int, source_end int, identity double"
_SEED_HITS_SCHEMA = "doc_id long, n_words long, leads binary, in_doubt binary"
_MATCHES_SCHEMA = "doc_id long, source_id long, starts binary, source_starts binary"
_REQUEST_FIELDS = (
    "bucket: int, n_places: long, source_id: long, source_start: int, level: int"
)
_PROBES_SCHEMA = f"doc_id long, starts binary, searching array<int>, asked array<struct<{_REQUEST_FIELDS}>>"
_OCCURRENCES_PER_GROUP = 1 << 14
_SMALLEST_PART = 64 << 20
_WORDS_PER_BATCH = 1 << 17


def find_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find passages that duplicate text from a document with a smaller id.

    Text is tokenized on whitespace and compared with A-Z lowercased. Returns one row per passage: ``doc_id``, the
    word positions ``start`` and ``end``, ``source_id``, ``source_start``, ``source_end`` and the ``identity`` of the
    alignment. Passages may overlap. Duplicates within a document are ignored. Once words are covered, additional
    sources are searched for only if they could also cover another seed.

    Null, empty and short texts have no passages. Ids are handled by ``corpus.deduplicate_by_id``, other columns are
    ignored, and empty input returns no rows. The result does not depend on the partitioning.
    """
    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    with releasing_shuffles(docs.sparkSession):
        index = SeedIndex(
            texts, rule.seed_words, rule.seed_window, echo_words=rule.min_words
        )
        dense = store(
            index.map_shards(
                index.shared,
                partial(_find_earliest_matches, rule=rule),
                _SEED_HITS_SCHEMA,
            )
        )
        hits, candidate_masks = (
            dense.drop("in_doubt").dropna(),
            dense.select("doc_id", "in_doubt").dropna(),
        )
        pairs = store(
            map_records(hits, partial(_find_likely_sources, rule=rule), _MATCHES_SCHEMA)
        )
        passages = store(_aligned(pairs, texts, rule))

        for defer_high_fanout in (True, False):
            covered = passage_spans(passages).select("doc_id", "spans")
            hits_with_spans = hits.join(covered, "doc_id", "left")
            probes = store(
                map_records(
                    hits_with_spans, partial(_select_probes, rule=rule), _PROBES_SCHEMA
                )
            )
            if probes.isEmpty():
                break
            candidates = _find_candidate_sources(
                probes, candidate_masks, index, rule, defer_high_fanout
            )
            pairs = (
                candidates.select("doc_id", "source_id")
                .distinct()
                .join(probes["doc_id", "starts"], "doc_id")
            )
            aligned = _aligned(store(pairs), texts, rule).join(
                covered, "doc_id", "left"
            )
            is_covered = F.exists(
                "spans",
                lambda span: (span["start"] <= F.col("start"))
                & (F.col("end") <= span["end"]),
            )
            passages = passages.union(
                store(
                    aligned.filter(~F.coalesce(is_covered, F.lit(False))).drop("spans")
                )
            )
            high_fanout_docs = candidates.filter("is_crowded").select("doc_id")
            if high_fanout_docs.isEmpty():
                break
            hits = hits.join(high_fanout_docs, "doc_id", "left_semi")
    return passages


def passage_spans(passages: DataFrame) -> DataFrame:
    """Aggregate ``passages`` by ``doc_id`` into merged word ``spans`` and distinct ``source_ids``."""
    return passages.groupBy("doc_id").agg(
        merge_spans_column(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("source_id")).alias("source_ids"),
    )


def remove_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Remove the passages detected by ``find_passages`` from ``text``, preserving all other columns."""
    with_spans = pack_rows(deduplicate_by_id(docs)).join(
        passage_spans(find_passages(docs, rule)), "doc_id", "left"
    )
    text = remove_word_spans(F.col("row.text"), F.col("spans"), WHITE_SPACE)
    return with_spans.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _min_seed_count(rule: PassageRule) -> int:
    return math.ceil(rule.intact_runs(rule.seeded_words) / rule.seed_window)


def _find_earliest_matches(
    shard: Shard, parcels: pa.Table, rule: PassageRule
) -> pa.Table:
    """Return the serialized seed hits (``leads``) of each document whose hits are dense enough for a passage.

    An extra row holds the ``in_doubt`` bitmask, with one bit per word of the shard. It marks candidate regions, where
    seeds shared with any other document reach that density. Passages and their sources can only occur in these
    regions. The ``_levels`` of the marked seeds are appended to the bitmask.
    """
    (hits, bounds, counts), min_seeds, sizes = (
        shard.leads(parcels),
        _min_seed_count(rule),
        np.diff(shard.offsets),
    )
    seeds = np.flatnonzero(counts > 0)
    ends = seeds[min_seeds - 1 :]
    is_dense = np.zeros(len(sizes), bool)
    is_dense[
        shard.owners[ends.compress(ends - seeds[: len(ends)] <= 2 * rule.min_words)]
    ] = True
    is_dense &= sizes >= rule.seeded_words
    seeds = seeds.compress(is_dense[shard.owners[seeds]])

    # A source can be shorter than its passage.
    layout = TextLayout((sizes + rule.min_words) * is_dense, rule.seed_window)
    positions = seeds + (layout.offsets - shard.offsets)[shard.owners[seeds]]
    is_shared, ranks, n_hits = (
        layout.zeros(bool),
        layout.zeros(np.int8),
        np.diff(bounds),
    )
    # If a seed occurs only twice, the later occurrence cannot be a source.
    is_last = shard.marked(np.repeat(shard.offsets[:-1], n_hits) + hits["start"])[
        seeds
    ] & (counts[seeds] == 2)
    is_shared[positions], ranks[positions] = (
        True,
        _frequency_ranks(counts[seeds]) * ~is_last,
    )
    is_shared, ranks = (
        window_maxima(values, rule.seed_window) for values in (is_shared, ranks)
    )
    candidate_mask = rule.in_doubt(is_shared, is_shared, layout.breaks)
    is_candidate, levels = (
        _windows_to_seed_mask(windows, rule)[positions]
        for windows in (candidate_mask, _levels(ranks, candidate_mask, rule))
    )
    flags = (
        np.packbits(shard.marked(seeds.compress(is_candidate))).tobytes()
        + levels.compress(is_candidate).tobytes()
    )

    candidate_docs = np.flatnonzero(layout.any(candidate_mask))
    layout = TextLayout(sizes[candidate_docs] - rule.seed_words + 1, rule.seed_window)
    starts = hits["start"][
        expand_ranges(bounds[candidate_docs], n_hits[candidate_docs])
    ]
    is_hit = layout.zeros(bool)
    is_hit[np.repeat(layout.offsets[:-1], n_hits[candidate_docs]) + starts] = True
    dense = candidate_docs[
        layout.any(
            rule.has_room(window_maxima(is_hit, rule.seed_window), layout.breaks)
        )
    ]

    payloads = serialize_chunks(
        hits.take(expand_ranges(bounds[dense], n_hits[dense])),
        [0, *np.cumsum(n_hits[dense])],
    )
    mask_column = pa.array([flags, *[None] * len(payloads)], pa.binary())
    doc_columns = {"doc_id": shard.ids[[0, *dense]], "n_words": sizes[[0, *dense]]}
    return pa.table(
        {
            **doc_columns,
            "leads": pa.array([None, *payloads], pa.binary()),
            "in_doubt": mask_column,
        }
    )


def _frequency_ranks(counts: np.ndarray) -> np.ndarray:
    """Bucket seed ``counts`` on a log2 scale, so counts with the same bit length share a rank."""
    return np.frexp(counts)[1]


def _levels(ranks: np.ndarray, in_doubt: np.ndarray, rule: PassageRule) -> np.ndarray:
    """For each shared window, return the highest possible rank of the rarest shared window in an enclosing source.

    Probes are the rarest seeds that a passage shares with its source, and they are the rarest on both sides. A probe
    can therefore skip occurrences that qualify as part of a source only through rarer seeds, which prunes most
    coincidental matches.
    """
    levels = np.zeros(len(ranks), np.uint8)
    positions = np.arange(len(ranks))
    # A multi-shingle window also contains its neighbours' seeds, so its rank can differ between two texts.
    ranks = active_ranks = ranks if rule.seed_window == 1 else np.sign(ranks)
    is_feasible, rank = in_doubt, 0
    while (is_remaining := active_ranks > rank).any():
        rank, (indices, breaks) = active_ranks.compress(
            is_remaining
        ).min(), compact_segments(is_feasible)
        positions = positions[indices]
        active_ranks = active_ranks[indices]
        is_feasible = rule.has_room_for_source(active_ranks >= rank, breaks)
        if rank >= _frequency_ranks(HIGH_FANOUT_THRESHOLD):
            levels[positions.compress(is_feasible & (active_ranks > rank))] = rank
        levels[positions.compress(is_feasible & (active_ranks == rank))] = ANY_LEVEL
    levels[:-1] |= (ranks[:-1] <= ranks[1:]) * np.uint8(AS_RARE_AS_NEXT)
    return levels


def _find_candidate_sources(
    probes: DataFrame,
    in_doubt: DataFrame,
    index: SeedIndex,
    rule: PassageRule,
    defer_high_fanout: bool,
) -> DataFrame:
    """For each document with ``probes``, find earlier documents where a probe's context could match a passage.

    A context window extends as far as a minimal passage (one that contains no shorter passage). Contexts overlap, so
    their words are extracted once, then expanded and shuffled in enough parts to keep each smaller than the texts.
    """
    by_seed = probes.select("doc_id", F.inline("asked")).groupBy(
        "bucket", "n_places", "source_id", "source_start"
    )
    seed_requests = by_seed.agg(
        F.count("*").alias("n_probes"),
        F.max("doc_id").alias("last_id"),
        F.min("level").alias("level"),
    )
    shard_inputs = probes.select(
        "doc_id", F.col("searching").alias("starts")
    ).unionByName(in_doubt, allowMissingColumns=True)
    shard_inputs = shard_inputs.select(index.shard_of("doc_id"), "*")
    requests = store(index.to_holders(seed_requests)).unionByName(
        shard_inputs, allowMissingColumns=True
    )
    min_bigrams = max(rule.intact_runs(2), 0)
    excerpts = index.map_shards(
        requests,
        partial(excerpt, margin=2 * rule.min_words, run_on=min_bigrams),
        EXCERPT_SCHEMA,
    )
    excerpts, totals = store_measured(
        excerpts,
        n=F.sum("n_places"),
        n_bytes=F.sum("n_bytes"),
        n_offered=F.sum(F.size("offered")),
    )
    anchor_filter = build_anchor_bloom_filter(excerpts, totals["n_offered"])
    n_parts = max(math.ceil(totals["n_bytes"] / max(index.n_bytes, _SMALLEST_PART)), 1)
    n_groups = max(
        totals["n"] // (n_parts * _OCCURRENCES_PER_GROUP),
        tuning.shuffle_partitions(probes.sparkSession),
    )
    group = F.pmod(F.xxhash64("anchor", "cell"), F.lit(n_groups)).cast("int")

    def compare_contexts(occurrences: pa.Table) -> pa.Table:
        return find_candidate_pairs(
            occurrences.drop_columns("group"),
            min_bigrams,
            rule.min_words,
            rule.min_identity,
            defer_high_fanout,
        )

    def find_sources_in_part(part: int) -> DataFrame:
        expand_contexts = partial(
            surround, offered=anchor_filter, part=part, n_parts=n_parts
        )
        occurrences = (
            excerpts.drop("offered")
            .mapInArrow(expand_contexts, OCCURRENCE_SCHEMA)
            .withColumn("group", group)
        )
        return store(
            by_address(occurrences, "group").applyInArrow(
                compare_contexts, CANDIDATE_SCHEMA
            )
        )

    return reduce(DataFrame.union, map(find_sources_in_part, range(n_parts)))


def _aligned(pairs: DataFrame, texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Align the document ``pairs`` along their seed matches and return the resulting passages."""
    # Repartition once so both joins reuse the same shuffle.
    texts = texts.repartition(tuning.shuffle_partitions(texts.sparkSession), "doc_id")
    with_source_text = skew_safe_join(
        pairs, texts.toDF("source_id", "source_text"), ["source_id"], right_unique=True
    )
    return map_records(
        with_source_text.join(texts, "doc_id"),
        partial(align_pairs, rule=rule),
        _PASSAGE_SCHEMA,
    )


def _batch_with_seed_hits(
    targets: list[dict],
) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray]]:
    """Yield batches of ``targets`` with their seed hits and each hit's target index within the batch."""
    for batch in chunk_records(
        targets, lambda target: target["n_words"], _WORDS_PER_BATCH
    ):
        hits, sizes = deserialize_with_counts(
            [target["leads"] for target in batch], SEED_HIT_DTYPE
        )
        yield batch, hits, np.repeat(np.arange(len(batch)), sizes)


def _find_likely_sources(targets: list[dict], rule: PassageRule) -> Iterator[dict]:
    """Yield sources that contain the earliest occurrences of enough of a target's seeds to form a passage.

    All other sources are found by probing.
    """
    min_seeds = _min_seed_count(rule)
    for batch, hits, target_indices in _batch_with_seed_hits(targets):
        sources = (
            pa.array(hits["source_id"].copy()).dictionary_encode().indices.to_numpy()
        )
        order = ascending(sources.astype(np.int64))
        starts, source_starts = (
            hits[name].astype(np.int64)[order] for name in ("start", "source_start")
        )
        is_first = run_start_mask(sources[order]) | run_start_mask(
            target_indices[order]
        )
        group_starts = np.flatnonzero(is_first)
        sizes = np.diff(group_starts, append=len(order))
        # A run of a single repeated word only has seeds at its two ends.
        is_repeat_run = ~(is_first | run_start_mask(source_starts))
        is_likely = sizes >= min_seeds
        is_repeat_run[1:] &= np.diff(starts) >= min_seeds
        is_likely[group_starts.searchsorted(np.flatnonzero(is_repeat_run)) - 1] = True
        group_starts = group_starts[is_likely]
        sizes = sizes[is_likely]
        indices = expand_ranges(group_starts, sizes)
        pair_ids = np.repeat(np.arange(len(group_starts)), sizes)
        matches = Diagonals(pair_ids, starts[indices], source_starts[indices])
        for first_hit, pair_matches in zip(
            order[group_starts].tolist(),
            matches.by_pair(matches.chained(rule), len(group_starts)),
        ):
            pair = {
                "doc_id": batch[target_indices[first_hit]]["doc_id"],
                "source_id": int(hits["source_id"][first_hit]),
            }
            yield pair | {
                "starts": pair_matches[0].tobytes(),
                "source_starts": pair_matches[1].tobytes(),
            }


def _select_probes(targets: list[dict], rule: PassageRule) -> Iterator[dict]:
    """Select probe seeds so that every passage that could cover another seed shares a probe with its source.

    Seeds are processed rarest first. A seed is required only if it could form a passage with the remaining seeds, so
    a common phrase in otherwise unique text is never a probe. Covered high-fanout seeds are processed last to avoid
    an all-pairs comparison between the copies of a passage.

    All probes are chained, but they are used to search for sources (``searching``) only where the gaps between seeds
    allow a passage. Of those, a probe is omitted from the lookup requests (``asked``) if all its occurrences follow
    another probe of the same level.
    """
    for batch, hits, target_indices in _batch_with_seed_hits(targets):
        layout = TextLayout(
            np.array([target["n_words"] for target in batch]), rule.seeded_words
        )
        positions, is_covered = layout.offsets[target_indices] + hits[
            "start"
        ], layout.zeros(bool)
        for target, offset in zip(batch, layout.offsets.tolist()):
            for span in target["spans"] or ():
                is_covered[offset + span["start"] : offset + span["end"]] = True
        is_uncovered, ranks, is_common = (
            ~window_maxima(is_covered, rule.seeded_words),
            layout.zeros(np.int8),
            layout.zeros(bool),
        )
        ranks[positions], is_common[positions] = (
            _frequency_ranks(hits["count"]),
            hits["count"] > HIGH_FANOUT_THRESHOLD,
        )
        ranks, is_common = (
            window_maxima(array, rule.seed_window)[: len(is_uncovered)]
            for array in (ranks, is_common)
        )
        # Deferred seeds may be rarer than a probe, so cap the probe's requested level at their rank.
        is_deferred = ~is_uncovered & is_common
        max_levels = np.minimum.reduceat(
            np.where(is_deferred, ranks, np.int8(ANY_LEVEL)), layout.offsets[:-1]
        )
        ranks[is_deferred] = ranks.max() + 1
        is_required, needs_search = _find_required_windows(
            ranks, is_uncovered, layout, rule
        )
        target_needs_search = layout.any(needs_search)
        is_required, needs_search = (
            _windows_to_seed_mask(windows, rule)[positions]
            for windows in (is_required, needs_search)
        )
        is_required &= target_needs_search[target_indices]

        # Identical seeds share the same earliest occurrence.
        probes = np.arange(len(hits))
        seed_ids = target_indices
        for name in ("source_id", "source_start"):
            values = hits[name][probes]
            codes = lookup_indices(values, values[is_required[probes]])
            probes = probes[codes >= 0]
            keys = (seed_ids << 32 | codes)[codes >= 0]
            seed_ids = lookup_indices(keys, keys[is_required[probes]]).astype(np.int64)
            probes = probes[seed_ids >= 0]
            seed_ids = seed_ids[seed_ids >= 0]
        search_probes = probes[
            np.bincount(seed_ids, needs_search[probes])[seed_ids] > 0
        ]
        levels = np.minimum(
            _frequency_ranks(hits["count"][search_probes]),
            max_levels[target_indices[search_probes]],
        )
        is_requested = (
            ~hits["is_implied"][search_probes]
            | (np.diff(positions[search_probes], prepend=-2) > 1)
            | run_start_mask(levels)
        )
        requested_probes, names = search_probes[is_requested], (
            "bucket",
            "n_places",
            "source_id",
            "source_start",
        )
        requests = np.asarray(
            np.rec.fromarrays(
                [
                    *(hits[name][requested_probes] for name in names),
                    levels[is_requested],
                ]
            )
        )
        columns = (
            (probes, hits["start"][probes]),
            (search_probes, hits["start"][search_probes]),
            (requested_probes, requests),
        )
        by_target = (
            split_by_group(target_indices[indices], values, len(batch))
            for indices, values in columns
        )
        for target, starts, search_probes, requests in zip(batch, *by_target):
            if len(search_probes):
                yield {
                    "doc_id": target["doc_id"],
                    "starts": starts.astype(POSITION_DTYPE).tobytes(),
                    "searching": search_probes.tolist(),
                    "asked": sorted(set(requests.tolist())),
                }


def _find_required_windows(
    ranks: np.ndarray, is_uncovered: np.ndarray, row: TextLayout, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of windows that could be the rarest in a passage: by density alone, and by density and gaps."""
    (is_required, needs_search), is_searchable = np.zeros(
        (2, len(ranks)), bool
    ), np.ones(len(row.sizes), bool)
    positions = np.arange(len(ranks))
    active_ranks = ranks
    breaks = row.breaks
    rank = 0
    while (is_remaining := active_ranks > rank).any():
        rank = active_ranks.compress(is_remaining).min()
        is_candidate = rule.in_doubt(is_remaining, is_uncovered, breaks)
        required = positions.compress(is_candidate & (active_ranks == rank))
        is_required[required] = True
        text_indices = np.flatnonzero(
            is_searchable & (np.diff(required.searchsorted(row.offsets)) > 0)
        )
        if len(text_indices):
            subset_layout = TextLayout(row.sizes[text_indices], rule.seeded_words)
            subset_positions = expand_ranges(
                row.offsets[text_indices], np.diff(subset_layout.offsets)
            )
            subset_ranks = ranks[subset_positions]
            is_feasible = rule.has_room(subset_ranks >= rank, subset_layout.breaks)
            is_searchable[text_indices] = subset_layout.any(is_feasible)
            needs_search[
                subset_positions.compress(is_feasible & (subset_ranks == rank))
            ] = True
        indices, breaks = compact_segments(is_candidate)
        positions = positions[indices]
        active_ranks = active_ranks[indices]
        is_uncovered = is_uncovered[indices]
    return is_required, needs_search & is_required


def _windows_to_seed_mask(windows: np.ndarray, rule: PassageRule) -> np.ndarray:
    padding = np.zeros(rule.seed_window - 1, bool)
    return window_maxima(np.concatenate([padding, windows, padding]), rule.seed_window)
