"""Remove passages that are exact or near duplicates of a passage in an earlier document (one with a smaller id).

A segment is a run of ``rule.words`` consecutive words.

1. Index each document by its `compact_windows` under several hash functions.
2. Match each window to the first window in the corpus with the same min-hash. A passage shared by a million
   documents therefore produces a million matches rather than all pairs.
3. Interval-join each document's matches to find segments for which enough hash functions point to the same
   position in the same earlier document.
4. Verify those segments against the text at that position.
5. The first occurrences of a segment's min-hashes may be in unrelated documents, e.g. when it consists of common
   sentences. To handle this, extract all segments that share enough min-hashes with other documents as excerpts.
   `complete_spans` then searches the excerpts of all earlier documents for anything still unresolved.

Text positions are UTF-8 byte offsets, so Spark can extract excerpts without tokenizing again.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    sizes_to_offsets,
    changes,
    chunks,
    interval_coverage,
    splitmix64,
    sizes_to_group_ids,
    ranges,
    rolling_hashes,
    slice_by_size,
)
from transitloom.llm.compact_windows import (
    PassageRule,
    compact_windows,
    max_overlap_depths,
    label_overlapping_intervals,
    verified_extents,
)
from transitloom.llm.excerpt_search import SPANS_SCHEMA, complete_spans, span_columns
from transitloom.llm.shared_keys import ENTRY_FIELDS, aggregate_shared_keys
from transitloom.llm.staging import keeps_only_result
from transitloom.llm.words import TYPICAL_WORD_BYTES, Words, find_run_bounds
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage

# A window's key is its min-hash. Its value packs two offsets: first segment's start * 2**32 + last segment's stop.
_WINDOW_DTYPE = np.dtype([*ENTRY_FIELDS, ("function", "i1"), ("last_start", "i4")])

_CANDIDATES_SCHEMA = "doc_id BIGINT, source_id BIGINT, start INT, source_start INT, stop INT, source_stop INT"

# `text` is null for verified spans and set for excerpts. `repeated` is set only for unresolved excerpts.
_VERIFICATION_SCHEMA = f"{SPANS_SCHEMA}, text BINARY, repeated BINARY"

# Longer runs of segments are split into several excerpts to bound the cost of each pairwise comparison.
_EXCERPT_WINDOWS = 192

_MATCH_BATCH_SIZE = 2**16


@keeps_only_result
def repeated_spans(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each document whose ``text`` repeats passages from earlier documents.

    Spans are sorted, non-overlapping and at least ``rule.words`` words long. Each has byte offsets ``start`` and
    ``stop`` and word indices ``first_word`` and ``stop_word``. Both ranges are zero-based and end-exclusive.
    Matching ignores ASCII case and the type of whitespace. Repetition within a document, or across its duplicate
    rows, does not count. Rows with a null id and texts shorter than one segment are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    ).dropna()
    spans_and_excerpts = _find_spans_and_excerpts(texts, rule)
    verified_spans = spans_and_excerpts.filter(F.col("text").isNull()).drop(
        "text", "repeated"
    )
    return (
        complete_spans(
            verified_spans, spans_and_excerpts.filter(F.col("text").isNotNull()), rule
        )
        .filter(F.col("stop_word") - F.col("first_word") >= rule.words)
        .groupBy("doc_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("start", "stop", "first_word", "stop_word"))
            ).alias("spans")
        )
    )


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove each row's `repeated_spans` from ``text``, and add ``spans`` and ``removed_words``.

    A passage is retained in the document with the smallest id. All other bytes are unchanged: null text stays
    null, and a fully duplicated document becomes blank. Duplicate rows get identical results, and rows with a null
    id are unchanged. Other columns are preserved unless their names collide with an output column. Empty input
    returns an empty result.
    """
    binary_docs = docs.drop("spans").withColumn("text", F.col("text").cast("binary"))
    spans = F.coalesce("spans", F.array())
    text = F.col("text")
    retained_parts = F.zip_with(
        F.array_prepend(spans["stop"], 0),
        F.array_append(spans["start"], F.length(text)),
        lambda start, stop: text.substr(start + 1, stop - start).cast("string"),
    )
    removed_words = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.stop_word - span.first_word,
    )
    return binary_docs.join(
        never_broadcast(repeated_spans(docs, rule)), "doc_id", "left"
    ).withColumns(
        {
            "text": F.when(text.isNotNull(), F.array_join(retained_parts, "")),
            "spans": spans,
            "removed_words": removed_words,
        }
    )


@keeps_only_result
def _find_spans_and_excerpts(texts: DataFrame, rule: PassageRule) -> DataFrame:
    return _build_verification_inputs(
        _match_first_occurrences(texts, rule), texts, rule
    ).mapInArrow(partial(_verify, rule), _VERIFICATION_SCHEMA)


def _build_windows(rule: PassageRule, chunk: pa.RecordBatch) -> np.ndarray:
    """Compute the compact windows of a chunk of documents for every hash function."""
    words = Words(chunk["text"])
    tokens = rolling_hashes(words.hashes(), rule.similarity.shingle_words)
    bounds = words.bounds[:-1], words.bounds[1:] - rule.similarity.shingle_words + 1
    windows_by_hash = [
        compact_windows(splitmix64(tokens, seed), *bounds, rule.tokens)
        for seed in range(rule.hashes)
    ]
    min_hashes, firsts, lasts = map(np.concatenate, zip(*windows_by_hash))
    row_indices = sizes_to_group_ids(words.counts)[firsts]
    windows = np.zeros(len(row_indices), _WINDOW_DTYPE)
    offsets = words.offsets[row_indices]
    windows["key"], windows["function"] = min_hashes.view(np.int64), sizes_to_group_ids(
        [len(result[0]) for result in windows_by_hash]
    )
    windows["doc_id"] = windows["last_id"] = chunk["doc_id"].to_numpy()[row_indices]
    windows["value"] = (
        ((words.starts[firsts] - offsets) << 32)
        + words.stops[lasts + rule.words - 1]
        - offsets
    )
    windows["last_start"] = words.starts[lasts] - offsets
    return windows


def _match_first_occurrences(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Match each window whose min-hash occurs in multiple documents to its first occurrence, possibly itself."""
    n_words = (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // TYPICAL_WORD_BYTES
    columns = ("doc_id", "function", "last_start", "value", "first_id", "first_value")
    windows = aggregate_shared_keys(
        texts,
        partial(_build_windows, rule),
        _WINDOW_DTYPE,
        2 * rule.hashes * n_words // rule.tokens,
        columns,
    )
    offset_columns = (
        offset.cast("int").alias(f"{prefix}{name}")
        for prefix, packed in (("", F.col("value")), ("source_", F.col("first_value")))
        for name, offset in (
            ("start", F.shiftright(packed, 32)),
            ("stop", packed % 2**32),
        )
    )
    return windows.select(
        "doc_id",
        "function",
        "last_start",
        F.col("first_id").alias("source_id"),
        *offset_columns,
    )


def _build_candidates(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge matches that overlap in both documents, keeping those where enough hash functions agree on a segment.

    Windows from the same hash function never share a segment, so the number of windows covering a segment equals
    the number of hash functions that agree on it.
    """
    sized_batches = (
        (input_batch, input_batch["windows"].value_lengths().to_numpy())
        for input_batch in batches
    )
    for batch in (
        input_batch[rows]
        for input_batch, sizes in sized_batches
        for rows in slice_by_size(sizes, _MATCH_BATCH_SIZE)
    ):
        matches = pa.RecordBatch.from_struct_array(batch["windows"].flatten())
        matches = matches.append_column(
            "doc_id", batch["doc_id"].take(batch["windows"].value_parent_indices())
        )
        matches = matches.filter(pc.less(matches["source_id"], matches["doc_id"]))
        columns = {name: matches[name].to_numpy() for name in matches.column_names}
        pair_ids = np.unique(
            splitmix64(columns["doc_id"].view(np.uint64))
            + columns["source_id"].view(np.uint64),
            return_inverse=True,
        )[1]
        passage_ids = label_overlapping_intervals(
            label_overlapping_intervals(pair_ids, columns["start"], columns["stop"]),
            columns["source_start"],
            columns["source_stop"],
        )
        meets_threshold, order = max_overlap_depths(
            passage_ids, columns["start"], columns["last_start"]
        ) >= rule.agreeing, np.argsort(passage_ids)
        group_starts = np.flatnonzero(changes(passage_ids[order]))
        reducers = dict.fromkeys(
            ("doc_id", "source_id", "start", "source_start"), np.minimum
        )
        reducers |= dict.fromkeys(("stop", "source_stop"), np.maximum)
        yield pa.record_batch(
            {
                name: reducer.reduceat(columns[name][order], group_starts)[
                    meets_threshold
                ]
                for name, reducer in reducers.items()
            }
        )


def _build_verification_inputs(
    matches: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the documents to verify, with their matched ``windows`` and ``candidates`` including source excerpts.

    Both joins read ``texts`` with the same column names so that Spark can reuse the shuffle.
    """
    window = F.struct(*matches.drop("doc_id").columns)
    windows = (
        repartition_for_explode(matches, "doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set(window).alias("windows"))
    )
    windows = stage(windows.filter(F.size("windows") >= rule.agreeing))
    excerpt = F.col("text").substr(
        F.col("source_start") + 1, F.col("source_stop") - F.col("source_start")
    )
    candidates = (
        stage(windows.mapInArrow(partial(_build_candidates, rule), _CANDIDATES_SCHEMA))
        .withColumns({"repeating_id": F.col("doc_id"), "doc_id": F.col("source_id")})
        .join(never_broadcast(texts), "doc_id")
        .groupBy(F.col("repeating_id").alias("doc_id"))
        .agg(
            F.collect_list(F.struct("start", "stop", excerpt.alias("excerpt"))).alias(
                "candidates"
            )
        )
    )
    inputs = windows.join(never_broadcast(candidates), "doc_id", "left").join(
        never_broadcast(texts), "doc_id"
    )
    return inputs.withColumns({"start": F.lit(0), "first_word": F.lit(0)})


def _verify(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's verified spans of any length, and excerpts that may be duplicates or their sources.

    An excerpt is unresolved if it has an unverified word in a segment that shares at least ``rule.agreeing``
    min-hashes with earlier documents.
    """
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        words = Words(chunk["text"])
        tokens = rolling_hashes(words.hashes(), rule.similarity.shingle_words)
        is_repeated = _mark_repeated_words(chunk["candidates"], words, tokens, rule)
        firsts, stops = find_run_bounds(is_repeated, words.bounds)
        nulls = pa.nulls(len(firsts), pa.binary())
        yield pa.record_batch(
            {
                **span_columns(chunk, words, firsts, stops),
                "text": nulls,
                "repeated": nulls,
            }
        )
        yield _extract_excerpts(chunk, words, is_repeated, rule)


def _extract_excerpts(
    chunk: pa.RecordBatch, words: Words, is_repeated: np.ndarray, rule: PassageRule
) -> pa.RecordBatch:
    n_words = len(is_repeated)
    starts = words.window_starts(rule.words)
    firsts, lasts = _offsets_to_word_indices(
        chunk["windows"], words, "start", "last_start"
    )
    stops = np.minimum(lasts + 1, n_words)
    unverified_cumsum = sizes_to_offsets(~is_repeated)
    doc_ids = chunk["doc_id"].take(chunk["windows"].value_parent_indices()).to_numpy()
    has_earlier_source = (
        chunk["windows"].flatten().field("source_id").to_numpy() < doc_ids
    )
    is_matched, is_unresolved = np.zeros((2, n_words), bool)
    is_matched[starts] = (
        interval_coverage(firsts, stops, n_words)[starts] >= rule.agreeing
    )
    starts = starts[unverified_cumsum[starts + rule.words] > unverified_cumsum[starts]]
    is_unresolved[starts] = (
        interval_coverage(
            firsts[has_earlier_source], stops[has_earlier_source], n_words
        )[starts]
        >= rule.agreeing
    )

    word_ranges, texts, repeated_masks = [], [], []
    for run_first, run_stop in zip(*find_run_bounds(is_matched, words.bounds)):
        for first in range(run_first, run_stop, _EXCERPT_WINDOWS):
            last = min(first + _EXCERPT_WINDOWS, run_stop) - 1
            stop = last + rule.words
            word_ranges.append((first, stop))
            texts.append(
                words.data[words.starts[first] : words.stops[stop - 1]].tobytes()
            )
            repeated_masks.append(
                is_repeated[first:stop].tobytes()
                if is_unresolved[first : last + 1].any()
                else None
            )
    spans = span_columns(
        chunk, words, *np.array(word_ranges, np.int64).reshape(-1, 2).T
    )
    return pa.record_batch(
        {
            **spans,
            "text": pa.array(texts, pa.binary()),
            "repeated": pa.array(repeated_masks, pa.binary()),
        }
    )


def _mark_repeated_words(
    candidates: pa.ListArray, words: Words, tokens: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return a boolean mask of the words that repeat the source excerpt of one of their document's candidates."""
    shingle_overlap = rule.similarity.shingle_words - 1
    source_words = Words(candidates.flatten().field("excerpt"))
    source_tokens = rolling_hashes(source_words.hashes(), rule.similarity.shingle_words)
    firsts, stops = _offsets_to_word_indices(candidates, words, "start", "stop")
    sizes = np.maximum(stops - firsts - shingle_overlap, 0)
    source_sizes = np.maximum(source_words.counts - shingle_overlap, 0)
    indices = ranges(firsts, sizes)
    source_indices = ranges(source_words.bounds[:-1], source_sizes)
    firsts, lasts = verified_extents(
        tokens[indices], sizes, source_tokens[source_indices], source_sizes, rule
    )
    return (
        interval_coverage(
            indices[firsts],
            indices[lasts] + rule.similarity.shingle_words,
            len(words.starts),
        )
        > 0
    )


def _offsets_to_word_indices(
    struct_lists: pa.ListArray, words: Words, *fields: str
) -> Iterator[np.ndarray]:
    """Map the byte offsets in each text's struct list to the index of the first word starting at or after them."""
    row_indices = struct_lists.value_parent_indices().to_numpy()
    for field in fields:
        offsets = (
            words.offsets[row_indices] + struct_lists.flatten().field(field).to_numpy()
        )
        yield np.searchsorted(
            words.starts, np.minimum(offsets, words.offsets[row_indices + 1])
        )
