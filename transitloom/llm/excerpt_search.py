"""Exact search for word windows in excerpts that are similar to a window in an earlier document's excerpt.

1. Identical excerpts are deduplicated into a single source with their smallest document id.
2. Source shingles are counted, and each unresolved excerpt selects its rarest ones as probes: see `choose_probes`.
3. Probed shingles that occur in the same sources share a bucket. Its excerpts and sources are compared in bounded
   blocks that return only spans, so excerpt-source pairs are never materialized as rows.
4. The sources of a large bucket are scanned in rounds of increasing size, and a probe is dropped once all its words
   are covered. A common shingle's probe targets only words that common shingles could cover, so it is dropped early.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.arrays import (
    sizes_to_offsets,
    chunks,
    sizes_to_group_ids,
    rolling_hashes,
    text_bytes,
)
from transitloom.llm.compact_windows import PassageRule
from transitloom.llm.shared_keys import ENTRY_FIELDS, aggregate_shared_keys
from transitloom.llm.stretch_sets import (
    SourceBatch,
    choose_probes,
    rolling_distinct_counts,
    rolling_min,
)
from transitloom.llm.words import TYPICAL_WORD_BYTES, Words, find_run_bounds
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage, stage_lookup, stage_with_metric

SPANS_SCHEMA = "doc_id BIGINT, start INT, stop INT, first_word INT, stop_word INT"

# A posting's key is a source shingle. Its value is the minimum shingle set size of the windows covering that position.
_POSTING_DTYPE = np.dtype([*ENTRY_FIELDS, ("source", "i8"), ("place", "i2")])

_PROBES_SCHEMA = "shingle BIGINT, max_size BIGINT, low BIGINT, high BIGINT, excerpt BIGINT, doc_id BIGINT"

# Each round scans about this many times as many sources per shingle as all previous rounds combined.
_TURN_GROWTH = 16

# Approximate maximum number of sources per block, and of excerpts compared with them.
_BLOCK_EXCERPTS = 256


def complete_spans(
    spans: DataFrame, excerpts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Merge the known spans (`SPANS_SCHEMA`) with all other spans the excerpts repeat from earlier documents' excerpts.

    An excerpt is a span with its ``text``. Unresolved excerpts also have ``repeated``, a mask with one byte per word
    that is 1 if the word lies in a known span.
    """
    excerpts = excerpts.withColumn("source", F.xxhash64("text"))
    max_unresolved_id = F.max(
        F.when(F.col("repeated").isNotNull(), F.col("doc_id")).otherwise(-(2**63))
    )
    sources = excerpts.groupBy("source", "text").agg(
        F.min("doc_id").alias("source_id"), max_unresolved_id.alias("last")
    )
    sources, n_bytes = stage_with_metric(sources, F.zeroifnull(F.sum(F.length("text"))))
    unresolved = excerpts.dropna(subset="repeated").withColumn(
        "excerpt", F.xxhash64("doc_id", "start", "source")
    )
    columns = (
        "key",
        "doc_id",
        "last_id",
        "value",
        "source",
        "place",
        "holders",
        "first_id",
        "least_value",
    )
    postings = aggregate_shared_keys(
        sources,
        partial(_build_postings, rule),
        _POSTING_DTYPE,
        n_bytes // TYPICAL_WORD_BYTES,
        columns,
    )
    probes = _with_shingle_counts(unresolved, postings).mapInArrow(
        partial(_build_probes, rule), _PROBES_SCHEMA
    )
    probes, n_pending = stage_with_metric(probes, F.count("*"))
    if not n_pending:
        return _merge_spans(spans)

    probes, bucket_sources = _assign_buckets(probes, postings, rule)
    offset, limit = 0, _TURN_GROWTH
    while n_pending:
        blocks = _blocks(
            probes, bucket_sources, range(offset, limit), unresolved, sources
        )
        sorted_blocks = repartition_for_explode(blocks, "block").sortWithinPartitions(
            "block", F.col("repeated").isNotNull(), "doc_id"
        )
        spans = stage(
            _merge_spans(
                spans.unionByName(
                    sorted_blocks.mapInArrow(
                        partial(_compare_with_sources, rule), SPANS_SCHEMA
                    ).distinct()
                )
            )
        )
        is_covered = F.expr(
            "span_id = doc_id AND first_word <= low AND high <= stop_word"
        )
        remaining = probes.filter(F.col("holders") > limit).join(
            spans.withColumnRenamed("doc_id", "span_id"), is_covered, "anti"
        )
        probes, n_pending = stage_with_metric(remaining, F.count("*"))
        offset, limit = limit, limit * _TURN_GROWTH
    return spans


def _overlap_group_id(keys: list[str], start: str, stop: str) -> Column:
    """Assign a group id to each run of overlapping or adjacent intervals, partitioned by ``keys``."""
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return F.count_if(F.col(start) > prev_max_stop).over(window)


def span_columns(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert word ranges to `SPANS_SCHEMA` columns, offset by each text's ``start`` and ``first_word`` in its document."""
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    byte_offset = chunk["start"].to_numpy()[rows] - words.offsets[rows]
    word_offset = chunk["first_word"].to_numpy()[rows] - words.bounds[rows]
    positions = {
        "start": words.starts[starts] + byte_offset,
        "stop": words.stops[stops - 1] + byte_offset,
        "first_word": starts + word_offset,
        "stop_word": stops + word_offset,
    }
    return {
        "doc_id": chunk["doc_id"].take(rows),
        **{name: values.astype(np.int32) for name, values in positions.items()},
    }


def _merge_spans(spans: DataFrame) -> DataFrame:
    aggregations = (
        ("start", F.min),
        ("stop", F.max),
        ("first_word", F.min),
        ("stop_word", F.max),
    )
    runs = spans.withColumn(
        "run", _overlap_group_id(["doc_id"], "first_word", "stop_word")
    ).groupBy("doc_id", "run")
    return runs.agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations)).drop(
        "run"
    )


def _with_shingle_counts(unsettled: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``held`` to unresolved excerpts: positions and statistics of shingles that may occur in earlier documents."""
    postings_by_source = repartition_for_explode(
        postings.filter(F.col("first_id") < F.col("last_id")), "source"
    ).groupBy("source")
    shingle_stats = postings_by_source.agg(
        F.collect_list(F.struct("place", "holders", "least_value", "first_id")).alias(
            "held"
        )
    )
    return shingle_stats.join(never_broadcast(unsettled), "source")


def _assign_buckets(
    probes: DataFrame, postings: DataFrame, rule: PassageRule
) -> tuple[DataFrame, DataFrame]:
    """Return the bucket (``room``) assignments of the probes and of the sources.

    Each source gets a pseudorandom position (``place``) below the bucket's source count (``holders``). A probe that
    can only match windows with duplicate shingles gets a separate bucket, limited to sources with such windows.
    """
    join_keys = ["shingle", "narrow"]
    probes = probes.withColumn("narrow", F.col("max_size") < rule.tokens)
    probe_limits = probes.groupBy(*join_keys).agg(
        F.max("max_size").alias("max_size"), F.max("doc_id").alias("last_id")
    )
    source_shingles = postings.select(
        F.col("key").alias("shingle"), "value", "doc_id", "source"
    )
    candidates = source_shingles.join(stage_lookup(probe_limits), "shingle").filter(
        "value <= max_size AND doc_id < last_id"
    )
    candidates = stage(
        candidates.select(*join_keys, "source", F.col("value").alias("size"))
    )
    source_set_hash = F.xxhash64(
        F.count("*"), F.min("source"), F.sum(F.shiftright("source", 32))
    )
    buckets = stage_lookup(
        candidates.groupBy(*join_keys).agg(
            source_set_hash.alias("room"), F.count("*").alias("holders")
        )
    )
    position = (F.pmod("source", F.lit(2**32)) / 2**32 * F.col("holders")).alias(
        "place"
    )
    bucket_sources = (
        candidates.join(buckets, join_keys)
        .groupBy("room", "source", position)
        .agg(F.min("size").alias("size"))
    )
    return stage(
        probes.join(buckets, join_keys).select(
            "room", "holders", "low", "high", "excerpt", "doc_id"
        )
    ), stage(bucket_sources)


def _blocks(
    probes: DataFrame,
    seats: DataFrame,
    places: range,
    unsettled: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Build one round's blocks. Each pairs a batch of the sources at ``places`` with a shard of the query excerpts."""
    queries = probes.select("room", "holders", "excerpt").distinct()
    shard_counts = stage_lookup(
        queries.groupBy("room").agg(
            F.ceil(F.count("*") / _BLOCK_EXCERPTS).alias("shifts")
        )
    )
    last_batch_id = F.floor(
        (F.least("holders", F.lit(places.stop)) - 1) / _BLOCK_EXCERPTS
    )
    block_id = F.xxhash64("room", "lot", "shift").alias("block")
    query_rows = (
        queries.join(shard_counts, "room")
        .withColumn(
            "lot",
            F.explode(
                F.sequence(
                    F.lit(places.start // _BLOCK_EXCERPTS).cast("long"), last_batch_id
                )
            ),
        )
        .withColumn("shift", F.pmod("excerpt", "shifts"))
        .join(never_broadcast(unsettled), "excerpt")
        .select(block_id, "doc_id", "start", "first_word", "text", "repeated")
    )
    source_rows = (
        seats.filter((F.col("place") >= places.start) & (F.col("place") < places.stop))
        .join(shard_counts, "room")
        .withColumn("lot", F.floor(F.col("place") / _BLOCK_EXCERPTS))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shifts") - 1))
        )
        .join(never_broadcast(sources), "source")
        .select(block_id, F.col("source_id").alias("doc_id"), "size", "text")
    )
    return query_rows.unionByName(source_rows, allowMissingColumns=True).fillna(
        0, ["start", "first_word"]
    )


def _shingle_texts(
    texts: pa.Array, rule: PassageRule
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words of the texts, the hash of the shingle starting at each word, and each shingle's row index."""
    words = Words(texts)
    shingles = rolling_hashes(words.hashes(), rule.similarity.shingle_words)
    return words, shingles, sizes_to_group_ids(words.counts)[: len(shingles)]


def _build_postings(rule: PassageRule, chunk: pa.RecordBatch) -> np.ndarray:
    words, shingles, rows = _shingle_texts(chunk["text"], rule)
    starts = words.window_starts(rule.words)
    positions = words.window_starts(rule.similarity.shingle_words)
    sizes = np.full(len(shingles), rule.tokens, np.int32)
    sizes[starts] = rolling_distinct_counts(
        shingles, np.arange(len(shingles)), rule.tokens
    )[starts]
    postings = np.zeros(len(positions), _POSTING_DTYPE)
    rows = rows[positions]
    postings["key"], postings["value"] = (
        shingles[positions].view(np.int64),
        rolling_min(sizes, rule.tokens)[positions],
    )
    postings["place"] = positions - words.bounds[rows]
    for field, column in (
        ("doc_id", "source_id"),
        ("last_id", "last"),
        ("source", "source"),
    ):
        postings[field] = chunk[column].to_numpy()[rows]
    return postings


def _find_candidate_windows(
    words: Words,
    shingles: np.ndarray,
    covered: np.ndarray,
    sizes: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the starts of windows where matching all shared shingles (nonzero ``sizes``) would cover a new word."""
    shared_positions = np.flatnonzero(sizes)
    shared_before = sizes_to_offsets(sizes > 0)
    uncovered_before = sizes_to_offsets(~covered)
    starts = words.window_starts(rule.words)
    n_distinct, n_shared = (
        rolling_distinct_counts(shingles, positions, rule.tokens)[starts]
        for positions in (np.arange(len(shingles)), shared_positions)
    )
    min_sizes = rolling_min(np.where(sizes > 0, sizes, rule.tokens), rule.tokens)[
        starts + rule.tokens - 1
    ]
    starts = starts[
        rule.similarity.holds(n_shared, n_distinct, np.maximum(n_shared, min_sizes))
    ]
    first_shared = shared_positions[shared_before[starts]]
    last_shared = shared_positions[shared_before[starts + rule.tokens] - 1]
    return starts[
        uncovered_before[last_shared + rule.similarity.shingle_words]
        > uncovered_before[first_shared]
    ]


def _build_probes(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the probes of each excerpt. A probe can only cover its document's words in the range ``[low, high)``."""
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        words, shingles, rows = _shingle_texts(chunk["text"], rule)
        repeated = text_bytes(chunk["repeated"])[0].view(bool)
        parent_rows = chunk["held"].value_parent_indices().to_numpy()
        positions, counts, min_sizes, first_ids = (
            field.to_numpy() for field in chunk["held"].flatten().flatten()
        )
        in_earlier_doc = first_ids < chunk["doc_id"].to_numpy()[parent_rows]
        positions = words.bounds[parent_rows] + positions
        source_counts, sizes = np.zeros((2, len(shingles)), np.int64)
        source_counts[positions], sizes[positions] = (
            counts * in_earlier_doc,
            min_sizes * in_earlier_doc,
        )
        candidate_starts = _find_candidate_windows(
            words, shingles, repeated, sizes, rule
        )
        probes = []
        for row in np.unique(rows[candidate_starts]):
            start, stop = words.bounds[row : row + 2]
            row_slice = slice(start, stop - rule.similarity.shingle_words + 1)
            word_offset = chunk["first_word"][row].as_py()
            covered = repeated[start:stop]
            probe_positions, max_sizes, lows, highs = choose_probes(
                shingles[row_slice],
                covered,
                source_counts[row_slice],
                sizes[row_slice],
                rule,
            )
            probes.append(
                [
                    start + probe_positions,
                    max_sizes,
                    word_offset + lows,
                    word_offset + highs,
                ]
            )
        if probes:
            probe_positions, max_sizes, lows, highs = np.concatenate(probes, axis=1)
            bounds = {"max_size": max_sizes, "low": lows, "high": highs}
            ids = {
                name: chunk[name].take(rows[probe_positions])
                for name in ("excerpt", "doc_id")
            }
            yield pa.record_batch(
                {"shingle": shingles[probe_positions].view(np.int64), **bounds, **ids}
            )


def _compare_with_sources(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the new spans that excerpts repeat from their block's sources.

    Within each block, the sources must come before the excerpts and be sorted by document id.
    """
    shingle_overlap = rule.similarity.shingle_words - 1
    current_block_id = None
    source_batch = None
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        words, shingles, _ = _shingle_texts(chunk["text"], rule)
        matched = np.zeros(len(words.starts), bool)
        sizes = rolling_distinct_counts(shingles, np.arange(len(shingles)), rule.tokens)
        columns = (
            chunk[name].to_pylist() for name in ("block", "doc_id", "size", "repeated")
        )
        for start, stop, block_id, doc_id, size, repeated in zip(
            words.bounds, words.bounds[1:], *columns
        ):
            if block_id != current_block_id:
                current_block_id = block_id
                source_batch = SourceBatch(rule)
            if repeated is None:
                source_batch.add(
                    doc_id,
                    shingles[start : stop - shingle_overlap],
                    sizes[start : stop - rule.words + 1],
                    size,
                )
            else:
                matched[start:stop] = source_batch.gains(
                    doc_id,
                    shingles[start : stop - shingle_overlap],
                    np.frombuffer(repeated, bool),
                )
        yield pa.record_batch(
            span_columns(chunk, words, *find_run_bounds(matched, words.bounds))
        )
