"""Web archive capture index, ordered by URL key and timestamp using an external merge sort.

Each task sorts its captures into runs and partitions them at splitters sampled from all keys. The slices of each
key range are shuffled to one task and merged with a loser tree. The concatenated ranges form the index. Splitters
are full sort keys, so a heavily skewed host or URL can span as many ranges as needed.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from transitloom.llm.arrays import changes, list_array
from transitloom.llm.columns import unique_column_name
from transitloom.llm.numbering import number_rows
from transitloom.partitioning import get_parallelism
from transitloom.workspace import stage_lookup, stage_with_metric

# Splitters are broadcast to every task, so their number is capped. Beyond the cap, ranges get larger instead.
_MAX_RANGES = 200_000

_SAMPLES_PER_RANGE = 32


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL: ``https://www.Example.org/a?y=1&x=2#top`` gives ``org,example)/a?x=2&y=1``.

    It has no scheme, user, leading ``www.``, usual port or fragment. Text without a host is only lower-cased.
    """
    normalized = F.lower(F.substring_index(F.coalesce(url, F.lit("")), "#", 1))
    pattern = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?]*@)?(?:www\.)?([^/?:]*)(?::(?:80|443)(?!\d))?([^/?]*)/?([^?]*)\??(.*)"
    host, port, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in range(1, 5)
    )
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    key = F.concat_ws(
        "",
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        path,
        sorted_query,
    )
    return F.when(host != "", key).otherwise(normalized)


def build_capture_index(
    captures: DataFrame, range_captures: int = 250_000
) -> DataFrame:
    """Index the output of `read_archives`, dropping the payload and adding ``url_key`` and ``index_position``.

    Positions are zero-based and ordered by URL key, ``captured_at`` and ``page_id``, with nulls first. Ties get
    consecutive positions. Each task holds at most about ``range_captures`` rows. Other columns are preserved unless
    their names collide with an output column. Empty input produces an empty index.
    """
    entries = captures.drop("payload").withColumn("url_key", url_key(F.col("url")))
    entries, n_rows = stage_with_metric(entries, F.count("*"))
    location_hash = F.xxhash64("archive", "offset")
    key_parts = (
        _to_sortable_string(F.unix_micros("captured_at")),
        _to_sortable_string(F.col("page_id")),
        _to_sortable_string(location_hash),
    )
    sort_key = unique_column_name(entries, "sort_key")
    keyed = entries.withColumn(
        sort_key, F.concat_ws("\0", "url_key", *key_parts).cast("binary")
    )

    target_ranges = min(
        max(n_rows // range_captures + 1, get_parallelism(entries)), _MAX_RANGES
    )
    is_sampled = (
        F.pmod(
            location_hash, F.lit(max(1, n_rows // (target_ranges * _SAMPLES_PER_RANGE)))
        )
        == 0
    )
    sample_keys = keyed.filter(is_sampled).select(sort_key).distinct().orderBy(sort_key)
    splitter_keys = sample_keys.filter(
        F.monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0
    )
    splitters = sorted(splitter_keys.toArrow()[sort_key].to_pylist())

    split_runs = partial(
        _split_runs_by_range,
        sort_key,
        captures.sparkSession.sparkContext.broadcast(splitters),
    )
    slice_schema = (
        StructType()
        .add("range", IntegerType())
        .add("slice", ArrayType(keyed.schema.toNullable()))
    )
    slices = keyed.sortWithinPartitions(sort_key).mapInArrow(split_runs, slice_schema)
    by_range = slices.repartitionById(len(splitters) + 1, "range")
    merged = by_range.mapInArrow(
        partial(_merge_range, sort_key), keyed.schema.toNullable()
    )
    return number_rows(merged.drop(sort_key), "index_position")


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add ``n_captures`` and a one-based ``capture_number`` per URL key to the output of `build_capture_index`."""
    start_col = unique_column_name(index, "first")
    url_stats = index.groupBy("url_key").agg(
        F.min("index_position").alias(start_col), F.count("*").alias("n_captures")
    )
    joined = index.drop("n_captures").join(stage_lookup(url_stats), "url_key")
    return joined.withColumn(
        "capture_number", F.col("index_position") - F.col(start_col) + 1
    ).drop(start_col)


def loser_tree_merge(runs: Sequence[Iterable[bytes]]) -> Iterator[int]:
    """Perform a k-way merge of ascending runs, yielding the source run index of each key in merged order.

    The runs are the leaves of a tournament tree, and each internal node stores the loser of its match. When the
    winning run advances, only the matches on its path to the root are replayed: one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    losers: list[int | None] = [None] * len(runs)

    def replay(run: int) -> int | None:
        node = (run + len(runs)) // 2
        while node:
            stored_run = losers[node]
            if stored_run is None:
                losers[node] = run
                return None
            if heads[run] is None or (
                heads[stored_run] is not None and heads[stored_run] < heads[run]
            ):
                losers[node], run = run, stored_run
            node //= 2
        return run

    winner = None
    for run_index in range(len(runs)):
        winner = replay(run_index)
    while winner is not None and heads[winner] is not None:
        yield winner
        heads[winner] = next(iterators[winner], None)
        winner = replay(winner)


def _to_sortable_string(number: Column) -> Column:
    """Encode a 64-bit integer as an order-preserving string, with nulls first."""
    return F.coalesce(
        F.lpad(F.hex(number.bitwiseXOR(F.lit(-(2**63)))), 16, "0"), F.lit("")
    )


def _split_runs_by_range(
    sort_key: str, splitters: Broadcast, runs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for run in runs:
        range_ids = np.array(
            [bisect_right(splitters.value, key) for key in run[sort_key].to_pylist()],
            np.int32,
        )
        starts = np.flatnonzero(changes(range_ids))
        slices = list_array(
            pa.StructArray.from_arrays(run.columns, run.column_names),
            np.append(starts, len(run)),
        )
        yield pa.record_batch({"range": range_ids[starts], "slice": slices})


def _merge_range(
    sort_key: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = [entries.values for batch in batches for entries in batch["slice"]]
    if not slices:
        return
    slice_ids = np.fromiter(
        loser_tree_merge([entries.field(sort_key).to_pylist() for entries in slices]),
        np.int64,
    )
    order = np.empty_like(slice_ids)
    order[np.argsort(slice_ids, kind="stable")] = np.arange(len(slice_ids))
    yield pa.RecordBatch.from_struct_array(pa.concat_arrays(slices).take(order))
