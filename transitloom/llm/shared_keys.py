"""Find 64-bit keys shared by multiple documents across a very large number of small entries.

Most keys in a corpus occur once, and Spark's per-row overhead would dominate the cost of shuffling, aggregating and
joining their entries. Entries are therefore packed into one row per batch and hash partition, and each task aggregates
one bounded partition at a time. A key is frequent (hot) if its rate within one batch would overflow its partition.
Its entries are salted across all partitions and emitted as plain rows, so that Spark can apply map-side aggregation
and skew join handling.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from transitloom.llm.arrays import changes, chunks, sizes_to_group_ids
from transitloom.partitioning import never_broadcast, get_parallelism
from transitloom.workspace import stage, stage_lookup, stage_with_metric

# An entry belongs to `doc_id`, and matches if its key occurs in a document with an id below `last_id`.
ENTRY_FIELDS = [
    ("key", "i8"),
    ("doc_id", "i8"),
    ("last_id", "i8"),
    ("value", "i8"),
    ("frequent", "?"),
]

# Approximate number of entries per hash partition and per batch.
_PART_ENTRIES = 2**18
_AGGREGATE_COLUMNS = ("holders", "first_id", "first_value", "least_value")


def aggregate_shared_keys(
    texts: DataFrame,
    entries_of: Callable,
    dtype: np.dtype,
    n_entries: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return the requested entry and aggregate ``columns`` for all entries whose key has at least one match.

    ``entries_of`` converts a batch of rows with a ``text`` column into records of ``dtype``, which must start with
    `ENTRY_FIELDS`. ``n_entries`` is an estimate of the total entry count. The per-key aggregates are ``holders``
    (entry count), ``first_id`` (minimum document id), ``first_value`` (minimum value in that document) and
    ``least_value`` (overall minimum value).
    """
    parts = max(n_entries // _PART_ENTRIES, get_parallelism(texts))
    fields = [name for name in dtype.names if name != "frequent"]
    types = {
        name: pa.from_numpy_dtype(dtype[name]) for name in dtype.names
    } | dict.fromkeys(_AGGREGATE_COLUMNS, pa.int64())
    packed = texts.mapInArrow(
        partial(_pack_entries, entries_of, parts), "part BIGINT, entries BINARY"
    )
    aggregated = packed.groupBy("part").applyInArrow(
        lambda part: _aggregate_partition(part, dtype, columns),
        from_arrow_schema(pa.schema(types)),
    )
    entries, n_frequent = stage_with_metric(aggregated, F.count_if("frequent"))
    if not n_frequent:
        return entries.select(*columns)

    hot_entries = entries.where("frequent").select(*fields)
    first = F.min(F.struct("doc_id", "value"))
    key_stats = hot_entries.groupBy("key").agg(
        F.count("*"), first.doc_id, first.value, F.min("value"), F.max("last_id")
    )
    matched = (
        key_stats.toDF("key", *_AGGREGATE_COLUMNS, "last")
        .where(F.col("first_id") < F.col("last"))
        .drop("last")
    )
    joined = stage(
        never_broadcast(hot_entries).join(stage_lookup(matched), "key").select(*columns)
    )
    return entries.where(~F.col("frequent")).select(*columns).union(joined)


def _pack_entries(
    entries_of: Callable, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row per batch and hash partition, salting hot keys.

    One entry of each hot key still goes to its unsalted partition, signalling that the key must not be aggregated
    there. Rows are byte-shuffled (all first bytes, then all second bytes, and so on) to improve compression.
    """
    limit = max(1, _PART_ENTRIES // parts)
    for entries in _coalesce_chunks(
        entries_of(batch[rows]) for batch in batches for rows in chunks(batch["text"])
    ):
        part_ids = entries["key"] % parts
        keys = np.sort(entries["key"])
        hot = np.flatnonzero(
            np.isin(
                entries["key"], np.unique(keys[limit:][keys[limit:] == keys[:-limit]])
            )
        )
        order, starts, sizes = _group_by_key(entries[hot])
        part_ids[hot[order]] = (
            part_ids[hot[order]] + np.arange(len(hot)) - np.repeat(starts, sizes)
        ) % parts
        entries["frequent"][hot] = True
        part_order = np.argsort(
            part_ids.astype(np.min_scalar_type(parts)), kind="stable"
        )
        offsets, raw = np.flatnonzero(changes(part_ids[part_order])), entries.view(
            np.uint8
        ).reshape(-1, entries.itemsize)
        payloads = [
            raw.take(indices, axis=0).T.copy().tobytes()
            for indices in np.split(part_order, offsets)[1:]
        ]
        yield pa.record_batch(
            {
                "part": part_ids[part_order[offsets]],
                "entries": pa.array(payloads, pa.binary()),
            }
        )


def _coalesce_chunks(pieces: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for chunk in pieces:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= _PART_ENTRIES:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _aggregate_partition(
    part: pa.Table, dtype: np.dtype, columns: Sequence[str]
) -> pa.Table:
    """Aggregate one hash partition by key. Unrequested columns are null, except in the entries of hot keys."""
    decoded = [
        np.frombuffer(buf, np.uint8).reshape(dtype.itemsize, -1).T.copy()
        for buf in part["entries"].to_pylist()
    ]
    entries = np.concatenate(decoded).reshape(-1).view(dtype)
    order, starts, sizes = _group_by_key(entries)
    entries, group_ids = entries.take(order), sizes_to_group_ids(sizes)
    first_id = np.minimum.reduceat(entries["doc_id"], starts)
    first_values = np.where(
        entries["doc_id"] == first_id[group_ids],
        entries["value"],
        np.iinfo(np.int64).max,
    )
    aggs = (
        sizes,
        first_id,
        np.minimum.reduceat(first_values, starts),
        np.minimum.reduceat(entries["value"], starts),
    )
    is_hot = np.logical_or.reduceat(entries["frequent"], starts)
    selected = np.flatnonzero(
        (is_hot | (first_id < np.maximum.reduceat(entries["last_id"], starts)))[
            group_ids
        ]
    )
    entries, group_ids = entries.take(selected), group_ids[selected]
    entries["frequent"] = is_hot[group_ids]
    values = {name: entries[name].copy() for name in dtype.names} | dict(
        zip(_AGGREGATE_COLUMNS, (agg[group_ids] for agg in aggs))
    )
    null_masks = dict.fromkeys(
        values.keys() - {"frequent", *columns}, ~values["frequent"]
    )
    return pa.table(
        {
            name: pa.array(column, mask=null_masks.get(name))
            for name, column in values.items()
        }
    )


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort the entries by key, and each group's start offset and size in that order."""
    keys = entries["key"].copy()
    order = np.argsort(keys)
    starts = np.flatnonzero(changes(keys[order]))
    return order, starts, np.diff(starts, append=len(order))
