"""Best-fit packing of documents into training sequences of several permitted lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.partitioning import repartition_for_explode
from transitloom.workspace import stage_with_metric

_PLACEMENT_SCHEMA = """
    doc_id BIGINT, copy BIGINT, start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, capacity BIGINT
"""


def sequence_costs(
    lengths: Iterable[int], model_width: int = 4096, overhead: float = 64
) -> dict[int, float]:
    """Estimate the transformer training cost of one sequence of each length, in token equivalents.

    The cost is the token count plus a fixed ``overhead`` and an attention term that is quadratic in the length.
    """
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float],
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack documents of the given ``length`` into sequences whose permitted lengths are the keys of ``costs``.

    Only documents that exceed the maximum sequence length are split, into full sequences and a remainder. Returns
    one row per piece: ``doc_id``, ``copy``, its ``start`` and ``length`` in the document, its ``sequence_id``,
    its ``offset`` in that sequence and the sequence's ``capacity``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed independently by
    `best_fit_decreasing`. Each shard is a representative sample of the lengths, so little packing efficiency is
    lost. Duplicate rows, including null-id rows of equal length, are all packed and distinguished by ``copy``.
    Rows whose length is null or below 1 produce no pieces. Other columns are ignored regardless of name. Empty
    input returns an empty result.
    """
    max_length, size = max(costs), F.col("size")
    doc_counts = docs.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), length.cast("long").alias("size")
    ).count()
    doc_counts, n_pieces = stage_with_metric(
        doc_counts, F.sum(F.when(size > 0, F.ceil(size / max_length) * F.col("count")))
    )
    n_shards = 1 + (n_pieces or 0) // shard_pieces
    # Number each row's copies in batches, so a heavily duplicated row is spread across several tasks.
    batch_start, copies = F.col("lot"), F.col("count")
    copy_batches = doc_counts.filter(size > 0).withColumn(
        "lot", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(shard_pieces)))
    )
    pieces = (
        repartition_for_explode(copy_batches, "doc_id", "size", "lot")
        .withColumn(
            "copy",
            F.explode(
                F.sequence(batch_start, F.least(batch_start + shard_pieces, copies) - 1)
            ),
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), size - 1, F.lit(max_length)))
        )
        .select(
            "doc_id",
            "copy",
            "start",
            F.least(size - F.col("start"), F.lit(max_length)).alias("length"),
        )
    )

    def pack_shard(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("copy", "ascending"),
            ("start", "ascending"),
        ]
        table = table.drop_columns("shard").sort_by(sort_keys)
        bins, offsets, capacities = best_fit_decreasing(
            table["length"].to_pylist(), costs
        )
        placements = {
            "sequence_id": bins * n_shards + shard_key[0].as_py(),
            "offset": offsets,
            "capacity": capacities[bins],
        }
        return pa.table({**dict(zip(table.column_names, table.columns)), **placements})

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit_decreasing(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces given in descending length order. Return each piece's bin and offset, and each bin's capacity.

    Each piece goes to the open bin, of any size, with the least free space that still fits it. If none fits, a
    new bin is opened at the size with the lowest cost per token it could still be filled with. Finally, each bin
    is shrunk to the cheapest size that holds its contents.
    """
    remaining_tokens = sum(lengths)
    open_bins: list[tuple[int, int]] = []
    bin_loads: list[int] = []
    placements = np.zeros((2, len(lengths)), np.int64)
    for piece_index, length in enumerate(lengths):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            _, free_space = min(
                (cost / min(size, remaining_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        placements[:, piece_index] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += length
        remaining_tokens -= length
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= load)[1]
        for load in bin_loads
    ]
    return placements[0], placements[1], np.array(capacities, np.int64)
