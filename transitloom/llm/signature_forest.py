"""Partition shingle sets into bounded-size signature trees so that every similar pair shares at least one tree.

Candidates come from prefix filtering: with shingles in a global order from rarest to most frequent, two similar sets
must share a shingle in their prefixes. Each set emits a *prefix entry* per prefix shingle. Boilerplate sorts last, so
it only enters a prefix when a set has too few rarer shingles. The later a shingle's position, the smaller a matching
set must be. In any similar pair the smaller set has a *core* entry, one that allows a match of its own size.

Shingles whose core entries have the same minimum and maximum document id share one *posting list* (``room``), so
near-duplicates are compared a few times rather than once per shingle. A task builds one tree over many small lists.
An oversized list is split into *buckets* (``lots``), and two buckets are compared unless neither has a core entry or
both are known to belong to the same group.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import chunks, sizes_to_group_ids
from transitloom.llm.signature_tree import SignatureTree
from transitloom.llm.superminhash import shingle_sets
from transitloom.llm.union_find import connected_components, with_root
from transitloom.llm.words import Similarity
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage, stage_lookup, stage_with_metric

# Target number of sets per bucket. Sets larger than _SHINGLES_PER_SET count proportionally more.
SETS_PER_BUCKET = 1024
_SHINGLES_PER_SET = 1024

# One in this many sets is replicated from bucket n to bucket n // 2 to connect the buckets of a posting list.
_BRIDGE_RATE = 16

# Bit flags that make up a prefix entry's kind. Entries that share a flag need not be compared.
_IN_LARGEST, _NOT_CORE = 1, 2
_NUM_KINDS = 4

_PAIRS_SCHEMA = "left_id BIGINT, right_id BIGINT, n_shared BIGINT, n_union BIGINT"


class SignatureForest:
    """Exact similarity self-join over rows with a unique ``doc_id``, a ``text`` and a known ``group``.

    A document with no known links uses its own id as its group.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        sets_per_bucket: int = SETS_PER_BUCKET,
    ):
        self._similarity = similarity
        self._lot_share = (
            F.greatest(F.col("size") / _SHINGLES_PER_SET, F.lit(1.0)) / sets_per_bucket
        )
        self._sets = never_broadcast(stage(_frequency_ordered_sets(docs, similarity)))
        self._seats = stage(_seats(self._sets, similarity))
        hub = F.max(
            F.struct(
                F.col("largest_partner") / F.col("size"),
                *self._seats.drop("room").columns,
            )
        )
        posting_lists = self._seats.groupBy("room").agg(
            F.ceil(F.sum(self._lot_share)).alias("lots"), hub.alias("hub")
        )
        self._crowded, self._n_crowded = stage_with_metric(
            posting_lists.filter(F.col("lots") > 1), F.count("*")
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as groups ``left_id`` < ``right_id`` with ``n_shared`` and ``n_union``."""
        small_blocks = self._seats.join(self._crowded, "room", "anti").withColumn(
            "block", F.lit(0)
        )
        oversized = self._seats.join(self._crowded, "room", "semi")
        blocks = small_blocks.unionByName(
            _build_comparison_blocks(
                oversized, stage_lookup(self._open_rooms(oversized))
            )
        )
        return self._traverse(blocks, spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return the `connected_components` of the groups' similarity graph without materializing every pair.

        Each bucket is first self-joined, together with its posting list's most central set (the hub) and a sample
        from another bucket. This merges near-duplicate clusters of any size. Buckets are then compared pairwise only
        in posting lists that still contain multiple groups.
        """
        bucket = F.zeroifnull(F.pmod(F.xxhash64("room", "doc_id"), F.col("lots")))
        is_bridge = (bucket > 0) & (F.xxhash64("doc_id", "room") % _BRIDGE_RATE == 0)
        buckets = F.explode(
            F.when(is_bridge, F.array(bucket, F.shiftright(bucket, 1))).otherwise(
                F.array(bucket)
            )
        )
        bucketed = self._seats.join(self._crowded, "room", "left").select(
            *self._seats.columns, buckets.alias("block")
        )
        hubs = self._crowded.select(
            "room",
            "hub.*",
            F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("block"),
        )
        roots = connected_components(
            self._links(bucketed.union(hubs.select(*bucketed.columns)))
        )
        if not self._n_crowded:
            return roots
        entries = stage(
            with_root(
                self._seats.join(self._crowded, "room", "semi"), roots, "group", "group"
            )
        )
        unresolved, n_unresolved = stage_with_metric(
            self._open_rooms(entries), F.count("*")
        )
        return (
            connected_components(
                roots.union(self._links(_build_comparison_blocks(entries, unresolved)))
            )
            if n_unresolved
            else roots
        )

    def _open_rooms(self, entries: DataFrame) -> DataFrame:
        """Return posting lists that may yield new edges, with their ``largest`` group and bucket count per kind."""
        groups = entries.groupBy("room", "group").agg(
            F.sum(F.when(_is_core(), self._lot_share).otherwise(0)).alias("core"),
            F.sum(F.when(_is_core(), 0).otherwise(self._lot_share)).alias("other"),
        )
        largest = F.max(F.struct("core", "other", "group"))
        sizes = (
            F.sum("core") - largest.core,
            largest.core,
            F.sum("other") - largest.other,
            largest.other,
        )
        posting_lists = groups.groupBy("room").agg(
            largest.group.alias("largest"), F.array(*map(F.ceil, sizes)).alias("lots")
        )
        n_buckets = F.col("lots")
        return posting_lists.filter(
            (n_buckets[0] > 0)
            | ((n_buckets[_IN_LARGEST] > 0) & (n_buckets[_NOT_CORE] > 0))
        )

    def _links(self, blocks: DataFrame) -> DataFrame:
        return self._traverse(blocks, spanning=True).select("left_id", "right_id")

    def _traverse(self, blocks: DataFrame, spanning: bool) -> DataFrame:
        """Find the similar pairs in each ``block``. If ``spanning``, return only enough to connect its groups."""
        with_shingles = blocks.join(self._sets.select("doc_id", "shingles"), "doc_id")
        ordered = repartition_for_explode(
            with_shingles, "room", "block"
        ).sortWithinPartitions("room", "block", "largest_partner", "group")
        leaves = ordered.select(
            F.xxhash64("room", "block").alias("block"), *_Leaf._fields[1:]
        )
        return leaves.mapInArrow(
            partial(_find_similar_pairs, self._similarity, spanning), _PAIRS_SCHEMA
        )


def _frequency_ordered_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each set's ``size`` and shared ``shingles``, rarest first, dropping sets that share too few to match."""
    doc_shingles = docs.select("doc_id", "group", "text").mapInArrow(
        partial(_explode_shingles, similarity.shingle_words),
        "shingle BIGINT, doc_id BIGINT, group BIGINT, size BIGINT",
    )
    doc_shingles = never_broadcast(stage(doc_shingles))
    shared = stage_lookup(
        doc_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    sets = (
        doc_shingles.join(shared, "shingle")
        .groupBy("doc_id", "group", "size")
        .agg(by_frequency.alias("shingles"))
    )
    return sets.filter(
        similarity.holds(F.size("shingles"), F.col("size"), F.size("shingles"))
    )


def _seats(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one prefix entry per set and posting list, with the maximum size of a match (``largest_partner``).

    A posting list's key starts with the size of its first core set, so sorting by key clusters similar sizes.
    """
    size = F.col("size")
    n_shared = F.size("shingles").cast("long")
    percent = similarity.percent
    prefix = F.slice(
        "shingles", 1, (n_shared - F.ceil(size * percent / 100) + 1).cast("int")
    )
    max_overlap = F.col("n_shared") - F.col("place")
    entries = sets.select(
        "doc_id",
        "group",
        "size",
        n_shared.alias("n_shared"),
        F.posexplode(prefix).alias("place", "shingle"),
    ).withColumn(
        "largest_partner", F.floor(max_overlap * (100 + percent) / percent) - size
    )
    core_id = F.when(_is_core(), F.col("doc_id"))
    core_size = F.when(_is_core(), size)
    key_fields = (
        F.min_by(size, core_id).alias("size"),
        F.min(core_id).alias("first"),
        F.max(core_id).alias("last"),
    )
    shingles = entries.groupBy("shingle").agg(
        F.struct(*key_fields).alias("room"),
        F.min(core_size).alias("least"),
        (F.min("group") < F.max("group")).alias("open"),
    )
    return (
        entries.join(
            stage_lookup(shingles.filter(F.col("open") & F.col("least").isNotNull())),
            "shingle",
        )
        .filter(F.col("largest_partner") >= F.col("least"))
        .groupBy("room", "doc_id", "group", "size")
        .agg(F.max("largest_partner").alias("largest_partner"))
    )


def _is_core() -> Column:
    return F.col("largest_partner") >= F.col("size")


def _build_comparison_blocks(entries: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Hash each posting list's entries into buckets by kind, and build a ``block`` per bucket pair to compare."""
    n_buckets = F.col("lots")
    in_largest = F.col("group") == F.col("largest")
    kind = in_largest.cast("int") * _IN_LARGEST + (~_is_core()).cast("int") * _NOT_CORE
    bucket = F.pmod(F.xxhash64("doc_id"), n_buckets[kind]) * _NUM_KINDS + kind

    def get_partner_buckets(other_kind: int) -> Column:
        bucket_ids = F.sequence(
            F.lit(other_kind), n_buckets[other_kind] * _NUM_KINDS - 1, F.lit(_NUM_KINDS)
        )
        return F.when(
            (kind.bitwiseAND(other_kind) == 0) & (n_buckets[other_kind] > 0), bucket_ids
        ).otherwise(F.array())

    paired = entries.join(posting_lists, "room").withColumn(
        "partner", F.explode(F.concat(*map(get_partner_buckets, range(_NUM_KINDS))))
    )
    block = F.shiftleft(F.least(bucket, "partner"), 32) + F.greatest(bucket, "partner")
    return paired.select(*entries.columns, block.alias("block"))


def _explode_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        shingles, offsets = shingle_sets(chunk["text"], width)
        docs = chunk.select(["doc_id", "group"]).append_column(
            "size", pa.array(np.diff(offsets))
        )
        yield docs.take(sizes_to_group_ids(np.diff(offsets))).add_column(
            0, "shingle", pa.array(shingles.view(np.int64))
        )


class _Leaf(NamedTuple):
    block: int
    group: int
    size: int
    largest_partner: int
    shingles: np.ndarray


def _find_similar_pairs(
    similarity: Similarity, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for leaves in _batch_leaves(batches):
        _, *scalar_fields, shingles = zip(*leaves)
        groups, sizes, max_partner_sizes = np.array(scalar_fields)
        pairs = SignatureTree(shingles, sizes, max_partner_sizes).similar_pairs(
            similarity, groups if spanning else None
        )
        for pair_batch in itertools.batched(pairs, 10_000):
            left, right, n_shared = np.array(pair_batch).T
            endpoints = np.sort([groups[left], groups[right]], axis=0)
            columns = np.array(
                [*endpoints, n_shared, sizes[left] + sizes[right] - n_shared]
            )[:, endpoints[0] < endpoints[1]]
            yield pa.record_batch(
                list(columns), ["left_id", "right_id", "n_shared", "n_union"]
            )


def _batch_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Leaf]]:
    """Buffer whole blocks until there are enough leaves to justify building a tree."""
    columns = (
        (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for batch in batches
    )
    leaves = (_Leaf(*values) for batch in columns for values in zip(*batch))
    buffer, n_shingles = [], 0
    for _, block in itertools.groupby(leaves, lambda leaf: leaf.block):
        for leaf in block:
            buffer.append(leaf)
            n_shingles += max(leaf.size, _SHINGLES_PER_SET)
        if 2 * n_shingles >= SETS_PER_BUCKET * _SHINGLES_PER_SET:
            yield buffer
            buffer, n_shingles = [], 0
    if buffer:
        yield buffer
