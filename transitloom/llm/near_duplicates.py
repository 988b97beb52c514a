"""Cluster near-duplicate documents using SuperMinHash signatures, LSH banding, exact verification and union-find.

Documents that share a band fall into the same bucket. All similar documents within a bucket are connected
without materializing a table of candidate pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Buckets with the same minimum id are merged (the ``room`` column), so near-duplicates are compared a few times
   rather than once per band.
3. Merged buckets are split into bounded blocks. A task verifies a block exactly and emits at most one edge per
   document. This resolves every single-block bucket and connects near-duplicate groups of any size.
4. Documents in oversized buckets that still contain several groups are verified exactly by a `SignatureForest`.
   It matches only on their rarest shingles, so boilerplate and templated text do not generate candidate pairs.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import map_chunks, chunks, list_array, struct_array
from transitloom.llm.signature_forest import SignatureForest
from transitloom.llm.similar_sets import merge_similar_groups
from transitloom.llm.staging import keeps_only_result
from transitloom.llm.superminhash import band_keys, shingle_sets, superminhash
from transitloom.llm.union_find import connected_components, with_root
from transitloom.llm.words import Similarity
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage, stage_lookup, stage_with_metric

# Approximate limits on documents and shingles per block. Blocks of long documents reach the shingle limit first.
_BLOCK_DOCUMENTS = 256
_BLOCK_SHINGLES = 2**20

# One in this many documents is replicated to its parent block (block // 2), linking a bucket's blocks into a tree.
_BRIDGE_RATE = 16

# Signature trees compare many more sets in the same time, so their batches are the size of this many blocks.
_BLOCKS_PER_BATCH = 4


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    bands: int = 40,
    band_slots: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    Documents are linked if their shingle sets are similar after ASCII lowercasing. Every edge is verified against
    the full sets of 64-bit shingle hashes. ``component_id`` is the minimum id in the connected component, and
    only that document is marked ``kept``. With the default bands, the false negative rate is about 3 in 10 million
    at exactly 75% similarity, and less than 1 in a billion at 80%.

    Texts without words have no shingles and are never linked. Rows with a null id are also never linked, and are
    kept with a null component. Duplicate rows get identical results. Other columns are ignored regardless of name.
    Empty input returns an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signature = _signature(F.col("text"), similarity.shingle_words, bands, band_slots)
    signatures = stage(
        texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_fingerprint = signatures.filter(is_linkable).groupBy(
        "fingerprint", "n_shingles", "buckets"
    )
    distinct_sets = stage(by_fingerprint.agg(F.min("doc_id").alias("doc_id")))
    roots = _cluster_buckets(_assign_buckets(distinct_sets), texts, similarity)
    groups = stage_lookup(
        with_root(distinct_sets, roots, "doc_id", "component").select(
            "fingerprint", "component"
        )
    )
    component = F.when(is_linkable, F.col("component")).otherwise(F.col("doc_id"))
    return signatures.join(groups, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`, deduplicated by id, plus all rows with a null id."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    unique_docs = docs.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return docs.filter(F.col("doc_id").isNull()).unionByName(
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
    )


def _signature(text: Column, shingle_words: int, bands: int, band_slots: int) -> Column:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(texts, shingle_words)
        keys = band_keys(superminhash(shingles, bounds, bands * band_slots), bands)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in itertools.pairwise(bounds)
        ]
        return struct_array(
            n_shingles=np.diff(bounds),
            fingerprint=pa.array(fingerprints, pa.binary()),
            buckets=list_array(keys.reshape(-1), np.arange(len(texts) + 1) * bands),
        )

    @F.arrow_udf("n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>")
    def signature(texts: pa.Array) -> pa.Array:
        return map_chunks(texts, compute_signatures)

    return signature(text)


def _assign_buckets(signatures: DataFrame) -> DataFrame:
    """Return one row per document and merged bucket, skipping singletons. ``room`` is the bucket's minimum id."""
    banded = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("room"), F.count("*").alias("size")
    )
    shared_buckets = stage_lookup(buckets.filter(F.col("size") > 1).drop("size"))
    return stage(
        never_broadcast(banded)
        .join(shared_buckets, "bucket")
        .select("room", "doc_id", "n_shingles")
        .distinct()
    )


def _cluster_buckets(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `connected_components` of similar documents that share a merged bucket (``room``) in ``seats``."""
    candidate_texts = texts.join(
        never_broadcast(seats.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    texts = never_broadcast(stage(candidate_texts.dropDuplicates(["doc_id"])))
    block_counts = seats.groupBy("room").agg(
        F.ceil(F.sum(_block_fraction())).alias("blocks")
    )
    oversized_buckets, n_oversized = stage_with_metric(
        block_counts.filter(F.col("blocks") > 1), F.count("*")
    )

    block = F.zeroifnull(F.pmod(F.xxhash64("room", "doc_id"), F.col("blocks")))
    is_bridge = (block > 0) & (F.xxhash64("doc_id", "room") % _BRIDGE_RATE == 0)
    blocks = F.when(is_bridge, F.array(block, F.shiftright(block, 1))).otherwise(
        F.array(block)
    )
    block_assignments = seats.join(oversized_buckets, "room", "left").withColumns(
        {"block": F.explode(blocks), "component": F.col("doc_id")}
    )
    roots = connected_components(
        _verify_blocks(block_assignments.join(texts, "doc_id"), similarity)
    )
    if not n_oversized:
        return roots

    seats = stage(
        with_root(
            seats.join(oversized_buckets, "room", "left_semi"), roots, "doc_id", "group"
        )
    )
    multi_group_buckets = (
        seats.groupBy("room")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        seats.join(stage_lookup(multi_group_buckets), "room")
        .select("doc_id", "group")
        .distinct()
    )
    unresolved, n_unresolved = stage_with_metric(unresolved, F.count("*"))
    if not n_unresolved:
        return roots
    forest = SignatureForest(
        unresolved.join(texts, "doc_id"),
        similarity,
        _BLOCKS_PER_BATCH * _BLOCK_DOCUMENTS,
    )
    return connected_components(roots.union(forest.components()))


def _block_fraction() -> Column:
    return F.greatest(
        F.col("n_shingles") / _BLOCK_SHINGLES, F.lit(1 / _BLOCK_DOCUMENTS)
    )


def _verify_blocks(seats: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges between ``component`` ids that have similar ``text`` in the same ``block`` of a merged bucket."""
    block_assignments = seats.select("room", "block", "component", "text")
    partitioned = repartition_for_explode(
        block_assignments, "room", "block"
    ).sortWithinPartitions("room", "block")
    return partitioned.mapInArrow(
        partial(_find_block_links, similarity), "node BIGINT, root BIGINT"
    )


def _find_block_links(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            shingles, bounds = shingle_sets(chunk["text"], similarity.shingle_words)
            labels = (
                chunk[name].to_pylist() for name in ("room", "block", "component")
            )
            yield from zip(*labels, np.split(shingles, bounds[1:-1]))

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, block in itertools.groupby(iter_shingled_rows(), itemgetter(0, 1)):
            *_, groups, sets = zip(*block)
            merged = merge_similar_groups(sets, np.array(groups), similarity).tolist()
            yield from {edge for edge in zip(groups, merged) if edge[0] != edge[1]}

    edges = iter_edges()
    while edge_batch := list(itertools.islice(edges, 10_000)):
        yield pa.record_batch(list(np.array(edge_batch).T), ["node", "root"])
