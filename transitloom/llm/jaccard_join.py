"""Exact Jaccard self-join of documents on their word shingles, using signature trees.

Documents with identical shingle sets form an equivalence class, represented by its smallest id. Most documents have
too many unique shingles to be similar to any other, and counting a sample of the hash range is enough to prune them.
The remaining representatives go into a `SignatureForest`, which finds and verifies every similar pair (link).

Shingles are ASCII-lowercased and compared as 64-bit hashes. A text shorter than the shingle width is treated as a
single shingle. A text that is null or has no words has no shingles, and forms a singleton class with no links. A row
with a null id has no links and a null class. Duplicate rows count as one document and get identical results.
Columns other than ``doc_id`` and ``text`` are ignored, and an empty table gives an empty result.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import chunks, sizes_to_group_ids
from transitloom.llm.signature_forest import SETS_PER_BUCKET, SignatureForest
from transitloom.llm.staging import keeps_only_result
from transitloom.llm.superminhash import shingle_sets
from transitloom.llm.union_find import with_root
from transitloom.llm.words import Similarity
from transitloom.partitioning import never_broadcast, repartition_for_parsing
from transitloom.workspace import stage, stage_lookup

# The sampled fraction of the hash range is this factor times the fraction of a set that a similar set may lack.
_SAMPLE_MARGIN = 1.6


@keeps_only_result
def set_classes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle set."""
    fingerprint_fn = partial(_compute_fingerprints, similarity.shingle_words)
    fingerprints = stage(
        _select_texts(docs).mapInArrow(
            fingerprint_fn, "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY"
        )
    )
    is_valid = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    by_fingerprint = fingerprints.filter(is_valid).groupBy("fingerprint")
    classes = by_fingerprint.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_classes = stage_lookup(classes.filter(F.col("first") < F.col("last")))
    class_id = F.coalesce(F.when(is_valid, F.col("first")), "doc_id").alias("class_id")
    return fingerprints.join(duplicate_classes, "fingerprint", "left").select(
        "doc_id", "n_shingles", class_id
    )


@keeps_only_result
def similar_classes(
    docs: DataFrame,
    classes: DataFrame,
    similarity: Similarity,
    lot_sets: int = SETS_PER_BUCKET,
) -> DataFrame:
    """Return all similar pairs of `set_classes` as ``left_id`` < ``right_id``, with ``n_shared`` and ``n_union``.

    The number of pairs is quadratic in the size of a near-duplicate group. `jaccard_components` avoids generating them.
    """
    return _build_forest(docs, classes, similarity, lot_sets).pairs()


def with_link_counts(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``n_links`` to `set_classes`: the number of other documents in the same class or its `similar_classes`."""
    class_sizes = stage_lookup(
        classes.groupBy("class_id").agg(F.count_distinct("doc_id").alias("members"))
    )
    edges = pairs.select("left_id", "right_id")
    neighbors = (
        edges.union(edges.select("right_id", "left_id"))
        .toDF("class_id", "partner")
        .join(class_sizes, "class_id")
    )
    links = class_sizes.withColumn("members", F.col("members") - 1).union(
        neighbors.select("partner", "members")
    )
    link_counts = stage_lookup(
        links.groupBy("class_id").agg(F.sum("members").alias("n_links"))
    )
    return classes.join(link_counts, "class_id", "left").select(
        *classes.columns, F.zeroifnull("n_links").alias("n_links")
    )


@keeps_only_result
def jaccard_components(
    docs: DataFrame, similarity: Similarity, lot_sets: int = SETS_PER_BUCKET
) -> DataFrame:
    """Return `set_classes` with ``component_id``, the smallest id in each document's connected component."""
    classes = set_classes(docs, similarity)
    roots = _build_forest(docs, classes, similarity, lot_sets).components()
    components = with_root(classes, roots, "class_id", "component_id")
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def _select_texts(docs: DataFrame) -> DataFrame:
    return repartition_for_parsing(docs.select(F.col("doc_id").cast("long"), "text"))


def _build_forest(
    docs: DataFrame, classes: DataFrame, similarity: Similarity, lot_sets: int
) -> SignatureForest:
    """Build a forest of the class representatives, pruning those with too many unique shingles to have a match."""
    texts = _select_texts(docs.filter(F.col("doc_id").isNotNull()))
    postings = texts.mapInArrow(
        partial(_sample_shingles, similarity), "shingle BIGINT, doc_id BIGINT"
    )
    doc_id_ranges = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unique_counts = (
        doc_id_ranges.filter(F.col("doc_id") == F.col("last"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.col("n_shingles")
    max_overlap = size - F.zeroifnull("n_own")
    representatives = classes.filter(
        (F.col("doc_id") == F.col("class_id")) & (size > 0)
    ).distinct()
    candidates = representatives.join(unique_counts, "doc_id", "left").filter(
        similarity.holds(max_overlap, size, max_overlap)
    )
    candidate_texts = never_broadcast(texts).join(
        stage_lookup(candidates.select("doc_id")), "doc_id", "semi"
    )
    return SignatureForest(
        candidate_texts.dropDuplicates(["doc_id"]).withColumn("group", F.col("doc_id")),
        similarity,
        lot_sets,
    )


def _compute_fingerprints(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        shingles, bounds = shingle_sets(chunk["text"], width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in itertools.pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(bounds),
                "fingerprint": pa.array(digests, pa.binary()),
            }
        )


def _sample_shingles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sample shingles by hash range, so that every document containing a sampled shingle is included."""
    max_hash = np.uint64(
        min(int(_SAMPLE_MARGIN * (100 - similarity.percent) / 100 * 2**64), 2**64 - 1)
    )
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        shingles, bounds = shingle_sets(chunk["text"], similarity.shingle_words)
        sample_indices = np.flatnonzero(shingles <= max_hash)
        doc_ids = chunk["doc_id"].take(
            sizes_to_group_ids(np.diff(bounds))[sample_indices]
        )
        yield pa.record_batch(
            {"shingle": shingles[sample_indices].view(np.int64), "doc_id": doc_ids}
        )
