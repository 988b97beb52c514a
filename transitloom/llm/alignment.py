"""Token alignment between two tokenizers, with link scores based on document frequency.

Cross-tokenizer distillation needs both. A text is split into *groups* at the byte offsets where tokens of A and B
both end, so each group decodes to the same bytes on either side. Two tokens with overlapping byte spans are
*linked*, and the *count* of an id pair is the number of documents in which it is linked.

A corpus has about as many links as tokens, but few distinct pairs, so links are never shuffled:

1. Build a minimal perfect hash over the distinct pairs.
2. Count into one dense vector per task, indexed by that hash, and sum the vectors with a tree reduction.
3. In a second pass, realign every document from its stored token ids and look up its link counts.

Only the pairs for one range of A ids are loaded at a time, which bounds memory regardless of corpus size.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.llm.arrays import chunks
from transitloom.llm.perfect_hash import PerfectHash
from transitloom.llm.token_links import Aligner
from transitloom.llm.vocabularies import (
    SubwordVocabulary,
    encode_texts,
    add_prefix_space,
)
from transitloom.partitioning import repartition_for_parsing
from transitloom.workspace import stage, stage_lookup

# Each pair takes about 18 bytes including its key and count, so a task receives at most 75 MB.
MAX_PAIRS_PER_PASS = 2**22

# Larger chunks benefit more from repeated words, but tokenizing uses 25 times the chunk size in memory.
_TOKENIZE_CHUNK_BYTES = 2**22

# Each node of the reduction tree sums one segment from up to _TREE_FAN_IN vectors.
_SEGMENT_COUNTS = 2**16
_TREE_FAN_IN = 16

_GROUPS_SCHEMA = (
    "row BIGINT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING"
)
_SEGMENTS_SCHEMA = "segment BIGINT, counts BINARY"
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class AlignedCorpus:
    """A corpus of ``doc_id`` and ``text`` rows, tokenized once with each of the vocabularies ``a`` and ``b``.

    A text has no tokens if it is null or empty, or if either tokenization does not decode to a prefix space plus
    the original bytes. Every input row appears in the results under a unique ``row`` id. Rows sharing a ``doc_id``
    count as one document, and each row with a null id counts separately. Other columns are ignored, and empty
    input produces empty results.
    """

    def __init__(self, docs: DataFrame, a: SubwordVocabulary, b: SubwordVocabulary):
        self._aligner = Aligner(a, b)
        texts = repartition_for_parsing(
            docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        )
        tokens = texts.mapInArrow(
            partial(_tokenize, self._aligner, a, b),
            "doc_id BIGINT, a_ids BINARY, b_ids BINARY",
        )
        self._tokens = stage(tokens.withColumn("row", F.monotonically_increasing_id()))

    def groups(self) -> DataFrame:
        """Return ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups`` and ``groups`` for each ``row``.

        Groups are serialized with decimal ids as ``a1,a2|b1;a3|b2,b3``, or as an empty string if there are no tokens.
        """
        return self._tokens.mapInArrow(
            partial(_compute_alignment_groups, self._aligner), _GROUPS_SCHEMA
        )

    def link_scores(self, pairs_at_once: int = MAX_PAIRS_PER_PASS) -> DataFrame:
        """Return ``n_links``, their ``count_sum`` and ``n_best`` for each ``row``; all are 0 if it has no tokens.

        A link counts toward ``n_best`` if its pair has the highest count for its A id, including ties. More than
        ``pairs_at_once`` distinct pairs require extra passes over the token ids, which does not affect the results.
        """
        linked_pairs = self._tokens.mapInArrow(
            partial(_extract_linked_pairs, self._aligner), "pair BIGINT"
        ).distinct()
        pairs = stage(
            linked_pairs.withColumn("a_id", F.expr(f"pair DIV {self._aligner.n_b_ids}"))
        )
        unique_docs = self._tokens.join(stage_lookup(self._repeats()), "row", "anti")
        schema = ", ".join(f"{name} BIGINT" for name in ("row", *_SCORE_COLUMNS))
        scores = None
        for a_ids in _split_id_ranges(pairs, pairs_at_once):
            keys = (
                pairs.filter(
                    (F.col("a_id") >= a_ids.start) & (F.col("a_id") < a_ids.stop)
                )
                .select("pair")
                .toArrow()
            )
            table = PerfectHash(keys["pair"].to_numpy())
            partial_counts = unique_docs.mapInArrow(
                partial(_count_pair_documents, self._aligner, a_ids, table),
                _SEGMENTS_SCHEMA,
            )
            score_fn = partial(
                _score_links, self._aligner, a_ids, table, _tree_sum(partial_counts)
            )
            range_scores = stage(self._tokens.mapInArrow(score_fn, schema))
            scores = range_scores if scores is None else scores.union(range_scores)
        return scores.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS)
        )

    def _repeats(self) -> DataFrame:
        """Return the ``row`` ids of duplicates: all but the first row for each ``doc_id``."""
        rows = self._tokens.select("doc_id", "row")
        doc_stats = rows.groupBy("doc_id").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        )
        duplicates = rows.join(
            stage_lookup(doc_stats.filter(F.col("copies") > 1)), "doc_id"
        )
        return duplicates.filter(F.col("row") > F.col("first")).select("row")


def _split_id_ranges(pairs: DataFrame, max_pairs: int) -> Iterator[range]:
    """Split the A ids into ranges of up to ``max_pairs`` pairs.

    A single A id is never split, but it has at most one pair per B id.
    """
    start, stop, size = 0, 0, 0
    for a_id, n_pairs in sorted(pairs.groupBy("a_id").count().collect()):
        if size and size + n_pairs > max_pairs:
            yield range(start, stop)
            start, size = stop, 0
        stop, size = a_id + 1, size + n_pairs
    yield range(start, stop)


def _tree_sum(vectors: DataFrame) -> np.ndarray:
    """Sum per-partition vectors with a tree reduction. Each vector is stored as numbered segments of ``counts``."""
    nodes = vectors.withColumn("node", F.spark_partition_id())
    n_nodes = vectors.rdd.getNumPartitions()
    while n_nodes > 1:
        parents = nodes.withColumn("node", F.expr(f"node DIV {_TREE_FAN_IN}")).groupBy(
            "node", "segment"
        )
        nodes = parents.applyInArrow(_add_segments, f"node BIGINT, {_SEGMENTS_SCHEMA}")
        n_nodes = -(-n_nodes // _TREE_FAN_IN)
    return np.frombuffer(
        b"".join(nodes.toArrow().sort_by("segment")["counts"].to_pylist()), np.int64
    )


def _add_segments(children: pa.Table) -> pa.Table:
    total = sum(
        np.frombuffer(counts.as_buffer(), np.int64) for counts in children["counts"]
    )
    return children.select(["node", "segment"])[:1].append_column(
        "counts", [[total.tobytes()]]
    )


def _tokenize(
    aligner: Aligner,
    a: SubwordVocabulary,
    b: SubwordVocabulary,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoders = a.word_encoder(), b.word_encoder()
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in chunks(batch["text"], _TOKENIZE_CHUNK_BYTES)
    ):
        texts = pc.fill_null(chunk["text"], b"")
        encodings = list(encode_texts(texts, encoders))
        is_valid = pc.not_equal(texts, b"")
        for vocabulary, ids in zip((a, b), encodings):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(
                    ids.offsets, vocabulary.entries.take(ids.values)
                ),
                b"",
            )
            is_valid = pc.and_(is_valid, pc.equal(decoded, add_prefix_space(texts)))
        a_ids, b_ids = (
            pc.if_else(is_valid, aligner.pack(ids), b"") for ids in encodings
        )
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
        )


def _compute_alignment_groups(
    aligner: Aligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, aligned in itertools.chain.from_iterable(map(aligner.align, batches)):
        n_groups, groups = aligned.groups()
        sizes = {
            "n_a": np.diff(aligned.a_bounds),
            "n_b": np.diff(aligned.b_bounds),
            "n_groups": n_groups,
        }
        yield pa.record_batch(
            {"row": chunk["row"], "doc_id": chunk["doc_id"], **sizes, "groups": groups}
        )


def _extract_linked_pairs(
    aligner: Aligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.concatenate(
            [aligned.pair_counts()[0] for _, aligned in aligner.align(batch)]
        )
        yield pa.record_batch({"pair": pc.unique(pairs)})


def _count_pair_documents(
    aligner: Aligner,
    a_ids: range,
    table: PerfectHash,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each pair in ``table`` within one partition."""
    counts = np.zeros(len(table), np.int64)
    for _, aligned in itertools.chain.from_iterable(map(aligner.align, batches)):
        pairs, doc_counts = _filter_pairs_by_a_id(
            aligner, a_ids, *aligned.pair_counts()
        )
        counts[table.index(pairs)] += doc_counts
    for start in range(0, len(counts), _SEGMENT_COUNTS):
        yield pa.record_batch(
            {
                "segment": [start],
                "counts": [counts[start : start + _SEGMENT_COUNTS].tobytes()],
            }
        )


def _score_links(
    aligner: Aligner,
    a_ids: range,
    table: PerfectHash,
    counts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each row's scores over the links whose A id is in ``a_ids``."""
    max_counts = np.zeros(a_ids.stop, np.int64)
    np.maximum.at(max_counts, table.keys // aligner.n_b_ids, counts)
    for chunk, aligned in itertools.chain.from_iterable(map(aligner.align, batches)):
        pairs, link_rows = _filter_pairs_by_a_id(aligner, a_ids, *aligned.links())
        runs = pc.run_end_encode(pairs)
        unique_pairs = runs.values.to_numpy()
        run_lengths = np.diff(runs.run_ends.to_numpy(), prepend=0)
        doc_counts = counts[table.index(unique_pairs)]
        is_best = np.repeat(
            doc_counts == max_counts[unique_pairs // aligner.n_b_ids], run_lengths
        )
        count_sum = np.zeros(len(chunk), np.int64)
        np.add.at(count_sum, link_rows, np.repeat(doc_counts, run_lengths))
        n_links, n_best = (
            np.bincount(rows, minlength=len(chunk))
            for rows in (link_rows, link_rows[is_best])
        )
        yield pa.record_batch(
            [chunk["row"], n_links, n_best, count_sum], ["row", *_SCORE_COLUMNS]
        )


def _filter_pairs_by_a_id(
    aligner: Aligner, a_ids: range, pairs: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose A id is in ``a_ids``, with their values. ``pairs`` must be sorted."""
    start, stop = np.searchsorted(
        pairs, [a_ids.start * aligner.n_b_ids, a_ids.stop * aligner.n_b_ids]
    )
    return pairs[start:stop], values[start:stop]
