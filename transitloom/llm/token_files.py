"""Write flat token files for training, and scan them for per-document token counts.

A flat file contains only fixed-width token ids, with a separator id after each document. It has no index, so
documents are found by scanning for separators. Blocks of a file are scanned independently. A prefix scan over
one summary row per block then gives each block the number of preceding documents and the end offset of the last one.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitloom.llm.arrays import list_array
from transitloom.llm.task_files import (
    new_file,
    open_file,
    publish_files,
    validate_output_folder,
)
from transitloom.llm.tokenizer import Tokenizer
from transitloom.partitioning import repartition_for_explode, never_broadcast
from transitloom.workspace import stage


def write_token_files(docs: DataFrame, folder: str, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row's ``text`` and write one flat file per task. Return ``doc_id``, ``file`` and ``ordinal``.

    ``ordinal`` is the document's zero-based index in its file. A null or empty text writes only a separator.
    Duplicate rows and rows with a null id are all written, and texts are never truncated. Other columns are ignored,
    and empty input produces no files. The folder must not already contain files.
    """
    folder_uri = validate_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encode, n_written = tokenizer.encoder(), 0
        with new_file(folder_uri, ".bin") as (uri, stream):
            for batch in itertools.chain([first_batch], batches):
                for text in batch["text"]:
                    stream.write(
                        np.append(encode(text.as_py()), tokenizer.separator).astype(
                            tokenizer.id_type
                        )
                    )
                ordinals = n_written + np.arange(len(batch))
                n_written += len(batch)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": [uri] * len(batch),
                        "ordinal": ordinals,
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    manifest = texts.mapInArrow(
        write_partition, "doc_id BIGINT, file STRING, ordinal BIGINT"
    )
    return never_broadcast(publish_files(manifest, "file"))


def scan_token_files(
    files: DataFrame, separator: int, id_type: str, block_tokens: int = 2**22
) -> DataFrame:
    """Scan the URIs in ``file`` and return ``file``, ``ordinal``, ``start`` and ``n_tokens`` for each document.

    ``id_type`` is a NumPy dtype such as ``<u2``. ``start`` is the token offset within the file, and ``n_tokens``
    excludes the separator. Tokens after a file's last separator form a final document. An empty file has no
    documents, duplicate URIs are read once, and a file that ends partway through an id raises an error.
    """
    bytes_per_token = np.dtype(id_type).itemsize

    @F.arrow_udf("BIGINT")
    def count_file_tokens(uris: pa.Array) -> pa.Array:
        return pa.array(
            [_count_token_ids(uri, bytes_per_token) for uri in uris.to_pylist()],
            pa.int64(),
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["first"]
            stop = min(block["first"] + block_tokens, block["tokens"])
            with open_file(block["file"]) as stream:
                ids = np.frombuffer(
                    stream.read_at(
                        (stop - start) * bytes_per_token, start * bytes_per_token
                    ),
                    id_type,
                )
            ends = start + np.flatnonzero(ids == separator)
            if stop == block["tokens"] and ids[-1] != separator:
                ends = np.append(ends, stop)
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "first": [start],
                    "ends": list_array(ends, [0, len(ends)]),
                }
            )

    file_sizes = stage(
        files.select("file")
        .dropna()
        .distinct()
        .withColumn("tokens", count_file_tokens("file"))
    )
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    blocks = file_sizes.filter(F.col("tokens") > 0).withColumn(
        "first", F.explode(block_starts)
    )
    scanned = stage(
        repartition_for_explode(blocks).mapInArrow(
            scan_blocks, "file STRING, first BIGINT, ends ARRAY<BIGINT>"
        )
    )

    preceding_blocks = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = scanned.select(
        "file",
        "first",
        F.size("ends").alias("count"),
        F.array_max("ends").alias("last_end"),
    )
    block_offsets = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("count").over(preceding_blocks), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_blocks), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    ).alias("previous_end")
    return (
        never_broadcast(scanned)
        .join(block_offsets, ["file", "first"])
        .select(
            "file",
            "documents_before",
            F.posexplode(F.arrays_zip(previous_ends, F.col("ends").alias("end"))),
        )
        .select(
            "file",
            (F.col("documents_before") + F.col("pos")).alias("ordinal"),
            (F.col("col.previous_end") + 1).alias("start"),
            (F.col("col.end") - F.col("col.previous_end") - 1).alias("n_tokens"),
        )
    )


def _count_token_ids(uri: str, bytes_per_token: int) -> int:
    with open_file(uri) as stream:
        count, remainder = divmod(stream.size(), bytes_per_token)
    if remainder:
        raise ValueError(
            f"{uri} does not hold a whole number of {bytes_per_token}-byte ids"
        )
    return count
