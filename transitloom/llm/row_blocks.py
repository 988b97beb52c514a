"""A tall matrix stored as indexed row blocks, with scatter matrix and projection via MLlib's ``BlockMatrix``.

``BlockMatrix.multiply`` assigns each task a square tile of the *result* grid and holds all blocks for that tile in
memory. With a naive single-column block layout, the scatter matrix would be computed by one task and a projection
by only a few. This module lays out the blocks so that both results are square grids with many tiles.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, StructType

from transitloom.llm.arrays import list_array
from transitloom.llm.numbering import number_rows
from transitloom.partitioning import never_broadcast

# Approximate number of values per block, and of blocks multiplied per task.
BLOCK_VALUES = 2**16
_BLOCKS_PER_TASK = 32

# MLlib plans a multiplication on the driver from all block coordinates, so larger matrices are split into slabs.
SLAB_BLOCKS = 2**17


class RowBlocks:
    """Distributed matrix with one row per row of ``df``, given by the ``vector`` expression of length ``width``.

    ``passthrough_cols`` are stored alongside the blocks. The last block of each partition is zero-padded.
    """

    def __init__(
        self,
        df: DataFrame,
        vector: Column,
        width: int,
        passthrough_cols: Sequence[str] = (),
        block_values: int = BLOCK_VALUES,
    ):
        self._spark = df.sparkSession
        self._carried = list(passthrough_cols)
        self._width = width
        self._height = max(1, block_values // width)
        label = F.struct(
            F.lit(True),
            *(
                F.col(f"`{name}`").alias(f"c{i}")
                for i, name in enumerate(passthrough_cols)
            ),
        )
        labelled = df.select(label.alias("label"), vector.alias("vector"))
        schema = (
            StructType()
            .add("labels", ArrayType(labelled.schema["label"].dataType))
            .add("content", BinaryType())
        )
        packed = labelled.mapInArrow(
            partial(_pack_blocks, self._height, width), schema.toNullable()
        )
        self._blocks = number_rows(packed, "block")
        self._n_blocks = self._blocks.count()

    def scatter(self) -> np.ndarray:
        """Compute the scatter (Gram) matrix ``X.T @ X``.

        Block ``i`` is placed in block row ``i`` of two wide matrices, in columns that vary by block. Each block
        of their product is then a partial sum over a subset of rows, and the sums are combined with ``treeReduce``.
        """
        total = np.zeros((self._width, self._width))
        for _, n_blocks, side, blocks in self._slabs():
            left = self._grid(blocks, f"(block, block % {side})", n_blocks, side)
            right = self._grid(
                blocks.repartition(side**2),
                f"(block, block DIV {side} % {side})",
                n_blocks,
                side,
            )
            total += (
                left.transpose()
                .multiply(right)
                .blocks.map(lambda block: block[1].toArray())
                .treeReduce(np.add, 3)
            )
        return total

    def times(self, matrix: np.ndarray, name: str) -> DataFrame:
        """Multiply each row by ``matrix``. Return the passthrough columns and the product as array column ``name``.

        ``matrix`` must have ``width`` rows. The blocks are reshaped into a square grid and multiplied by a
        block-diagonal matrix made of copies of ``matrix``.
        """
        sc = self._spark.sparkContext
        n_columns = matrix.shape[1]
        factor = DenseMatrix(*matrix.shape, matrix.flatten("F"))
        products = sc.emptyRDD()
        for first, n_blocks, side, blocks in self._slabs():
            fold = side * math.ceil(math.sqrt(n_blocks) / side)
            diagonal_blocks = sc.range(fold, numSlices=side).map(
                lambda place: ((place, place), factor)
            )
            diagonal = BlockMatrix(
                diagonal_blocks,
                self._width,
                n_columns,
                fold * self._width,
                fold * n_columns,
            )
            reshaped = self._grid(
                blocks.repartition(side**2),
                f"(block DIV {fold}, block % {fold})",
                fold,
                fold,
            )
            products += reshaped.multiply(diagonal).blocks.map(
                partial(_block_to_indexed_row, first, fold)
            )
        results = self._spark.createDataFrame(
            products, "block BIGINT, rows ARRAY<ARRAY<DOUBLE>>", verifySchema=False
        )
        return (
            never_broadcast(self._blocks.drop("content"))
            .join(results, "block")
            .select(
                F.inline(
                    F.arrays_zip(
                        "labels", F.slice("rows", 1, F.size("labels")).alias("product")
                    )
                )
            )
            .select(*(f"labels.c{i}" for i in range(len(self._carried))), "product")
            .toDF(*self._carried, name)
        )

    def _slabs(self) -> Iterator[tuple[int, int, int, DataFrame]]:
        """Yield each slab's first block index, block count, task grid side length, and blocks reindexed from 0.

        A multiplication runs as many tasks as the larger partition count of its two operands.
        """
        for first in range(0, self._n_blocks, SLAB_BLOCKS):
            n_blocks = min(SLAB_BLOCKS, self._n_blocks - first)
            n_tasks = max(
                n_blocks / _BLOCKS_PER_TASK,
                min(n_blocks, self._spark.sparkContext.defaultParallelism),
            )
            slab = self._blocks.select(
                (F.col("block") - first).alias("block"), "content"
            )
            yield first, n_blocks, math.ceil(math.sqrt(n_tasks)), slab.where(
                F.col("block").between(0, n_blocks - 1)
            )

    def _grid(
        self, blocks: DataFrame, place: str, n_rows: int, n_columns: int
    ) -> BlockMatrix:
        """Build a ``BlockMatrix`` of the given grid size, with (row, column) indices from the SQL expression ``place``.

        This bypasses the RDD constructor, which would build the same DataFrame by pickling every value.
        """
        indexed = blocks.select(
            F.expr(place).cast("STRUCT<row: BIGINT, column: BIGINT>").alias("place"),
            "content",
        )
        schema = StructType([indexed.schema["place"]]).add("matrix", MatrixUDT())
        matrix_df = indexed.mapInArrow(
            partial(_as_matrices, self._height, self._width), schema
        )
        dims = self._height, self._width, n_rows * self._height, n_columns * self._width
        return BlockMatrix(callMLlibFunc("createBlockMatrix", matrix_df, *dims), *dims)


def _pack_blocks(
    height: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack every ``height`` rows into one record holding their labels and their values in column-major order."""

    def build_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = np.zeros((height, width))
        values[: len(rows)] = rows["vector"].flatten().to_numpy().reshape(-1, width)
        return pa.record_batch(
            {
                "labels": list_array(rows["label"], [0, len(rows)]),
                "content": [values.tobytes("F")],
            }
        )

    buffer = []
    for batch in batches:
        rows = pa.concat_batches([*buffer, batch])
        aligned_len = len(rows) - len(rows) % height
        yield from (
            build_block(rows[start : start + height])
            for start in range(0, aligned_len, height)
        )
        buffer = [rows[aligned_len:]]
    yield from map(build_block, filter(len, buffer))


def _as_matrices(
    height: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each block to a dense MLlib matrix, one per batch, preserving the memory layout of its values."""
    matrix_type = to_arrow_type(MatrixUDT.sqlType())
    template = pa.array(
        [{"type": 1, "numRows": height, "numCols": width, "isTransposed": False}],
        matrix_type,
    )
    for batch in batches:
        for index, content in enumerate(batch["content"]):
            values = pa.array(
                [np.frombuffer(content.as_buffer())], matrix_type.field("values").type
            )
            field_arrays = [
                values if field.name == "values" else template.field(field.name)
                for field in matrix_type
            ]
            matrix = pa.StructArray.from_arrays(field_arrays, fields=list(matrix_type))
            yield pa.record_batch(
                {"place": batch["place"].slice(index, 1), "matrix": matrix}
            )


def _block_to_indexed_row(
    first: int, fold: int, placed: tuple[tuple[int, int], DenseMatrix]
) -> tuple[int, list]:
    (row, column), block = placed
    return first + row * fold + column, block.toArray().tolist()
