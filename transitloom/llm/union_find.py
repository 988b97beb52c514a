"""Connected components by distributed union-find, for graphs too large for a single machine."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitloom.workspace import stage_with_metric

# A task flushes its forest and starts a new one at this many nodes. The next iteration merges the forests.
_MAX_FOREST_NODES = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = _MAX_FOREST_NODES // 2
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two BIGINT columns.

    Root nodes get no row of their own. In each iteration, every task reduces about ``edges_per_task`` edges to a
    union-find forest. If tasks assign a node different roots, those roots are connected, and pointer jumping halves
    the path lengths. Rows are never grouped by root, so a component can be arbitrarily large.
    """
    edges, n_edges = stage_with_metric(edges.toDF("node", "root"), F.count("*"))
    while True:
        forests = edges.coalesce(1 + n_edges // edges_per_task).mapInArrow(
            _build_local_forests, "node BIGINT, root BIGINT"
        )
        roots_by_node = forests.groupBy("node").agg(
            F.array_sort(F.collect_set("root")).alias("roots")
        )
        roots, n_conflicts = stage_with_metric(
            roots_by_node, F.count_if(F.size("roots") > 1)
        )
        min_root = F.col("roots")[0].alias("root")
        is_child = F.col("node") != F.col("root")
        parents = roots.select("node", min_root).filter(is_child)
        if not n_conflicts:
            return parents
        edges = (
            roots.select(
                F.explode(F.array_append("roots", F.col("node"))).alias("node"),
                min_root,
            )
            .filter(is_child)
            .join(parents.toDF("root", "next_root"), "root", "left")
            .select("node", F.coalesce("next_root", "root").alias("root"))
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col``, looked up in the output of `connected_components`."""
    joined = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("root", node_col)).drop("root")


def _build_local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    def flush_forest() -> pa.RecordBatch:
        nodes = list({*parents, *parents.values()})
        roots = [find(node) for node in nodes]
        parents.clear()
        return pa.record_batch(
            {"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())}
        )

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _MAX_FOREST_NODES:
            yield flush_forest()
    yield flush_forest()
