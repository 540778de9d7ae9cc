"""Connected components of graphs of any size and diameter.

A union-find pass first reduces each batch of edges to stars, which resolves nearly every small graph.
Components that span batches are merged by the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), salted so that no task holds a whole star.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.arrays import stack_rows
from fundlake.operators.groups import attach_by_salted_join
from fundlake.storage import Scratch


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch and emit an edge from every non-root node to its component's minimum node."""
    for batch in batches:
        parents: dict[tuple, tuple] = {}
        for *graph_id, node, root in zip(
            *[column.to_pylist() for column in batch.columns]
        ):
            min_root, max_root = sorted(
                _find_root(parents, (*graph_id, endpoint)) for endpoint in (node, root)
            )
            if min_root != max_root:
                parents[max_root] = min_root
        if parents:
            star_edges = [(*node, _find_root(parents, node)[-1]) for node in parents]
            yield pa.record_batch(
                [list(column) for column in zip(*star_edges)], schema=batch.schema
            )


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _symmetrise_edges(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    return edges.select(
        *graph_keys,
        stack_rows([("node", "root"), ("root", "node")]).alias("centre", "neighbour")
    )


def _large_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum node of its neighbourhood."""
    min_node = F.least(F.min("neighbour"), "centre")
    edges_with_min = attach_by_salted_join(
        _symmetrise_edges(edges, graph_keys), [*graph_keys, "centre"], root=min_node
    )
    larger_neighbours = edges_with_min.filter(F.col("neighbour") > F.col("centre"))
    return larger_neighbours.select(
        *graph_keys, F.col("neighbour").alias("node"), "root"
    ).distinct()


def _small_star(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = attach_by_salted_join(
        edges, [*graph_keys, "node"], least=F.min("root")
    )
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges_with_min.select(
        *graph_keys, relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame, graph_keys: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrise_edges(edges, graph_keys).groupBy(*graph_keys, "centre")
    is_unconverged = (F.min("neighbour") < F.col("centre")) & (F.count("*") > 1)
    return (
        edges_by_node.agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(
    edges: DataFrame, graph_keys: list[str], staging: Scratch
) -> DataFrame:
    """Map each non-root ``node`` to its component's minimum node (``root``) and stage the result in ``staging``.

    ``edges`` has the columns ``node`` and ``root``, plus the ``graph_keys`` columns that identify each graph.
    """

    def merge_local_components(df: DataFrame) -> DataFrame:
        # Rebalancing co-locates a graph's edges unless the graph is too large for one task.
        rebalanced = (
            df.select(*graph_keys, "node", "root")
            .hint("rebalance", *graph_keys)
            .sortWithinPartitions(*graph_keys, "root")
        )
        return staging.stage(
            rebalanced.mapInArrow(_compute_local_components, rebalanced.schema)
        )

    edges = merge_local_components(edges)
    while not _is_star_forest(edges, graph_keys):
        edges = merge_local_components(
            _small_star(_large_star(edges, graph_keys), graph_keys)
        )
    return edges
