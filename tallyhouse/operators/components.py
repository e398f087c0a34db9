"""Connected components of a graph represented as a DataFrame of edges.

Every edge points from a ``node`` to a smaller ``parent``. Each iteration repoints edges to their
parent's smallest parent (the "large star" step of Kiveris et al., Connected Components in
MapReduce and Beyond, 2014), repartitions them by node, and contracts them within each partition,
which subsumes the paper's "small star" step. The number of iterations is logarithmic in the length
of the longest chain, and the number of edges never grows.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.materialize import materialize
from tallyhouse.operators.skew import salted_join


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Return ``(node, component)`` for every node that is connected to a smaller node.

    ``edges`` must have two non-null columns of the same type. Each component is identified by its
    smallest node, which gets no output row of its own.
    """
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    forest = materialize(
        directed_edges.filter(F.col("node") != F.col("parent")).distinct()
    )
    while not _is_star_forest(forest.rows):
        num_partitions = ceil(forest.row_count / edges_per_task)
        # Also contract before the shuffle, so a high-degree node emits only one edge per task.
        contracted = _contract_edges(_compress_paths(forest.rows), 4 * edges_per_task)
        forest = materialize(
            _contract_edges(
                contracted.repartition(num_partitions, "node"), 4 * edges_per_task
            )
        )
    return forest.rows.withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    children = edges.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("is_parent")
    )
    parents = edges.select("parent", F.lit(0), F.lit(1))
    roles = children.union(parents).groupBy("node")
    roles = roles.agg((F.sum("parents") + F.max("is_parent")).alias("roles"))
    return roles.filter(F.col("roles") > 1).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, grandparents, "parent", "left", spread_by=["node"])
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _contract_edges(edges: DataFrame, block_size: int) -> DataFrame:
    """Point each node at the smallest node it can reach within a block of a partition's edges."""

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def contract_block(block: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(block["node"].chunks + block["parent"].chunks)
        nodes = endpoints.unique().sort()
        src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = np.arange(len(nodes))
        while not np.array_equal(root[src], root[dst]):
            low, high = np.sort([root[src], root[dst]], axis=0)
            np.minimum.at(root, high, low)
            while not np.array_equal(root, root[root]):
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], schema=block.schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += len(batch)
            if num_rows >= block_size:
                yield contract_block(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield contract_block(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, edges.schema)
