"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration groups every node under the lowest-hash node it is known to be connected to, then
contracts each group into a single node. The graph shrinks by at least a constant fraction in
expectation, so even long chains converge in few iterations. Each task processes a bounded number
of edges, integer-encoded in NumPy, so a large component is never collected in one place.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from skyledger.sources.scratch import stored

_EDGE_COLUMNS = ("a", "b")
_MOST_BROADCAST_ROWS = 100_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each `node` and its `component`, given a two-column DataFrame of undirected edges.

    A component is identified by its minimum node. Nodes with no edge to another node are omitted.
    """
    edges_df = _simplify_edges(edges_df.toDF(*_EDGE_COLUMNS))
    mappings = []
    while (num_tasks := ceil(edges_df.count() / edges_per_task)) > 1:
        mapping_df = _group_nodes(
            edges_df.repartitionByRange(num_tasks, *_EDGE_COLUMNS), salt=len(mappings)
        )
        mappings.append(mapping_df)
        for endpoint in _EDGE_COLUMNS:
            mapped_df = _join_by_size(
                edges_df, mapping_df.withColumnRenamed("node", endpoint), endpoint
            ).drop(endpoint)
            edges_df = mapped_df.withColumnRenamed("component", endpoint)
        edges_df = _simplify_edges(edges_df)

    components_df = _link_to_min_node(edges_df.coalesce(1)).toDF("node", "component")
    for mapping_df in reversed(mappings):
        final_labels_df = stored(components_df, "components").toDF("component", "final")
        components_df = _join_by_size(
            mapping_df, final_labels_df, "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return stored(components_df, "components")


def _join_by_size(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join the materialised `right_df` if it has few rows; otherwise sort-merge join.

    Spark estimates from file size, so it would broadcast millions of well-compressed nodes.
    """
    should_broadcast = right_df.count() <= _MOST_BROADCAST_ROWS
    return left_df.join(
        right_df.hint("broadcast" if should_broadcast else "merge"), key, how
    )


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    canonical_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    return stored(canonical_df.distinct(), "edges")


def _group_nodes(edges_df: DataFrame, salt: int) -> DataFrame:
    """Map each `node` to a `component`: the minimum node that shares its representative."""
    ranked_df = edges_df.selectExpr(
        *(
            f"named_struct('rank', xxhash64({salt}, {endpoint}), 'node', {endpoint}) as {endpoint}"
            for endpoint in _EDGE_COLUMNS
        )
    )
    representatives_df = (
        _link_to_min_node(ranked_df)
        .groupBy(col("a.node").alias("node"))
        .agg(F.min("b").alias("b"))
    )
    representatives_df = stored(representatives_df, "choices")
    labels_df = stored(
        representatives_df.groupBy("b").agg(F.min("node").alias("component")), "names"
    )
    return stored(_join_by_size(representatives_df, labels_df, "b").drop("b"), "groups")


def _link_to_min_node(edges_df: DataFrame) -> DataFrame:
    """Emit an edge from each node to the minimum node reachable within the same partition."""

    # Nested so that they are serialised with the task and executors need not import this package.
    def dense_rank(values: pa.Array) -> np.ndarray:
        if not pa.types.is_struct(values.type):
            return pc.rank(
                values, null_placement="at_start", tiebreaker="dense"
            ).to_numpy()
        ranks = np.zeros(len(values), np.uint64)
        for field in values.flatten():
            ranks = dense_rank(
                pa.array(ranks * np.uint64(len(values) + 1) + dense_rank(field))
            )
        return ranks

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        endpoints = pa.concat_arrays(
            [batch[col_index] for col_index in range(2) for batch in batches]
        )
        _, first_indices, codes = np.unique(
            dense_rank(endpoints), return_index=True, return_inverse=True
        )
        pairs = codes.reshape(2, -1)
        parents = np.arange(len(first_indices))
        while pairs.size:
            np.minimum.at(parents, pairs.max(0), pairs.min(0))
            while (parents != (grandparents := parents[parents])).any():
                parents = grandparents
            pairs = parents[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch(
            [endpoints.take(first_indices), endpoints.take(first_indices[parents])],
            batches[0].schema,
        )

    return edges_df.mapInArrow(contract_partition, edges_df.schema)
