"""Blocking for similarity joins: group rows that share a token without materialising pairs.

A token's *leader* is the smallest node that contains it, which is then replaced by the smallest
leader among that node's own tokens. Each row is shuffled to the leaders of its tokens. Similar rows
share most tokens, so a row usually lands in a single *candidate group*, and any two rows with a
common token share a group. A group too large for one task is split into blocks, and each pair of
blocks is a separate task.

This would be quadratic for a large *cluster* of near-duplicates (the `crowd` column). Clusters are
therefore detected first, in linear time, and blocks of the same cluster are not compared with each
other, since their rows are already known to be connected.

Each row has a `member` key, a unique `node` id and a `load`, the fraction of a block it occupies.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm import arrays
from skyledger.llm.frames import join_skewed, materialize, text_key
from skyledger.operators.components import connected_components
from skyledger.operators.parallelism import repartition_to_task_count

MEMBER_TYPE = "struct<id: bigint, text_key: binary>"

_NULL_ID_SENTINEL = 2**63 - 1
_MIN_CLUSTER_SIZE = 64


def member(doc_id: str, text: str) -> Column:
    """Build a key that distinguishes documents even if ids repeat. It sorts by id, nulls last."""
    sort_id = coalesce(col(doc_id).cast("long"), lit(_NULL_ID_SENTINEL))
    # Cast to the exact type read back from Parquet so joins on this key can reuse the partitioning.
    return struct(sort_id, text_key(text)).cast(MEMBER_TYPE).alias("member")


def get_doc_id(member: str) -> Column:
    """Extract the document id from a member key column."""
    return nullif(col(member)["id"], lit(_NULL_ID_SENTINEL))


def with_leaders(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Keep rows that share one of their `tokens` (node, token) and add their sorted `leaders`."""
    leaders = tokens.groupBy("token").agg(F.min("node").alias("leader"), _count())
    edges = join_skewed(
        tokens, materialize(leaders.filter("count > 1"), "leaders"), "token"
    )
    edges = materialize(edges.select("node", "leader").distinct(), "followers")

    incoming = edges.selectExpr("leader", "leader as least", "1 as followers")
    outgoing = edges.selectExpr("node", "leader", "0")
    leader_map = incoming.union(outgoing).groupBy("leader")
    leader_map = leader_map.agg(
        F.min("least").alias("least"), F.sum("followers").alias("count")
    )
    edges = join_skewed(
        edges, materialize(leader_map.filter("count > 0"), "leaders"), "leader"
    )
    node_leaders = edges.groupBy("node").agg(
        sort_array(collect_set("least")).alias("leaders")
    )
    return materialize(df.join(node_leaders, "node"), "led")


def with_clusters(
    df: DataFrame, cluster_fn: Callable[[pa.Table], tuple[int, np.ndarray]]
) -> DataFrame:
    """Add a `crowd` column with each row's cluster id, or null if it is not in a cluster.

    `cluster_fn` receives a block of rows with the same first leader, including the leader's own
    row if it is in that group. It returns a cluster id and a boolean membership mask for the rows.
    """
    keyed = df.withColumn("leader", col("leaders")[0])
    groups = keyed.groupBy("leader").agg(
        _count(), _block_count(F.sum("load"), F.count("*"))
    )
    groups = materialize(groups.filter(col("count") >= _MIN_CLUSTER_SIZE), "homes")
    if groups.isEmpty():
        return df.withColumn("crowd", lit(None).cast("long"))

    def assign_cluster(block: pa.Table) -> pa.Table:
        cluster_id, in_cluster = cluster_fn(block)
        nodes = block["node"].filter(in_cluster)
        return pa.table(
            {"node": nodes, "crowd": np.full(len(nodes), cluster_id, np.int64)}
        )

    leader_blocks = when(col("node") == col("leader"), _block_indices("blocks"))
    block_id = explode(leader_blocks.otherwise(array(_assign_block("blocks"))))
    blocked = join_skewed(keyed, groups, "leader").withColumn("block", block_id)
    clusters = _apply_per_group(
        blocked, ["leader", "block"], assign_cluster, "node bigint, crowd bigint"
    )
    clusters = clusters.groupBy("node").agg(F.min("crowd").alias("crowd"))
    return materialize(df.join(clusters, "node", "left"), "crowds")


def cluster_forest(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the clustered rows, each with its cluster's `root` member and any `aggregates`."""
    clustered = df.filter("crowd is not null")
    clusters = clustered.groupBy("crowd").agg(
        _count(), F.min("member").alias("root"), *aggregates
    )
    return join_skewed(clustered, clusters, "crowd")


def compare_blocks(
    df: DataFrame, compare_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `compare_fn` to each block or pair of blocks; see `BlockComparison`."""
    candidates = df.withColumn("leader", explode("leaders"))
    cluster_stats = candidates.groupBy("leader", "crowd").agg(
        _count(), F.sum("load").alias("load")
    )
    largest_cluster = F.max(
        when(col("crowd").isNotNull(), struct("load", "count", "crowd"))
    )
    remaining_totals = (
        F.sum(name) - coalesce(largest_cluster[name], lit(0))
        for name in ("load", "count")
    )
    groups = cluster_stats.groupBy("leader").agg(
        F.sum("count").alias("count"),
        largest_cluster["crowd"].alias("core"),
        coalesce(
            _block_count(largest_cluster["load"], largest_cluster["count"]), lit(0)
        ).alias("core_blocks"),
        _block_count(*remaining_totals).alias("rim_blocks"),
    )
    candidates = join_skewed(
        candidates, materialize(groups, "meetings"), "leader"
    ).filter("rim_blocks > 0")

    # Blocks of the group's largest cluster (`core`) are numbered after the rest (`rim_blocks`).
    in_core = col("crowd") == col("core")
    non_core_blocks = col("rim_blocks")
    block_id = when(in_core, non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("rim_blocks")
    )
    num_pairs = when(in_core, non_core_blocks).otherwise(
        non_core_blocks + col("core_blocks")
    )
    replicated = candidates.withColumns({"block": block_id, "met": num_pairs}).select(
        *df.columns, "leader", "block", explode(_block_indices("met")).alias("other")
    )
    pair_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    return _apply_per_group(
        replicated.withColumns(pair_keys), ["leader", *pair_keys], compare_fn, schema
    )


class BlockComparison:
    """Candidate pairs and union-find state for the rows in one `compare_blocks` task."""

    def __init__(self, table: pa.Table):
        self._members = table["member"]
        self._crowds = table["crowd"].fill_null(0).to_numpy()
        self._in_crowd = table["crowd"].is_valid().to_numpy()
        block_ids = table["block"].to_numpy()
        self._is_waiting = block_ids == table["high"][0].as_py()
        self.seekers = np.flatnonzero(block_ids == table["low"][0].as_py())
        self.roots = np.arange(len(table))
        leaders, offsets = arrays.flatten_list_array(table["leaders"])
        is_earlier = leaders < table["leader"][0].as_py()
        self._earlier = leaders[is_earlier]
        self._guests = arrays.offsets_to_segment_ids(offsets)[is_earlier]

    def partners(self, probe_idx: int) -> np.ndarray:
        """Return a mask of the rows to compare with `probe_idx`, the next index in `seekers`.

        Each pair is generated once, in the group of its smallest common leader. Pairs within the
        same cluster are skipped.
        """
        self._is_waiting[probe_idx] = False
        is_excluded = (
            self._in_crowd[probe_idx]
            & self._in_crowd
            & (self._crowds == self._crowds[probe_idx])
        )
        earlier_leaders = self._earlier[self._guests == probe_idx]
        is_excluded[self._guests[arrays.find(earlier_leaders, self._earlier) >= 0]] = (
            True
        )
        return self._is_waiting & ~is_excluded

    def link(self, probe_idx: int, match_indices: np.ndarray) -> None:
        """Merge the components of the rows at `match_indices` into that of `probe_idx`."""
        should_merge = np.zeros(len(self.roots), bool)
        should_merge[self.roots[match_indices]] = True
        self.roots[should_merge[self.roots]] = self.roots[probe_idx]

    def forest(self, **columns: np.ndarray) -> pa.Table:
        """Return each linked `member` with its component's `root` and any extra `columns`."""
        is_linked = np.bincount(self.roots)[self.roots] > 1
        edges = {"member": self._members, "root": self._members.take(self.roots)}
        return pa.table(edges | columns).filter(is_linked)


def with_components(
    members: DataFrame, classes: DataFrame, forest: DataFrame
) -> DataFrame:
    """Add `component` to `members`: the smallest member that each is equal or connected to.

    `classes` has one row per equivalence `class`, with its `count` and its smallest `member`,
    which represents the class in the (member, root) edges of `forest`. Any other columns of
    `classes` are passed through, but are null for singleton components.
    """
    components = connected_components(forest.select("member", "root")).toDF(
        "member", "component"
    )
    class_components = (
        classes.join(components, "member", "left")
        .filter("count > 1 or component is not null")
        .withColumn("component", coalesce("component", "member"))
        .drop("member")
    )
    joined = join_skewed(
        members, materialize(class_components, "classes"), "class", "left"
    )
    return joined.withColumn("component", coalesce("component", "member"))


def _count() -> Column:
    return F.count("*").alias("count")


def _block_count(load: Column, count: Column) -> Column:
    return least(ceil(load), count).alias("blocks")


def _block_indices(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64("member"), count_col)


def _apply_per_group(
    df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    def process_group(group: pa.Table) -> pa.Table:
        return func(group)

    return (
        repartition_to_task_count(df, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )
