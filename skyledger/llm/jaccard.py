"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical sets into equivalence classes, keeping one representative each.
2. Prune sets with too many unshared shingles to match any other set. This removes most of them.
3. Apply prefix filtering: sort each set's shingles by ascending frequency. Similar sets must share
   a prefix shingle, so these serve as blocking keys, and a common line produces no candidates.
4. Find matches within each task using a T-occurrence search with DivideSkip. Tasks return each
   set's match count and a spanning forest of the matches, never the full list of pairs.
5. Compute the connected components of the forests to get the groups.

Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from skyledger.llm import arrays, meetings
from skyledger.llm.divide_skip import InvertedIndex, excess_distance
from skyledger.llm.frames import (
    materialize_and_clean_up,
    join_skewed,
    materialize,
    utf8,
    pack_row,
    with_computed_columns,
)
from skyledger.llm.meetings import MEMBER_TYPE, BlockComparison
from skyledger.llm.shingles import private_counts, set_hashes, shingle_sets

_BLOCK_SHINGLES = 2**19
_MAX_SETS_PER_BLOCK = 1024


def jaccard_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Group similar `docs`, returning doc_id, n_shingles, component_id and n_links for each row.

    A document's set holds its distinct n-grams of `shingle_words` words, or a single shingle if it
    has fewer words. Text is split on ASCII whitespace, and only A to Z are lowercased. Two
    documents match if their Jaccard similarity is at least `percent`. `n_links` counts the other
    rows that a row matches, and `component_id` is the smallest id in its connected component.

    A null text, or one without words, has an empty set and matches nothing. Duplicate rows match
    each other. Rows with a null id are included, but `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input gives empty output. Each task
    searches two blocks of about `block_shingles` shingles at a time.
    """
    build = partial(
        _build_groups, docs, percent, shingle_words, doc_id, text, block_shingles
    )
    grouped = materialize_and_clean_up(docs.sparkSession, build, "groups")
    component_id = meetings.get_doc_id("component").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component_id, "n_links")


def remove_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate `docs` (doc_id, text, ...), keeping one unchanged row per `jaccard_groups` group.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    build = partial(
        _build_groups, docs, percent, shingle_words, "doc_id", "text", _BLOCK_SHINGLES
    )
    grouped = materialize_and_clean_up(docs.sparkSession, build, "groups")
    duplicates = grouped.filter("member != component").select("member").distinct()
    rows = docs.select(pack_row(), meetings.member("doc_id", "text")).dropDuplicates(
        ["member"]
    )
    return rows.join(duplicates, "member", "anti").select("row.*")


def _build_groups(
    docs: DataFrame,
    percent: int,
    size: int,
    doc_id: str,
    text: str,
    block_shingles: int,
) -> DataFrame:
    if not 0 < percent <= 100 or size < 1:
        raise ValueError(
            "percent must be 1 to 100, and a shingle needs at least one word"
        )
    texts = docs.select(
        col(doc_id).alias("doc_id"),
        meetings.member(doc_id, text),
        utf8(text).alias("text"),
    )
    profile_schema = "n_shingles bigint, set_hash bigint, second_hash bigint"
    members = with_computed_columns(
        texts, [col("text")], partial(_profile_shingle_sets, size), profile_schema
    ).select(
        "doc_id",
        "member",
        "n_shingles",
        struct("set_hash", "second_hash").alias("class"),
    )
    members = materialize(members, "members")
    classes = members.groupBy("class", "n_shingles").agg(
        F.min("member").alias("member"), count("*").alias("count")
    )
    classes = materialize(classes, "classes")

    load = greatest(F.size("shingles") / block_shingles, lit(1 / _MAX_SETS_PER_BLOCK))
    sets = _find_candidate_sets(texts, classes, percent, size).withColumn("load", load)
    forest = _find_edges(sets, percent)
    match_counts = forest.groupBy("member").agg(F.sum("links").alias("links"))
    classes = classes.drop("n_shingles").join(match_counts, "member", "left")

    has_words = col("n_shingles") > 0
    n_links = zeroifnull("links") + coalesce(col("count") - 1, lit(0))
    return meetings.with_components(members, classes, forest).withColumns(
        {
            "component": when(has_words, col("component")).otherwise(col("member")),
            "n_links": when(has_words, n_links).otherwise(0),
        }
    )


def _profile_shingle_sets(size: int, texts: pa.Array) -> list[np.ndarray]:
    hashes, offsets = shingle_sets(texts, size)
    keys = (
        set_hashes(values, offsets).view(np.int64)
        for values in (hashes, arrays.mix(hashes))
    )
    return [np.diff(offsets), *keys]


def _find_candidate_sets(
    texts: DataFrame, classes: DataFrame, percent: int, size: int
) -> DataFrame:
    """Return (node, member, copies, shingles) for classes with enough shared shingles to match."""

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_sets(chunk, size)
        return [arrays.to_list_array(offsets, hashes.view(np.int64))]

    total_shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    unshared_counts = private_counts(texts, size, percent, total_shingles)
    n_shared = col("n_shingles") - zeroifnull("n_private")
    candidates = (
        classes.select(
            "member", "n_shingles", "class.set_hash", col("count").alias("copies")
        )
        .join(unshared_counts, "set_hash", "left")
        .filter((n_shared > 0) & (100 * n_shared >= percent * col("n_shingles")))
        .select("member", "copies")
    )
    candidate_texts = texts.dropDuplicates(["member"]).join(
        materialize(candidates, "hopeful"), "member"
    )
    sets = with_computed_columns(
        candidate_texts, [col("text")], compute_shingles, "shingles array<bigint>"
    )
    node = monotonically_increasing_id().alias("node")
    return materialize(sets.select(node, "member", "copies", "shingles"), "sets")


def _prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return (node, token) for each set's rarest shared shingles; any match must contain one."""
    min_overlap = expr(f"(size(shingles) * {percent}L + 99) div 100").alias(
        "least_overlap"
    )
    postings = sets.select("node", min_overlap, explode("shingles").alias("token"))
    frequencies = materialize(
        postings.groupBy("token").count().filter("count > 1"), "frequencies"
    )
    prefix_len = F.size("ranked") - col("least_overlap").cast("int") + 1
    prefixes = (
        join_skewed(postings, frequencies, "token")
        .groupBy("node", "least_overlap")
        .agg(sort_array(collect_list(struct("count", "token"))).alias("ranked"))
        .select(
            "node",
            F.slice("ranked.token", 1, greatest(prefix_len, lit(0))).alias("tokens"),
        )
    )
    return materialize(prefixes, "prefixes").select(
        "node", explode("tokens").alias("token")
    )


def _find_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges (member, root) spanning all matches, with partial match counts in `links`."""
    sets = meetings.with_leaders(sets, _prefix_tokens(sets, percent))
    sets = meetings.with_clusters(sets, partial(_find_cluster, percent))
    schema = f"member {MEMBER_TYPE}, root {MEMBER_TYPE}, links bigint"
    block_edges = meetings.compare_blocks(sets, partial(_search_block, percent), schema)
    clusters = meetings.cluster_forest(sets, F.sum("copies").alias("all_copies"))
    cluster_edges = clusters.selectExpr(
        "member", "root", "all_copies - copies as links"
    )
    return materialize(block_edges.unionByName(cluster_edges), "links")


def _find_cluster(percent: int, block: pa.Table) -> tuple[int, np.ndarray]:
    """Find the sets close enough to the centroid (the majority shingles) that all pairs match."""
    shingles, offsets = arrays.flatten_list_array(block["shingles"])
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_centroid = 2 * counts > len(block)
    sizes = np.diff(offsets)
    overlaps = np.diff(arrays.sizes_to_offsets(in_centroid[inverse])[offsets])
    distances = sizes + in_centroid.sum() - 2 * overlaps
    return (
        int(distinct[in_centroid].sum()),
        excess_distance(sizes, distances, percent) <= 0,
    )


def _search_block(percent: int, table: pa.Table) -> pa.Table:
    comparison = BlockComparison(table)
    index = InvertedIndex(*arrays.flatten_list_array(table["shingles"]), percent)
    copies = table["copies"].to_numpy()
    match_counts = np.zeros(len(table), np.int64)
    for probe in comparison.seekers:
        is_eligible = comparison.partners(probe)
        if is_eligible.any():
            matches = index.similar(probe, is_eligible)
            match_counts[probe] += copies[matches].sum()
            match_counts[matches] += copies[probe]
            comparison.link(probe, matches)
    return comparison.forest(links=match_counts)
