"""City name reports: spelling variants, aliases and names missing from the coordinate lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from skyledger.functions.payload import with_document, with_whole_number
from skyledger.functions.text import normalize_name
from skyledger.operators.components import connected_components
from skyledger.operators.lookups import join_lookup
from skyledger.operators.parallelism import ensure_parallelism
from skyledger.sources.scratch import checkpoint


def _rows_per_name(raw: DataFrame) -> DataFrame:
    return raw.groupBy("city_name").agg(count("*").alias("row_count"))


def geo_coverage(raw: DataFrame, city_geo: DataFrame) -> DataFrame:
    """Join observed city names to the coordinate lookup and flag unmatched rows on either side."""
    match_state = (
        when(isnull("row_count"), "never_observed")
        .when(isnull("lat"), "no_coordinates")
        .otherwise("matched")
    )
    return (
        _rows_per_name(raw)
        .withColumn("city_key", lower("city_name"))
        .join(city_geo, "city_key", "full")
        .select(
            "city_key",
            "city_name",
            "lat",
            "lon",
            "row_count",
            match_state.alias("match_state"),
        )
        .fillna({"row_count": 0})
    )


def name_variants(raw: DataFrame) -> DataFrame:
    """Map each name to its most frequent variant, ignoring case, accents and surrounding spaces."""
    names_df = checkpoint(
        _rows_per_name(raw).withColumn("folded_name", normalize_name("city_name"))
    )
    canonical_df = names_df.groupBy("folded_name").agg(
        min_by("city_name", struct(-col("row_count"), "city_name")).alias(
            "standard_name"
        ),
        count("*").alias("variant_count"),
    )
    matched_df = join_lookup(
        names_df, canonical_df, ["folded_name"], split_by=["city_name"]
    )
    return matched_df.select(*names_df.columns, "standard_name", "variant_count")


def group_city_aliases(raw: DataFrame) -> DataFrame:
    """Assign each city name to a group of names transitively linked by shared place ids.

    Names and place ids form a bipartite graph, so an id shared by many names needs one edge per
    name rather than one per pair of names.
    """
    payloads_df = ensure_parallelism(raw.select("id", "city_name", "raw_payload"), "id")
    pair_counts_df = checkpoint(
        with_document(payloads_df, "raw_payload")
        .transform(with_whole_number, "raw_payload", "id", "place")
        .groupBy("city_name", "place")
        .count()
    )
    name_node = struct("city_name", lit(None).cast("string").alias("place"))
    place_node = struct(lit(None).cast("string").alias("city_name"), "place")
    components_df = connected_components(
        pair_counts_df.dropna().select(name_node, place_node)
    )

    pair_counts_df = checkpoint(
        pair_counts_df.withColumn("node", name_node)
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups_df = pair_counts_df.groupBy("component").agg(
        F.min("city_name").alias("group_name"),
        countDistinct("city_name").alias("name_count"),
        countDistinct("place").alias("place_count"),
        F.sum("count").alias("row_count"),
    )
    names_df = pair_counts_df.select("city_name", "component").distinct()
    return join_lookup(names_df, groups_df, ["component"], split_by=["city_name"]).drop(
        "component"
    )
