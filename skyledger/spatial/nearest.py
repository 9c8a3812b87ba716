"""Exact k-nearest-neighbour search with a radius that adapts to local density."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from skyledger.functions import sphere
from skyledger.operators.lookups import join_lookup
from skyledger.operators.parallelism import repartition_to_task_count
from skyledger.operators.slices import Slices
from skyledger.sources.scratch import checkpoint

_SITE_COLUMNS = ["lat", "lon"]


def _collect_top_n_per_site(
    df: DataFrame, order_by: list[str], n: int, output_column: str
) -> DataFrame:
    """Collect each site's top `n` rows into an array. Tasks apply the limit before any shuffle."""
    return (
        df.withColumn(
            "nth",
            row_number().over(Window.partitionBy(*_SITE_COLUMNS).orderBy(*order_by)),
        )
        .filter(col("nth") <= n)
        .groupBy(*_SITE_COLUMNS)
        .agg(sort_array(collect_list(struct(*order_by))).alias(output_column))
    )


def _compute_search_ranges(
    sites: DataFrame, required_places: int, radius_km: float
) -> DataFrame:
    """Compute each site's `reach`: a chord distance covering `required_places`, up to the radius.

    If one of the site's nested cubes contains enough places, their bounding box limits the search.
    """
    root_side_km = sphere.tight_side_km(radius_km)
    depths = expr(f"sequence(0, {sphere.divisions(root_side_km, 2)})")
    cube = sphere.cube("point", f"{root_side_km}D / pow(2, depth)")
    site_cubes = sites.withColumn("depth", explode(depths)).select(
        *_SITE_COLUMNS,
        "point",
        "depth",
        cube.alias("cube"),
        size("keys").alias("places"),
    )
    bounding_boxes = (
        site_cubes.groupBy("cube", "depth")
        .agg(
            (F.sum("places") >= required_places).alias("is_full"),
            *sphere.bounding_box("point"),
        )
        .filter("is_full or depth = 0")
    )
    farthest_corner = sphere.per_axis(
        "if(2 * point.{axis} < low.{axis} + high.{axis}, high.{axis}, low.{axis})"
    )
    distance_bound = F.min(when(col("is_full"), sphere.straight_km("point", "corner")))
    search_radius = (
        least(distance_bound, lit(sphere.chord_km(radius_km))) + sphere.ROUNDING_KM
    )
    return (
        join_lookup(
            site_cubes, bounding_boxes, ["cube", "depth"], split_by=_SITE_COLUMNS
        )
        .withColumn("corner", farthest_corner)
        .groupBy(*_SITE_COLUMNS)
        .agg(search_radius.alias("reach"))
    )


def _find_candidates(sites: DataFrame, search_ranges: DataFrame) -> DataFrame:
    """Find the places within each site's search radius, using a grid sized to that radius."""
    min_side_km = greatest(2 * col("reach"), lit(sphere.SMALLEST_SIDE_KM))
    side_km = F.pow(2, ceil(log2(min_side_km)))
    query_sites = checkpoint(
        repartition_to_task_count(search_ranges, *_SITE_COLUMNS).withColumn(
            "side", side_km
        )
    )
    side_lengths = [row.side for row in query_sites.select("side").distinct().collect()]
    probes = query_sites.withColumn("point", sphere.point()).withColumn(
        "cube", explode(sphere.cubes_around("point", "side"))
    )
    targets = (
        sites.selectExpr(
            "lat as other_lat", "lon as other_lon", "point as target", "keys"
        )
        .withColumn("side", explode(lit(side_lengths).cast("array<double>")))
        .withColumn("cube", sphere.cube("target", "side"))
    )
    # An isolated site near a dense cluster must scan all of it, so split skewed cubes across tasks.
    return (
        Slices(targets, ["cube", "side"], ["other_lat", "other_lon"])
        .join(targets, probes)
        .filter(sphere.straight_km("point", "target") <= col("reach"))
        .withColumn(
            "distance_km", sphere.distance_km("lat", "lon", "other_lat", "other_lon")
        )
        .select(
            *_SITE_COLUMNS,
            "distance_km",
            explode("keys.city_key").alias("neighbour_key"),
        )
    )


def find_nearest_neighbours(
    city_geo: DataFrame, k: int = 5, radius_km: float = 100
) -> DataFrame:
    """Find each place's `k` nearest neighbours within the radius, breaking ties by key.

    Each site searches only as far as needed to guarantee enough places. The cost therefore scales
    linearly with the number of sites even in dense areas, and no neighbour is missed.
    """
    required_places = k + 1
    # Places at one site tie on distance, so only the first k + 1 by key can be nearest neighbours.
    sites = repartition_to_task_count(
        _collect_top_n_per_site(city_geo, ["city_key"], required_places, "keys"),
        *_SITE_COLUMNS,
    )
    sites = checkpoint(sites.withColumn("point", sphere.point()))
    candidates = _find_candidates(
        sites, _compute_search_ranges(sites, required_places, radius_km)
    )
    nearest_per_site = _collect_top_n_per_site(
        candidates, ["distance_km", "neighbour_key"], required_places, "closest"
    )

    is_neighbour = f"near.neighbour_key != city_key and near.distance_km <= {radius_km}"
    neighbours = expr(f"slice(filter(closest, near -> {is_neighbour}), 1, {k})")
    return (
        join_lookup(city_geo, nearest_per_site, _SITE_COLUMNS, split_by=["city_key"])
        .select("city_key", posexplode(neighbours).alias("index", "near"))
        .selectExpr(
            "city_key", "index + 1 as rank_no", "near.neighbour_key", "near.distance_km"
        )
    )
