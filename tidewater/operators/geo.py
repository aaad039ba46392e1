"""Map layers: tile clusters, heat map, choropleth and viewport filter.

Points are bucketed into Web-Mercator tiles with pure column arithmetic, so
each layer is one partial/final hash aggregate keyed by the tile; a hot
location is pre-aggregated on the map side and never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.geo import tile_x, tile_y, valid_point


def _tiles(df: DataFrame, lat: Column, lon: Column, precision: int) -> DataFrame:
    return df.select(lat.alias("_lat"), lon.alias("_lon")).filter(
        valid_point(F.col("_lat"), F.col("_lon"))
    ).select(
        tile_x(F.col("_lon"), precision).alias("x"),
        tile_y(F.col("_lat"), precision).alias("y"),
        "_lat", "_lon",
    )


def geo_grid_clusters(df: DataFrame, lat: Column, lon: Column, precision: int) -> DataFrame:
    """One cluster per non-empty tile: count and the mean (unclamped) position."""
    return _tiles(df, lat, lon, precision).groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("_lat").alias("lat"),
        F.avg("_lon").alias("lon"),
    )


def geo_pyramid(df: DataFrame, lat: Column, lon: Column, deepest: int) -> DataFrame:
    """The clusters of :func:`geo_grid_clusters` for every zoom level from 0 to ``deepest``, from one scan.

    Points are added up per tile of the deepest level; coarser tiles are sums of those.
    """
    tiles = _tiles(df, lat, lon, deepest).groupBy("x", "y").agg(
        F.count("*").alias("count"), F.sum("_lat").alias("lat"), F.sum("_lon").alias("lon")
    )
    zoom = F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("zoom")
    levels = tiles.select(zoom, "x", "y", "count", "lat", "lon")
    up = [F.call_function("shiftright", F.col(c), F.lit(deepest) - F.col("zoom")).alias(c) for c in ("x", "y")]
    return levels.groupBy("zoom", *up).agg(
        F.sum("count").alias("count"), (F.sum("lat") / F.sum("count")).alias("lat"), (F.sum("lon") / F.sum("count")).alias("lon")
    )


def geo_heatmap(df: DataFrame, lat: Column, lon: Column, precision: int) -> DataFrame:
    """Tile count over the largest tile count; the busiest tile has heat 1.0."""
    counts = _tiles(df, lat, lon, precision).groupBy("x", "y").agg(F.count(F.lit(1)).alias("count"))
    peak = counts.agg(F.max("count")).scalar()
    return counts.select("x", "y", "count", (F.col("count") / peak).alias("heat"))


def geo_choropleth(
    df: DataFrame,
    regions: DataFrame,
    key: Column,
    value: str,
    region_name: str = "region",
    count_name: str = "orders",
    metric_name: str = "avg_price",
) -> DataFrame:
    """Count and mean of ``value`` per region, keeping regions without rows.

    ``regions`` has one column of region codes; codes match exactly.
    """
    per_key = df.select(key.alias("_key"), F.col(value).alias("_value")).filter(
        F.col("_key").isNotNull()
    ).groupBy("_key").agg(F.count(F.lit(1)).alias("_rows"), F.avg("_value").alias("_avg"))
    codes = regions.select(F.col(regions.columns[0]).alias(region_name)).distinct()
    joined = codes.join(per_key, codes[region_name] == per_key["_key"], "left")
    return joined.select(
        region_name,
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias(count_name),
        F.col("_avg").alias(metric_name),
    )


def geo_points_in_view(
    df: DataFrame, lat: Column, lon: Column,
    south: float, north: float, west: float, east: float,
) -> DataFrame:
    """Rows whose point lies in the box, all edges inclusive.

    When ``west > east`` the box crosses the 180th meridian and a point is
    inside when its longitude is east of ``west`` or west of ``east``.
    """
    in_lat = lat.between(south, north)
    if west <= east:
        in_lon = lon.between(west, east)
    else:
        in_lon = (lon >= F.lit(west)) | (lon <= F.lit(east))
    return df.filter(valid_point(lat, lon) & in_lat & in_lon)
