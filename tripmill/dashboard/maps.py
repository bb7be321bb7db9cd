"""Data for the heat map and its hourly timelapse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    dense_rank,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from tripmill.functions.clock import HOURS_PER_WEEK, hour_number, hour_start
from tripmill.functions.geojson import (
    is_polygonal,
    extract_points,
    extract_polygons,
    parse_geometry,
    square_miles,
)
from tripmill.operators.ranking import add_rank_offsets
from tripmill.operators.zone_hours import sum_warehouse_trips
from tripmill.sources.tables import read_table
from tripmill.sources.workspace import checkpoint, output_folder


def build_frames(warehouse: DataFrame) -> DataFrame:
    """Build one numbered frame per hour with trips, normalizing ``intensity`` to its top zone."""
    week_window = Window.partitionBy("week").orderBy("hour")
    zone_hours = checkpoint(
        sum_warehouse_trips(
            warehouse, hour_number("pickup_datetime").alias("hour"), "zone_id"
        )
        .withColumn("week", floor(col("hour") / HOURS_PER_WEEK))
        .withColumn("step", dense_rank().over(week_window))
        .withColumn("busiest", F.max("trips").over(week_window.rangeBetween(0, 0)))
    )
    frames_per_week = zone_hours.groupBy("week").agg(F.max("step").alias("size"))
    offsets = add_rank_offsets(frames_per_week, [], ["week"]).select("week", "before")
    # Safe to broadcast: only one row per week, regardless of trip volume.
    return zone_hours.join(broadcast(offsets), "week").select(
        (col("before") + col("step")).alias("frame_no"),
        hour_start("hour").alias("pickup_hour"),
        "zone_id",
        "trips",
        (col("trips") / col("busiest")).alias("intensity"),
    )


def write_frames(frames: DataFrame, path: str) -> None:
    """Write frames as Parquet, globally sorted so that file name order is chronological."""
    frames.orderBy("frame_no", "zone_id").write.parquet(path)


def with_polygons(shapes: DataFrame) -> DataFrame:
    """Add a ``polygons`` column, which is null for features without valid polygon geometry."""
    parsed = shapes.withColumn("polygons", parse_geometry("geojson"))
    return parsed.withColumn("polygons", extract_polygons("polygons"))


def zone_polygons(shapes: DataFrame) -> DataFrame:
    """Deduplicate polygons per zone; ``place`` is the position of the first occurrence."""
    return (
        with_polygons(shapes.dropna(subset="zone_id"))
        .select(
            "zone_id", "feature_id", posexplode("polygons").alias("number", "polygon")
        )
        .groupBy("zone_id", "polygon")
        .agg(F.min(struct("feature_id", "number")).alias("place"))
    )


def with_zone_trips(df: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add a ``trips`` column with the zone's all-time trip count, defaulting to 0."""
    return df.join(sum_warehouse_trips(warehouse, "zone_id"), "zone_id", "left").fillna(
        {"trips": 0}
    )


def bind_features(
    warehouse: DataFrame, shapes: DataFrame, zones: DataFrame
) -> DataFrame:
    """Enrich each map feature with its zone name, trip count, intensity and ``drawable`` flag."""
    features = checkpoint(with_zone_trips(shapes, warehouse))
    max_trips = features.agg(F.max("trips")).scalar()
    return features.join(zones, "zone_id", "left").select(
        "feature_id",
        "zone_id",
        "zone_name",
        "trips",
        (col("trips") / greatest(max_trips, lit(1))).alias("intensity"),
        is_polygonal(parse_geometry("geojson")).alias("drawable"),
        "geojson",
    )


def write_geojson(features: DataFrame, path: str) -> None:
    """Write the drawable features as newline-delimited GeoJSON, with metrics as properties."""
    features.filter("drawable").select(
        lit("Feature").alias("type"),
        col("feature_id").alias("id"),
        parse_geometry("geojson").alias("geometry"),
        struct("zone_id", "zone_name", "trips", "intensity").alias("properties"),
    ).write.json(path, ignoreNullFields=False)


def smooth_over_neighbours(warehouse: DataFrame, shapes: DataFrame) -> DataFrame:
    """For each zone with geometry, average the trip counts of the zone and its neighbours.

    Neighbours share a vertex. They are found with a self equi-join on vertex coordinates, so
    non-adjacent zones are never paired.
    """
    vertices = checkpoint(
        shapes.select("zone_id", parse_geometry("geojson").alias("geometry"))
        .dropna(subset="zone_id")
        .select("zone_id", explode(extract_points("geometry")).alias("point"))
        .select(
            "zone_id", col("point")[0].alias("east"), col("point")[1].alias("north")
        )
        .distinct()
    )
    shared_vertices = vertices.withColumnRenamed("zone_id", "centre").join(
        vertices, ["east", "north"]
    )
    zone_pairs = shared_vertices.select("centre", "zone_id").distinct()
    is_centre = col("zone_id") == col("centre")
    return (
        with_zone_trips(zone_pairs, warehouse)
        .groupBy("centre")
        .agg(
            F.max(when(is_centre, col("trips"))).alias("trips"),
            count_if(~is_centre).alias("neighbours"),
            avg("trips").alias("smoothed_trips"),
        )
        .withColumnRenamed("centre", "zone_id")
    )


def measure_density(warehouse: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute trips per square mile for each zone with geometry, as raw totals favour large zones.

    Duplicate polygons within a zone are counted once.
    """
    area = F.sum(square_miles("polygon")).alias("square_miles")
    zone_areas = zone_polygons(shapes).groupBy("zone_id").agg(area)
    density = when(col("square_miles") > 0, col("trips") / col("square_miles"))
    return with_zone_trips(zone_areas, warehouse).withColumn(
        "trips_per_square_mile", density
    )


def timelapse_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write timelapse frames for ``warehouse_hours`` to a new directory and read them back."""
    frames = build_frames(read_table(spark, data_dir, "warehouse_hours"))
    path = output_folder(spark, output_dir)
    write_frames(frames, path)
    return spark.read.schema(frames.schema).parquet(path)


def zone_heatmap_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the heat map for ``warehouse_hours`` to a new directory and return all features."""
    features = bind_features(
        *(
            read_table(spark, data_dir, name)
            for name in ("warehouse_hours", "zone_shapes", "zones")
        )
    )
    write_geojson(features, output_folder(spark, output_dir))
    return features


def neighbour_smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone trip totals from ``warehouse_hours``, smoothed over adjacent zones."""
    return smooth_over_neighbours(
        read_table(spark, data_dir, "warehouse_hours"),
        read_table(spark, data_dir, "zone_shapes"),
    )


def zone_trip_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's trips per square mile from ``warehouse_hours`` and ``zone_shapes``."""
    return measure_density(
        read_table(spark, data_dir, "warehouse_hours"),
        read_table(spark, data_dir, "zone_shapes"),
    )
