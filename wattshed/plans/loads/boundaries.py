"""Load downloaded shapefiles into a boundary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.coordinates import CRS_SCHEMA, CoordinateSystem, with_crs
from wattshed.functions.geometry import area_moments
from wattshed.operators.joins import broadcast_if_small
from wattshed.sources import Layer, Source, Tables, shapefile
from wattshed.storage.stores import open_store
from wattshed.storage.tables import ParquetTable, folder_name
from wattshed.workspace import checkpoint

# Councils are identified by name and postcodes by code. Attribute names are suffixed with the edition year.
REGION_ATTRIBUTES = "^(LGA_NAME|POA_CODE)"


class BoundaryStore:
    """Stores the features of all valid datasets, and the datasets rejected by the last load with their reasons."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        feature_schema = f"{shapefile.FEATURES}, crs {CRS_SCHEMA}, edition string"
        self.features = ParquetTable(
            spark, f"{folder}/features", feature_schema, ["edition"]
        )
        self.rejected = ParquetTable(
            spark, f"{folder}/rejected", "dataset string, problem string"
        )

    def load(
        self, files: DataFrame, attribute_pattern: str = REGION_ATTRIBUTES
    ) -> None:
        """Load the datasets in ``files`` without reprojecting them. Other stored datasets are unaffected.

        Each dataset overwrites the stored one with the same name, even if it is rejected or empty.
        """
        datasets = checkpoint(shapefile.describe_datasets(files))
        self.rejected.replace(datasets.filter("problem IS NOT NULL"))
        features = shapefile.read_features(files, datasets, attribute_pattern)
        features = features.join(
            broadcast_if_small(datasets.select("dataset", "crs")), "dataset"
        )
        partition_columns = {"edition": folder_name("dataset")}
        partitions = self.features.partitions_of(
            datasets.withColumns(partition_columns)
        )
        self.features.replace_partitions(
            features.withColumns(partition_columns), partitions
        )

    def layer(self, dataset: str, name: str, region_attribute: str) -> Layer:
        """Return a stored dataset as a reporting layer, tagged with its original CRS."""
        features = self.features.read().filter(
            F.col("edition") == folder_name(F.lit(dataset))
        )
        crs_row = features.select("crs.*").first()
        if crs_row is None:
            raise shapefile.ShapefileError(f"{dataset}: no features are stored")
        features = with_crs(features, CoordinateSystem(**crs_row.asDict()), "rings")
        return Layer(
            name, region_attribute, features.select("feature_id", "region_id", "rings")
        )


def boundary_shapefile_ingest(
    spark: SparkSession,
    source: Source,
    *,
    shapefile_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Load shapefiles from ``shapefile_dir``, or from the source if omitted, and summarise each stored feature.

    The ring count, point count and planar centroid can be used to reconcile a load with the publisher's data.
    """
    store = BoundaryStore(spark, open_store(spark, store_dir, "boundaries"))
    store.load(
        shapefile.read_folder(spark, shapefile_dir)
        if shapefile_dir
        else Tables(spark, source).boundary_files
    )
    return (
        store.features.read()
        .withColumn("moments", area_moments("rings"))
        .select(
            "dataset",
            "feature_id",
            "region_id",
            F.expr("coalesce(array_size(rings), 0L) AS ring_count"),
            F.expr("coalesce(array_size(flatten(rings)), 0L) AS point_count"),
            F.expr("rings[0][0].x + try_divide(moments.x, moments.weight) AS centre_x"),
            F.expr("rings[0][0].y + try_divide(moments.y, moments.weight) AS centre_y"),
        )
    )
