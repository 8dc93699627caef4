"""Validate downloaded polygon shapefiles and read their features.

The input is a DataFrame with one row per file. Validation uses only the file headers. Files in a folder are
then read in record ranges by ``shape_records``, so no task has to load a whole file. Files stored in a
``content`` column are split into records, which are repartitioned and decoded in parallel.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.binary import (
    bytes_at,
    decode_doubles,
    integer_at,
    integers,
    text_at,
)
from wattshed.functions.coordinates import CoordinateSystem, parse_crs_wkt, with_crs
from wattshed.functions.rules import first_failed_check
from wattshed.session import register_pickle_by_value
from wattshed.sources.code_pages import decode_text_sql, upper_half_sql
from wattshed.sources.schemas import RINGS
from wattshed.sources.shape_records import (
    FIELD_BYTES,
    INDEX_ENTRY_BYTES,
    POLYGON_HEADER_BYTES,
    RECORD_HEADER_BYTES,
    SHAPE_HEADER_BYTES,
    ShapefileError,
    ShapefileSource,
    decode_rings,
)
from wattshed.sources.tables import Layer
from wattshed.storage.files import (
    arrow_uri,
    read_head,
    list_file_sizes,
    get_qualified_uri,
)
from wattshed.workspace import checkpoint

register_pickle_by_value(__name__)

REQUIRED_EXTENSIONS = ("shp", "shx", "dbf", "prj")
# Polygon, PolygonZ and PolygonM.
SHAPE_TYPES = (5, 15, 25)
MAX_HEADER_BYTES = 65_535
# Up to this size, decoding in SQL is faster than starting a Python worker.
SMALL_LAYER_BYTES = 2 << 20
FEATURES = f"dataset string, feature_id bigint, region_id string, rings {RINGS}"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's top-level files as (file_path, size, head, uri), where ``file_path`` is the file name.

    Returns (file_path, content) instead if Arrow does not support the file system.
    """
    if not arrow_uri(get_qualified_uri(spark, folder)):
        files_df = spark.read.format("binaryFile").load(folder)
        return files_df.select(
            F.substring_index("path", "/", -1).alias("file_path"), "content"
        )
    file_infos = [
        {
            "file_path": name,
            "size": size,
            "head": read_head(spark, f"{folder}/{name}", MAX_HEADER_BYTES),
            "uri": arrow_uri(get_qualified_uri(spark, f"{folder}/{name}")),
        }
        for name, size in list_file_sizes(spark, folder).items()
        if size is not None and not name.startswith((".", "_"))
    ]
    if not file_infos:
        raise ShapefileError(f"{folder} holds no downloads")
    return spark.createDataFrame(pa.Table.from_pylist(file_infos))


def describe_datasets(files_df: DataFrame) -> DataFrame:
    """Return one row per ``dataset`` (path without extension), with its validation error or null in ``problem``.

    The other columns hold its file paths, coordinate reference system (``crs``) and attribute table layout.
    """
    if "content" in files_df.columns:
        files_df = files_df.selectExpr(
            "*",
            "length(content) size",
            f"{bytes_at('content', 0, MAX_HEADER_BYTES)} head",
        )
    path_pattern = r"(?s)^(.*?)(?:\.([^./]*))?$"
    headers_df = files_df.select(
        F.regexp_extract("file_path", path_pattern, 1).alias("dataset"),
        F.lower(F.regexp_extract("file_path", path_pattern, 2)).alias("extension"),
        F.struct("file_path", "size", "head").alias("file"),
    )
    datasets_df = headers_df.groupBy("dataset").agg(
        *[
            F.expr(f"min(if(extension = '{ext}', file, NULL)) AS {ext}")
            for ext in (*REQUIRED_EXTENSIONS, "cpg")
        ]
    )
    crs = parse_crs_wkt(F.expr(text_at("prj.head", 0, MAX_HEADER_BYTES)))
    return datasets_df.withColumns(
        {"problem": _first_validation_error(), "crs": crs}
    ).selectExpr(
        "dataset",
        "problem",
        "crs",
        "shp.size AS shp_bytes",
        *[f"{ext}.file_path AS {ext}_path" for ext in ("shp", "shx", "dbf")],
        f"{integer_at('dbf.head', 4, 4, 'little')} AS record_count",
        f"{integer_at('dbf.head', 8, 2, 'little')} AS first_record_at",
        f"{integer_at('dbf.head', 10, 2, 'little')} AS record_bytes",
        f"{_fields('dbf.head')} AS fields",
        f"{upper_half_sql(text_at('cpg.head', 0, MAX_HEADER_BYTES))} AS code_page",
    )


def read_features(
    files_df: DataFrame, datasets_df: DataFrame, attribute_pattern: str
) -> DataFrame:
    """Return (dataset, feature_id, region_id, rings) for each record of the valid datasets in ``datasets_df``.

    ``region_id`` is the first attribute whose name matches the ``attribute_pattern`` regex, with trailing
    spaces trimmed, or null if blank. It is decoded using the encoding in the .cpg file, defaulting to UTF-8.
    ``feature_id`` is the one-based record number.
    """
    valid_df = datasets_df.filter("problem IS NULL AND record_count > 0")
    record_keys = ["dataset", "position"]
    if "content" not in files_df.columns:
        return _read_in_ranges(files_df, valid_df, attribute_pattern)
    records = _read_shape_records(files_df, valid_df).join(
        _read_attribute_values(files_df, valid_df, attribute_pattern),
        record_keys,
        "left",
    )
    if (valid_df.agg(F.sum("shp_bytes")).first()[0] or 0) <= SMALL_LAYER_BYTES:
        decoded_df = _decode_rings_sql(
            records.repartition(
                files_df.sparkSession.sparkContext.defaultParallelism, *record_keys
            )
        )
    else:
        decoded_df = records.hint("rebalance", *record_keys).withColumn(
            "rings", F.arrow_udf(_decode_rings_arrow, RINGS)("record")
        )
    return decoded_df.selectExpr(
        "dataset", "position + 1 AS feature_id", "region_id", "rings"
    )


def read_layer(
    files_df: DataFrame, dataset: str, region_attribute: str, name: str
) -> Layer:
    """Read one dataset as a layer with CRS metadata. Raises :class:`ShapefileError` if it is missing or invalid."""
    dataset_files_df = files_df.filter(F.col("file_path").startswith(f"{dataset}."))
    metadata_df = checkpoint(
        describe_datasets(dataset_files_df).filter(F.col("dataset") == dataset)
    )
    metadata = metadata_df.first()
    if metadata is None:
        raise ShapefileError(f"{dataset}: there is no such shapefile")
    if metadata.problem:
        raise ShapefileError(f"{dataset}: {metadata.problem}")
    attributes = [field["name"] for field in metadata.fields]
    if region_attribute not in attributes:
        raise ShapefileError(
            f"{dataset}: no attribute {region_attribute}; it has {', '.join(attributes)}"
        )
    features_df = read_features(
        dataset_files_df, metadata_df, f"^{re.escape(region_attribute)}$"
    )
    crs = CoordinateSystem(**metadata.crs.asDict())
    return Layer(
        name,
        region_attribute,
        with_crs(checkpoint(features_df.drop("dataset")), crs, "rings"),
    )


def _read_in_ranges(
    files_df: DataFrame, datasets_df: DataFrame, attribute_pattern: str
) -> DataFrame:
    spark = files_df.sparkSession
    spark.dataSource.register(ShapefileSource)
    matching_attributes = F.map_filter(
        "attributes", lambda name, _: name.rlike(attribute_pattern)
    )
    scans = [
        spark.read.load(uri, format=ShapefileSource.name()).select(
            F.lit(dataset),
            "feature_id",
            F.get(F.map_values(matching_attributes), 0),
            "rings",
        )
        for dataset, uri in datasets_df.join(files_df, F.expr("shp_path = file_path"))
        .select("dataset", "uri")
        .collect()
    ]
    return reduce(DataFrame.union, scans, spark.createDataFrame([], FEATURES).limit(0))


def _first_validation_error() -> Column:
    shx_count = f"(shx.size - {SHAPE_HEADER_BYTES}) / {INDEX_ENTRY_BYTES}"
    checks = {
        f"its .{ext} file is missing": f"{ext} IS NOT NULL"
        for ext in REQUIRED_EXTENSIONS
    } | {
        "its coordinates are projected, not degrees": f"{text_at('prj.head', 0, 6)} = 'GEOGCS'",
        "its .shp file is not as long as its header says": f"2 * {integer_at('shp.head', 24, 4, 'big')} = shp.size",
        "its .shx and .dbf files disagree on the record count": f"{integer_at('dbf.head', 4, 4, 'little')} = {shx_count}",
        "its shapes are not polygons": f"{integer_at('shp.head', 32, 4, 'little')} IN {SHAPE_TYPES}",
    }
    return first_failed_check(
        **{message: F.expr(condition) for message, condition in checks.items()}
    )


def _fields(header: str) -> str:
    """Build SQL for each attribute's (name, width). Descriptors follow a header the size of one descriptor."""
    count = f"({integer_at(header, 8, 2, 'little')} - 1) div {FIELD_BYTES} - 1"
    offset = f"field * {FIELD_BYTES}"
    name = f"substring_index({text_at(header, offset, 11)}, char(0), 1)"
    width = integer_at(header, f"{offset} + 16", 1, "big")
    descriptors = f"transform(sequence(1, {count}), field -> struct({name} AS name, {width} AS width))"
    return f"if({count} > 0, {descriptors}, array())"


def _with_content(datasets_df: DataFrame, files_df: DataFrame, ext: str) -> DataFrame:
    return datasets_df.join(
        files_df.selectExpr(f"file_path AS {ext}_path", "content"), f"{ext}_path"
    )


def _explode_records(datasets_df: DataFrame) -> DataFrame:
    return datasets_df.selectExpr(
        "*", "explode(sequence(0, record_count - 1)) AS position"
    )


def _read_shape_records(files_df: DataFrame, datasets_df: DataFrame) -> DataFrame:
    """Return (dataset, position, record) rows. The index stores offsets and lengths in 16-bit word units."""
    entries = integers(
        bytes_at("content", SHAPE_HEADER_BYTES, f"record_count * {INDEX_ENTRY_BYTES}"),
        4,
        "big",
    )
    indexes_df = _with_content(datasets_df, files_df, "shx").selectExpr(
        "* EXCEPT (content)", f"{entries} AS words"
    )
    record = bytes_at(
        "content",
        f"2 * words[2 * position] + {RECORD_HEADER_BYTES}",
        "2 * words[2 * position + 1]",
    )
    return _explode_records(_with_content(indexes_df, files_df, "shp")).selectExpr(
        "dataset", "position", f"{record} AS record"
    )


def _decode_rings_arrow(records: pa.Array) -> pa.Array:
    return decode_rings(records.to_pylist())


def _decode_rings_sql(records: DataFrame) -> DataFrame:
    shape_type, ring_count, point_count = (
        integer_at("record", offset, 4, "little") for offset in (0, 36, 40)
    )
    ring_starts = integers(
        bytes_at("record", POLYGON_HEADER_BYTES, "4 * ring_count"), 4, "little"
    )
    coordinates = decode_doubles(
        bytes_at(
            "record", f"{POLYGON_HEADER_BYTES} + 4 * ring_count", "16 * point_count"
        ),
        "little",
    )
    rings = """transform(sequence(0, ring_count - 1), ring -> transform(
        sequence(starts[ring], starts[ring + 1] - 1), i -> struct(numbers[2 * i] AS x, numbers[2 * i + 1] AS y)))"""
    return (
        records.selectExpr(
            "*",
            f"if({shape_type} = 0, 0, {ring_count}) AS ring_count",
            f"{point_count} AS point_count",
        )
        .selectExpr(
            "*",
            f"array_append({ring_starts}, point_count) AS starts",
            f"{coordinates} AS numbers",
        )
        .selectExpr("*", f"if(ring_count > 0, {rings}, NULL) AS rings")
    )


def _read_attribute_values(
    files_df: DataFrame, datasets_df: DataFrame, pattern: str
) -> DataFrame:
    """Return (dataset, position, region_id) rows. A .dbf record is a flag byte followed by fixed-width fields."""
    matches = F.transform("fields.name", lambda name: name.rlike(pattern))
    field_layout_df = (
        datasets_df.withColumn(
            "field", F.nullif(F.array_position(matches, True), F.lit(0)).cast("int")
        )
        .selectExpr(
            "*",
            "aggregate(slice(fields.width, 1, field - 1), first_record_at + 1, (a, b) -> a + b) AS start",
        )
        .selectExpr("*", "try_element_at(fields.width, field) AS width")
    )
    value = decode_text_sql(
        "content", "start + position * record_bytes", "width", "code_page"
    )
    records = _explode_records(_with_content(field_layout_df, files_df, "dbf"))
    return records.selectExpr(
        "dataset", "position", f"nullif(rtrim({value}), '') AS region_id"
    )
