"""Read and validate coordinate reference system (CRS) metadata from Parquet footers.

Reading with an explicit schema hides the stored one, including any metadata showing that the coordinates use other
units. Spark's schema merging keeps only one file's metadata, so files in metres would go undetected among
files in degrees. This module reads every file's footer without scanning any rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wattshed.functions.coordinates import (
    METADATA_KEY,
    CoordinateMismatchError,
    CoordinateSystem,
    with_crs,
)
from wattshed.session import register_pickle_by_value
from wattshed.sources.schemas import COLUMN_CRS
from wattshed.storage.files import arrow_uri

register_pickle_by_value(__name__)

# Parquet footer metadata key under which Spark stores its schema.
SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
EMPTY_SCHEMA = "{}"
# Reading up to this many footers on the driver is faster than launching a Spark job.
FEW_FILES = 64


def with_stored_crs(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Attach the CRS metadata from the input files of ``source_df`` (default: ``df``) to the coordinate columns.

    Files without CRS metadata default to the column's declared CRS. If datums differ, the first file by name
    takes precedence. If axes differ, raises :class:`CoordinateMismatchError` naming both files.
    """
    coordinate_cols = [name for name in df.columns if name in COLUMN_CRS]
    uris = (
        sorted((df if source_df is None else source_df).inputFiles())
        if coordinate_cols
        else []
    )
    tags_by_uri = {
        uri: _parse_crs_tags(schema)
        for schema, uri in _find_first_file_per_schema(df.sparkSession, uris).items()
    }
    for name in coordinate_cols if tags_by_uri else ():
        (first_uri, first_crs), *others = (
            (uri, tags.get(name, COLUMN_CRS[name])) for uri, tags in tags_by_uri.items()
        )
        for uri, crs in others:
            if not first_crs.has_axes_of(crs):
                raise CoordinateMismatchError(
                    f"{name} is in {first_crs}, in {first_uri}, but in {crs}, in {uri}"
                )
        df = df if first_crs == COLUMN_CRS[name] else with_crs(df, first_crs, name)
    return df


def _parse_crs_tags(schema: str) -> dict[str, CoordinateSystem]:
    metadata = {
        field["name"].lower(): field.get("metadata", {})
        for field in json.loads(schema).get("fields", ())
    }
    return {
        name: CoordinateSystem(**tags[METADATA_KEY])
        for name, tags in metadata.items()
        if METADATA_KEY in tags
    }


def _find_first_file_per_schema(
    spark: SparkSession, uris: Sequence[str]
) -> dict[str, str]:
    """Map each distinct schema to the first file that uses it, ordered by URI."""
    schemas = (
        _read_schemas_on_executors(spark, uris)
        if len(uris) > FEW_FILES and arrow_uri(uris[0])
        else dict.fromkeys(uris)
    )
    schemas |= _read_here(
        spark, [uri for uri, schema in schemas.items() if schema is None]
    )
    first_uri_by_schema = {}
    for uri in sorted(filter(schemas.get, schemas)):
        first_uri_by_schema.setdefault(schemas[uri], uri)
    return first_uri_by_schema


def _read_schemas_on_executors(
    spark: SparkSession, uris: Sequence[str]
) -> dict[str, str | None]:
    """Return schemas by URI, keeping the first file per schema in each partition. Unread files map to None."""
    files_df = spark.createDataFrame(
        pa.table({"uri": uris, "arrow_uri": list(map(arrow_uri, uris))})
    )
    partitioned_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "uri"
    ).sortWithinPartitions("uri")
    return {
        uri: schema
        for uri, schema in partitioned_df.mapInArrow(
            _read_distinct_schemas, "uri string, schema string"
        ).collect()
    }


def _read_distinct_schemas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Read footers with Arrow and yield the first file for each distinct schema.

    Arrow may lack credentials that Hadoop has, so from the first failure onwards every file is yielded with a
    null schema for the Hadoop fallback to read.
    """
    filesystem, seen, has_failed = None, set(), False
    for file in (file for batch in batches for file in batch.to_pylist()):
        schema = None
        if not has_failed:
            try:
                if filesystem is None:
                    filesystem, path = fs.FileSystem.from_uri(file["arrow_uri"])
                    root = unquote(file["arrow_uri"]).removesuffix(path)
                metadata = pq.read_metadata(
                    unquote(file["arrow_uri"]).removeprefix(root), filesystem=filesystem
                ).metadata
                schema = (metadata or {}).get(
                    SCHEMA_KEY.encode(), b""
                ).decode() or EMPTY_SCHEMA
            except (OSError, pa.ArrowException):
                has_failed = True
        if has_failed or schema not in seen:
            seen.add(schema)
            yield pa.record_batch(
                {"uri": [file["uri"]], "schema": pa.array([schema], pa.string())}
            )


def _read_here(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Read schemas on the driver with the Hadoop client, skipping files that a Spark scan would also skip."""
    if not uris:
        return {}
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    schemas = {}
    java_uri = getattr(jvm, "java.net.URI")
    hadoop_path = getattr(jvm, "org.apache.hadoop.fs.Path")
    to_input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    open_reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
    for uri in uris:
        try:
            if (
                file := to_input_file(hadoop_path(java_uri(uri)), hadoop_conf)
            ).getLength():
                with closing(open_reader(file)) as reader:
                    schemas[uri] = (
                        reader.getFileMetaData().getKeyValueMetaData().get(SCHEMA_KEY)
                        or EMPTY_SCHEMA
                    )
        except Py4JJavaError:
            if spark.conf.get("spark.sql.files.ignoreCorruptFiles").lower() != "true":
                raise
    return schemas
