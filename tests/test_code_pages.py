"""Tests for decoding shapefile attributes with the encoding declared in the .cpg file."""

import pytest

from tests.support.compare import assert_same_rows, rows
from tests.support.network import box
from tests.support.shapefiles import files_to_rows, shapefile
from tests.test_shapefile_source import written
from wattshed.plans.loads.boundaries import boundary_shapefile_ingest
from wattshed.sources.code_pages import CODE_PAGES, decode_text_sql, upper_half_sql
from wattshed.sources.shape_records import ShapefileReader

# Dataset name -> (.cpg file contents, corresponding Python codec, region names).
ENCODING_CASES = {
    "windows": ("ANSI 1252\r\n", "cp1252", ["Côte", "Cöte", "O’Hara", None]),
    "latin": ("ISO-8859-2", "iso8859-2", ["Łódź"]),
    "unicode": ("UTF-8", "utf-8", ["Ōru"]),
    "undeclared": (None, "utf-8", ["Ōru"]),
}


def make_encoded_shapefile(dataset):
    cpg_text, encoding, names = ENCODING_CASES[dataset]
    files = shapefile(
        dataset,
        "LGA_NAME24",
        [(name, [box(0, 0, 1, 1)]) for name in names],
        encoding=encoding,
    )
    return files | ({f"{dataset}.CPG": cpg_text.encode()} if cpg_text else {})


def test_decoding_matches_python_for_all_bytes_and_code_pages(spark):
    content = bytes(range(256))
    code_pages_df = spark.createDataFrame(
        [(f"CP {page_id}", content) for page_id in CODE_PAGES],
        "name string, content binary",
    )
    decoded_df = code_pages_df.selectExpr(
        "name", decode_text_sql("content", "0", "256", upper_half_sql("name"))
    )
    assert dict(rows(decoded_df)) == {
        f"CP {page}": content.decode(codec, "replace")
        for page, codec in CODE_PAGES.items()
    }


@pytest.mark.parametrize("in_folder", [False, True])
def test_reads_each_dataset_with_its_own_encoding(spark, source, tmp_path, in_folder):
    files = {
        path: content
        for dataset in ENCODING_CASES
        for path, content in make_encoded_shapefile(dataset).items()
    }
    written(tmp_path, files)
    shapefile_dir = str(tmp_path) if in_folder else None
    ingested_df = boundary_shapefile_ingest(
        spark, source(boundary_files=files_to_rows(files)), shapefile_dir=shapefile_dir
    )
    expected = [
        (dataset, name)
        for dataset, (*_, names) in ENCODING_CASES.items()
        for name in names
    ]
    assert_same_rows(rows(ingested_df.select("dataset", "region_id")), expected)


def test_encoding_option_overrides_incorrect_cpg_file(tmp_path):
    path = written(tmp_path, make_encoded_shapefile("latin") | {"latin.CPG": b"UTF-8"})
    reader = ShapefileReader({"path": path, "encoding": "8859-2"})
    (batch,) = reader.read(*reader.partitions())
    assert dict(batch["attributes"][0].as_py())["LGA_NAME24"] == "Łódź"
