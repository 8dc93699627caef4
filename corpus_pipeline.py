"""Turn raw documents into sampled token ids: filter, deduplicate documents and passages, mix and encode.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, whatever their names, and the mix stage adds one
more. Every stage processes texts of any length without truncation, handles null, empty and duplicate
rows as its underlying operator does, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.frames import unwrap_rows, wrap_rows
from wattshed.llm.jaccard import find_near_duplicate_groups
from wattshed.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    training_labels,
    training_mix,
)
from wattshed.llm.scratch import ScratchDir
from wattshed.llm.segmentation import load_vocabulary, sample_segmentations
from wattshed.llm.suffix_dedup import remove_repeats
from wattshed.llm.toxicity import fit_toxicity, score_toxicity
from wattshed.session import build_session
from wattshed.workspace import checkpoint

MIX_PLACEMENT_SCHEMA = "struct<epoch:bigint,places:array<struct<length:bigint,shard:bigint,slot:bigint,start:bigint>>>"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Documents scoring at or above the threshold are dropped. Null and empty texts are kept.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir, "toxic")
    )
    return unwrap_rows(
        score_toxicity(wrap_rows(docs, text=F.col("text")), model).filter(
            F.col("score") < TOXICITY_THRESHOLD
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each near-duplicate group.

    Documents with a null id or no words belong to no group and are kept. Different texts that share
    the smallest id are also kept.
    """
    duplicate_ids_df = (
        find_near_duplicate_groups(docs)
        .filter("doc_id <> component_id")
        .select(F.col("doc_id").alias("id"))
    )
    retained_df = wrap_rows(docs, id=F.col("doc_id"), content=F.xxhash64("text")).join(
        duplicate_ids_df, "id", "left_anti"
    )
    deduplicated_df = unwrap_rows(
        retained_df.filter("id IS NOT NULL").dropDuplicates(["id", "content"])
    )
    return deduplicated_df.union(docs.filter("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that become empty as a result.

    Documents that share an id are not deduplicated against each other.
    """
    deduplicated_df = remove_repeats(
        wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text")).withColumn(
            "row", _row_without_text()
        )
    )
    return _unwrap_with_new_text(deduplicated_df.filter("n_bytes = 0 OR text <> ''"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document may be dropped, kept in full or in part, or repeated.

    Adds an ``in_mix`` column, replacing any existing one, with each row's ``epoch`` and its ``places`` in the
    mix. Documents are ordered by row hash, so ties do not affect the order.
    """
    wrapped_df = wrap_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), source=F.col("source")
    )
    sampled_df = training_mix(wrapped_df.withColumn("row", _row_without_text())).texts()
    return _unwrap_with_new_text(sampled_df, in_mix=F.struct("epoch", "places"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, validating each by decoding it.

    Rows are keyed by (doc_id, epoch, sample) and include their ``places`` in the mix. Each epoch is sampled separately.
    Documents that have not been through the mix stage get epoch 0 and null places. Other columns are ignored.
    """
    is_mixed = dict(docs.dtypes).get("in_mix") == MIX_PLACEMENT_SCHEMA
    in_mix = (
        F.col("in_mix")
        if is_mixed
        else F.struct(F.lit(0), F.lit(None)).cast(MIX_PLACEMENT_SCHEMA)
    )
    input_df = docs.select("doc_id", "text", in_mix.alias("in_mix")).select(
        "doc_id", "text", "in_mix.*"
    )
    key_columns = ["doc_id", "epoch"]
    return sample_segmentations(
        input_df,
        load_vocabulary(),
        key=F.struct(*key_columns),
        keep=[*key_columns, "places"],
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_to_weights),
    ("segmentation", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet in the shared directory."""
    *intermediate_stages, (_, last_stage) = STAGES
    with ScratchDir(spark, "corpus-pipeline") as scratch:
        docs, previous_outputs = read_table(spark, sf_dir, "documents"), []
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.discard(*previous_outputs)
            previous_outputs = [docs]
        return last_stage(spark, checkpoint(docs), sf_dir)


def _row_without_text() -> Column:
    """Return the wrapped row with its text blanked, to avoid shuffling the text twice."""
    return F.col("row").withField("text", F.lit(""))


def _unwrap_with_new_text(wrapped_df: DataFrame, **extra_columns: Column) -> DataFrame:
    return unwrap_rows(
        wrapped_df,
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
        **extra_columns,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into sampled token ids."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the segmentations to")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
