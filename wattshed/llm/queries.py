"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.alignment import align_tokens, count_links, score_links
from wattshed.llm.embedding_dedup import find_near_duplicates
from wattshed.llm.hard_negatives import mine_hard_negatives
from wattshed.llm.jaccard import find_near_duplicate_groups
from wattshed.llm.line_bitmaps import LineDedupRule, drop_lines, build_keep_bitmaps
from wattshed.llm.line_dedup import remove_repeated_units
from wattshed.llm.metric_search import quantise, top_k_inner_products
from wattshed.llm.mixing import Mix, mix_sources
from wattshed.llm.quality import fit_quality, score_quality
from wattshed.llm.segmentation import load_vocabulary, sample_segmentations
from wattshed.llm.sharding import assign_shards
from wattshed.llm.suffix_dedup import remove_repeats
from wattshed.llm.tokenizer_pair import TokenizerPair
from wattshed.llm.toxicity import fit_toxicity, score_toxicity
from wattshed.workspace import checkpoint

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
BOILERPLATE_RULE = LineDedupRule(
    min_length=40, min_documents=5, largest_id_wins=True, owner_keeps_all=True
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Return (doc_id, label) for the labelled documents in the training split."""
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs each."""
    return mix_sources(docs, (5, 2, 1), total_share=1.5, max_epochs=2)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the threshold."""
    docs = read_table(spark, folder, "documents")
    return _to_predictions(
        score_quality(
            docs, fit_quality(docs, training_labels(spark, folder, "quality"))
        ),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the rejection threshold."""
    docs = read_table(spark, folder, "documents")
    return _to_predictions(
        score_toxicity(
            docs, fit_toxicity(docs, training_labels(spark, folder, "toxic"))
        ),
        TOXICITY_THRESHOLD,
    )


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen boilerplate and runs of lines or sentences, and report the removed spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_units(docs, {"line": 20, "sentence": 40}).withColumn(
        "n_removed", _removed_length()
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one kept from each group."""
    groups = find_near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.93, within=F.col("label")
    )
    return groups.select("vec_id", "n_links", "component_id", "kept")


def sampled_segmentations(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations of each document and return them with their scores."""
    return sample_segmentations(
        read_table(spark, folder, "documents"), load_vocabulary(model_path)
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five matches for each vector whose id is divisible by 50, with components quantised to 1/256."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, clustered by text length, line count and script.

    Null text gets the same size and checksum as an empty string.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    doc_stats = read_table(spark, folder, "documents").select(
        "doc_id",
        (size + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (size - F.octet_length(F.replace(text, F.lit("\n"))) + 1).alias("lines"),
        F.try_divide(size, F.length(text)).alias("bytes_per_character"),
    )
    shards = assign_shards(
        doc_stats,
        size=F.col("size"),
        dimensions=[F.log("size"), F.log("lines"), F.col("bytes_per_character")],
        identity=F.col("doc_id"),
        group=F.struct("size", "text_crc32"),
        shards=NUM_SHARDS,
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def shingle_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def mix_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, along with its source's target."""
    return training_mix(read_table(spark, folder, "documents")).usage()


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 50-byte windows that occur in an earlier document, and hash the remainder."""
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        _removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def training_triples(vectors: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of five positives per anchor (ids divisible by 100), quantising to 1/256."""
    quantised = vectors.select(
        "vec_id", "label", quantise(F.col("embedding"), 256).alias("embedding")
    )
    anchors = quantised.filter(F.col("vec_id") % 100 == 0)
    return mine_hard_negatives(
        anchors, quantised, positives=5, negatives=10, percent=(30, 90)
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return line counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept_sha256 = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return drop_lines(docs, build_keep_bitmaps(docs, BOILERPLATE_RULE)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def token_alignments(
    spark: SparkSession,
    folder: str,
    byte_level_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Align each document's two tokenisations; return counts, link frequency scores and a hash of the groups."""
    tokenizers = TokenizerPair.load(byte_level_path, piece_path)
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizers)
    groups_sha256 = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = checkpoint(
        aligned.withColumn("groups_sha256", groups_sha256).drop("groups")
    )
    scored = score_links(aligned, count_links(aligned, tokenizers), tokenizers)
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _removed_length() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
