"""Jobs that run the corpus operators on a source directory with their production settings.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `pages` (page_id, url,
html), `benchmark` (item_id, text) and `embeddings` (vec_id, embedding, label), each as `<table>.parquet`.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from starmart.llm.decontamination import find_contamination
from starmart.llm.embeddings import cluster_embeddings
from starmart.llm.jaccard import cluster_by_jaccard
from starmart.llm.lines import remove_repeated_lines
from starmart.llm.piece_model import PieceModel, load_piece_model
from starmart.llm.pieces import encode
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.substrings import remove_repeated_spans
from starmart.llm.toxicity import fit_lexicon, score_toxicity
from starmart.llm.urls import RuleTrie, classify_urls
from starmart.llm.warc import archive_pages, read_archive
from starmart.storage.scratch import new_scratch_path

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout split, whose labels are excluded from training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def get_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the model at `path`, defaulting to `PIECE_MODEL_FILE` in the local directory set by TOKENIZER_DIR."""
    return load_piece_model(
        spark,
        path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], PIECE_MODEL_FILE).absolute()}",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a k-nearest-neighbours vote over labelled documents."""
    docs = read_table(spark, source, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, source, "quality"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier documents, and hash the retained words."""
    cleaned = remove_repeated_spans(read_table(spark, source, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL; unmatched pages are allowed."""
    return classify_urls(
        read_table(spark, source, "pages"),
        RuleTrie(ALLOWED_URLS, BLOCKED_URLS),
        keep=["page_id"],
    )


def tokenized_documents(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and verify that they decode to the original text."""
    return encode(
        read_table(spark, source, "documents"),
        get_piece_model(spark, model_path),
        verify=True,
        keep=["doc_id"],
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a lexicon expanded from the labelled documents."""
    docs = read_table(spark, source, "documents")
    lexicon = fit_lexicon(docs, read_training_labels(spark, source, "toxic"))
    return score_toxicity(docs, lexicon, keep=["doc_id"]).select(
        "doc_id", held_out(), "score", "predicted", "n_hits"
    )


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_by_jaccard(read_table(spark, source, "documents"))


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages as WARC records, then read the archive back and return the record metadata."""
    target = target or new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, source, "pages"), target)
    return read_archive(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each document's words overlap with benchmark items, and which items match."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of at least 0.98, keeping the first per cluster."""
    return cluster_embeddings(read_table(spark, source, "embeddings"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


JOBS = {
    job.__name__: job
    for job in (
        quality_scores,
        toxicity_scores,
        url_verdicts,
        repeated_passages,
        deduplicated_lines,
        near_duplicate_documents,
        near_duplicate_vectors,
        benchmark_contamination,
        archived_pages,
        tokenized_documents,
    )
}
