"""Convert raw documents to training tokens in five stages built on `starmart.llm`.

Each stage takes the Spark session, the previous stage's output and the source directory, which also
contains `labels` and `benchmark`. Texts are processed in full, regardless of length. All stages except
the last preserve their input columns, including nulls and extra columns, even if the names collide
with those an operator uses. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from starmart.llm.decontamination import decontaminate
from starmart.llm.frames import transform_with_passthrough
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.jobs import get_piece_model, read_table, read_training_labels
from starmart.llm.lines import remove_repeated_lines
from starmart.llm.pieces import encode
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.storage.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.3, including those whose text is null or has no words.

    Each row is scored on its text alone, including duplicate rows and rows with null IDs.
    If there are no training labels, every text that contains words is kept.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return transform_with_passthrough(
        docs, ["text"], lambda df: score_quality(df, model).filter("predicted = 1")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences, drop rows left blank as a result, and update `n_chars` if present.

    Each sequence is kept in the document with the smallest ID. Rows with null or empty text or a
    null ID pass through unchanged, and duplicate rows receive the same edits.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        is_unchanged = col("n_removed") == 0
        deduplicated_df = remove_repeated_lines(df).filter(
            is_unchanged | col("text").rlike(r"\S")
        )
        if "n_chars" not in df.columns:
            return deduplicated_df
        return deduplicated_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )

    return transform_with_passthrough(
        docs, ["doc_id", "text", "n_chars"], deduplicate_lines
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Among rows with the same ID, the one whose text sorts last is kept. Rows with null or empty text
    or a null ID are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows in which at least 5% of the words come from benchmark items.

    Each row is evaluated on its text alone, including duplicate rows and rows with null IDs.
    Rows with null or empty text are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and `round_trip` for every row, including duplicates and null IDs.

    `token_ids` is null for null text and empty for empty text.
    """
    return encode(docs, get_piece_model(spark), verify=True, keep=["doc_id"])


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the tokenized output.

    Each stage writes to a new directory, `<target>/<stage>`. By default, `target` is under the
    session's shared scratch directory.
    """
    target = target or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
