"""Validate jobs on the sample tables against reference SQL where available, otherwise brute force or held-out labels."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.crosscheck import get_crosscheck_sql
from starmart.llm import jobs
from starmart.llm.__main__ import main
from tests.support import assert_tables_equal

WITH_SQL = [
    jobs.repeated_passages,
    jobs.url_verdicts,
    jobs.near_duplicate_documents,
    jobs.archived_pages,
    jobs.benchmark_contamination,
]


@pytest.mark.parametrize("job", WITH_SQL)
def test_job_matches_reference_sql(spark, medium_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(get_crosscheck_sql(job)))
    assert_tables_equal(job(spark, medium_dir).toArrow(), expected)


# About 1 in 16 toxic documents in the sample is so corrupted that no toxic term remains.
@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [(jobs.quality_scores, "quality", 0.99), (jobs.toxicity_scores, "toxic", 0.9)],
)
def test_per_class_recall_on_held_out_documents(
    spark, large_dir, job, label, least_recall
):
    scores = job(spark, large_dir).toArrow().to_pandas()
    assert len(scores) == jobs.read_table(spark, large_dir, "documents").count()
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        jobs.read_table(spark, large_dir, "labels").toArrow().to_pandas()
    )
    training_ids = (
        jobs.read_training_labels(spark, large_dir, label)
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert not held_out.doc_id.isin(training_ids).any()
    recall = (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    assert recall[0] >= 0.99
    assert recall[1] >= least_recall


def test_near_duplicate_vector_recall_against_brute_force(spark, large_dir, tmp_path):
    """The sample has no near duplicates, so add a noisy copy of each vector, with similarities straddling the threshold."""
    sample = jobs.read_table(spark, large_dir, "embeddings").toArrow()
    originals = np.array(sample["embedding"].to_pylist())
    labels = np.tile(sample["label"].to_numpy(), 2)
    noise = np.random.default_rng(5).normal(
        scale=0.2 * originals.std(), size=originals.shape
    )
    vectors = np.vstack([originals, originals + noise])
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": vectors.tolist(),
            "label": labels,
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_links = np.array(
        [
            (unit_vectors[labels == label] @ vector >= 0.98).sum() - 1
            for vector, label in zip(unit_vectors, labels)
        ]
    )

    actual_links = (
        jobs.near_duplicate_vectors(spark, str(tmp_path))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )

    assert (actual_links <= expected_links).all()
    assert actual_links.sum() >= 0.99 * expected_links.sum() > 0


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(
        ["tokenized_documents", "--source", small_dir, "--output", f"{tmp_path}/tokens"]
    )
    round_trip_df = spark.read.parquet(f"{tmp_path}/tokens").where("round_trip")
    assert (
        round_trip_df.count() == jobs.read_table(spark, small_dir, "documents").count()
    )
