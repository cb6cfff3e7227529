import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.llm.quality import fit_quality_model, score_quality, count_terms
from tests.llm.support import ODD_DOCUMENTS, sorted_rows, create_df, prose

LABEL_SCHEMA = "doc_id bigint, label int"


def junk(rng, words):
    """Generate synthetic, deliberately corrupted text."""
    return prose(rng, words).replace(" ", " ### | ")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    docs = [
        (doc_id, (prose if doc_id % 3 else junk)(rng, rng.randrange(5, 80)))
        for doc_id in range(90)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    labels += [(1, 1), (2, 0), (9001, 1), (9004, None), (None, 1)]
    return fit_quality_model(
        create_df(spark, docs * 2 + ODD_DOCUMENTS),
        create_df(spark, labels, LABEL_SCHEMA),
    )


def test_fit_ignores_duplicate_conflicting_and_empty_examples(model):
    assert len(model.labels) == 89


def test_scores_match_brute_force_weighted_knn(spark, model):
    rng = random.Random(8)
    texts = [f"{prose(rng, 300 - size)} {junk(rng, size)}" for size in range(1, 300)]
    similarities = model.embed(count_terms(pa.array(texts))) @ model.vectors.T
    nearest = np.argsort(-similarities)[:, :40]
    expected = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, axis=1).clip(0),
    )

    scored = (
        score_quality(create_df(spark, list(enumerate(texts))), model, neighbours=40)
        .toArrow()
        .sort_by("doc_id")
    )

    assert scored["score"].to_pylist() == pytest.approx(expected)
    assert scored["predicted"].to_pylist() == (expected >= 0.3).tolist()
    assert 0 < expected.min() < 0.3 < 0.9 < expected.max()


def test_score_includes_all_tied_neighbours(spark):
    docs_df = create_df(spark, [(doc_id, "same words here") for doc_id in range(4)])
    tied_model = fit_quality_model(
        docs_df, create_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)
    )
    assert tied_model.score(
        pa.array(["same words here"]), neighbours=1
    ) == pytest.approx([0.25])


def test_scores_edge_cases_and_long_text_with_corrupted_tail(spark, model):
    rng = random.Random(9)
    docs = [*ODD_DOCUMENTS, (1, f"{prose(rng, 1000)} {junk(rng, 200_000)}")]
    scored = score_quality(
        create_df(spark, docs).withColumn("score", lit("old")), model
    ).collect()
    assert sorted_rows(row[:2] for row in scored) == sorted_rows(docs)
    assert all(0 <= row.score <= 1 for row in scored)
    assert {row.score for row in scored if row.doc_id in (1, 9001, 9002, 9003)} == {0}


def test_model_without_training_data_accepts_any_text_with_words(spark):
    empty_model = fit_quality_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert sorted_rows(
        score_quality(
            create_df(spark, [(1, "words"), (2, "")]), empty_model, keep=["doc_id"]
        )
    ) == [(1, 0.5, 1), (2, 0, 0)]
    assert score_quality(create_df(spark, []), empty_model).collect() == []
