import random

import pytest
from pyspark.sql.functions import lit

from starmart.llm import tiles
from starmart.llm.jaccard import cluster_by_jaccard
from tests.llm.support import (
    ODD_DOCUMENTS,
    ascii_lower,
    sorted_rows,
    deduplicate_by_id,
    brute_force_components,
    apply_random_edits,
    create_df,
    prose,
    split_words,
)


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(docs):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in deduplicate_by_id(docs).items()
    }

    def is_near_duplicate(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    rows_with_id = [
        (doc_id, len(shingle_sets[doc_id]), *component_and_degree)
        for doc_id, component_and_degree in brute_force_components(
            shingle_sets, is_near_duplicate
        ).items()
    ]
    return rows_with_id + [
        (None, None, None, 0) for doc_id, _ in docs if doc_id is None
    ]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 80)
    long_text = prose(rng, 40_000)
    chain_words = prose(rng, 200).split()
    texts = [apply_random_edits(rng, base_text, i % 9) for i in range(150)]
    texts += [f"{boilerplate} {prose(rng, i % 25)}" for i in range(75)]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [prose(rng, rng.randrange(1, 70), vocabulary=2) for _ in range(80)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 500),
        "Two Words",
        "two\n\nwords",
        "TWO wÖrds",
        "two wörds",
    ]
    texts += ["a b c d e f"] * 40
    # A Jaccard similarity of 3/4 is exactly at the threshold; 2/3 is below it.
    texts += ["p q r s t u v w", "p q r s t u v", "g h i j k l m", "g h i j k l"]
    rng.shuffle(texts)
    return [*enumerate(texts, -7), *ODD_DOCUMENTS]


def test_components_match_brute_force_when_large_clusters_are_resolved_first(
    strained, docs, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 8)
    conflicting_columns_df = create_df(strained, docs).withColumns(
        {"component_id": lit("x"), "size": lit(1)}
    )
    assert sorted_rows(cluster_by_jaccard(conflicting_columns_df)) == sorted_rows(
        row[:3] for row in brute_force(docs)
    )


def test_link_counts_match_brute_force(spark, docs, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 4)
    assert sorted_rows(
        cluster_by_jaccard(create_df(spark, docs), count_links=True)
    ) == sorted_rows(brute_force(docs))


def test_candidate_pairs_exclude_blocks_with_same_core(spark):
    postings_df = create_df(
        spark,
        [(7, 1, 5), (7, 2, 5), (7, 3, None), (8, 4, None)],
        "key int, block int, core int",
    )
    pairs_df = tiles.find_candidate_block_pairs(
        postings_df, postings_df, ["key"]
    ).select("block", "other_block")
    assert sorted_rows(pairs_df) == [(1, 3), (2, 3), (3, 1), (3, 2)]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        cluster_by_jaccard(create_df(spark, []), threshold=0)
