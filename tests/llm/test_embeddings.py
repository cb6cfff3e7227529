from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starmart.llm import embeddings, tiles
from starmart.llm.embeddings import ProjectionQuantizer, PivotIndex, cluster_embeddings
from tests.llm.support import sorted_rows, brute_force_components, create_df

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosine):
    """For each input unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_full_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(3)
    originals = units(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            originals,
            random_vectors_at_cosine(rng, originals[:2000], 0.9801),
            random_vectors_at_cosine(rng, originals[2000:], 0.9799),
        ]
    )
    expected_links = (vectors @ vectors.T >= 0.98).sum(axis=1) - 1

    result_df = cluster_embeddings(
        create_df(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
            SCHEMA,
        )
    )

    actual_links = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() == expected_links.sum()


def test_full_recall_in_broad_cluster_with_many_pivots(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_MIN_PIVOTS", 2048)
    rng = np.random.default_rng(6)
    originals = units(rng.normal(size=(4500, 64)))
    originals[:1500] = random_vectors_at_cosine(
        rng, originals[[0] * 1500], np.sqrt(0.85)
    )
    vectors = np.vstack([originals, random_vectors_at_cosine(rng, originals, 0.9801)])
    expected_links = [int((vectors @ vector >= 0.98).sum()) - 1 for vector in vectors]

    result_df = cluster_embeddings(
        create_df(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
            SCHEMA,
        )
    )

    actual = result_df.toArrow().sort_by("vec_id")
    assert int(actual["n_links"].to_numpy().sum()) == sum(expected_links)
    assert actual["n_links"].to_pylist() == expected_links
    assert actual["component_id"].to_pylist() == [*range(len(originals))] * 2


def test_dense_clusters_duplicates_and_edge_cases_match_brute_force(
    strained, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 16)
    rng = np.random.default_rng(4)
    centres = units(rng.normal(size=(60, 32)))
    tight_cluster, loose_cluster = (
        random_vectors_at_cosine(rng, centres[[i] * 60], cosine)
        for i, cosine in ((0, 0.9999), (1, 0.9975))
    )
    vectors = np.vstack(
        [centres, tight_cluster, loose_cluster, centres[[2] * 40], centres[3:6] * 7]
    )
    labels = [int(i % 7 == 0) for i in range(len(vectors))]
    similarities = units(vectors) @ units(vectors).T
    expected = brute_force_components(
        range(len(vectors)),
        lambda a, b: labels[a] == labels[b] and similarities[a, b] >= 0.98,
    )

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ] * 2
    edge_cases = [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    edge_cases += [
        (2000, [1.0, 2.0], None),
        (2001, [1.0, 2.0], None),
        (2002, [1.0, 2.0, 0.0], 0),
    ]
    expected |= {vec_id: (vec_id, 0) for vec_id, _, _ in edge_cases} | {
        3000: (3000, 1),
        3001: (3000, 1),
        None: (None, 0),
    }
    edge_cases += [
        (3000, [1.0, 2.0], 0),
        (3000, [1.0, 2.0], 0),
        (3001, [1e200, 2e200], 0),
        (None, [1.0, 2.0], 0),
    ]
    vectors_df = create_df(
        strained,
        [*zip(range(len(vectors)), vectors.tolist(), labels), *edge_cases],
        SCHEMA,
    )

    result_df = cluster_embeddings(
        vectors_df.withColumns({"kept": lit("x"), "node": lit(1)})
    )

    assert sorted_rows(result_df) == sorted_rows(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in expected.items()
    )


@pytest.mark.parametrize("length", [2, 7, 64, 768])
def test_quantizer_has_no_false_negatives_at_threshold(length):
    rng = np.random.default_rng(length)
    pivots = units(rng.normal(size=(200, length)))
    # Worst-case pairs lie in the span of the pivots, where projection does not reduce distances.
    basis = np.linalg.qr(pivots[:2].T).Q.T
    angles = rng.uniform(0, 2 * np.pi, 200)
    coplanar = [
        np.column_stack([np.cos(theta), np.sin(theta)]) @ basis
        for theta in (angles, angles + np.arccos(0.98))
    ]
    vectors = np.vstack(
        [pivots, coplanar[0], random_vectors_at_cosine(rng, pivots, 0.98), coplanar[1]]
    )
    quantizer = ProjectionQuantizer(pivots, 0.98)

    candidate_mask = quantizer.may_link(
        np.array(quantizer.of(pa.array(vectors.tolist())).to_pylist())
    )

    assert candidate_mask.diagonal(400).all()
    assert length < 64 or candidate_mask[:200, :200].mean() < 0.01


def test_screen_keeps_exactly_the_entries_in_candidate_pairs():
    cases = [
        (0, 0, True, 0, False),
        (1, 1, True, 0, True),
        (1, 2, False, 5, True),
        (1, 3, False, 90, False),
        (1, 4, True, -90, False),
        (2, 5, True, 0, False),
        (2, 6, True, 0, False),
        (3, 7, False, 0, False),
        (3, 8, False, 0, False),
        (4, 9, True, 0, False),
        (4, 9, False, 0, False),
    ]
    space, node, hosts, coordinates, expected = map(list, zip(*cases))
    tile = pa.table(
        {
            "space": space,
            "node": node,
            "hosts": hosts,
            "outline": [[x] for x in coordinates],
        }
    )

    keep_mask = PivotIndex().screen(tile, ProjectionQuantizer(np.eye(4), 0.98))

    assert keep_mask.tolist() == expected


def test_links_are_counted_once_across_inverted_lists_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "_SCREENED_SIDE", 8)
    monkeypatch.setattr(embeddings, "_SCREENED_AT_ONCE", 3)
    vectors = units(np.random.default_rng(7).normal(size=(500, 4)))
    similarities = vectors @ vectors.T
    expected = brute_force_components(
        range(len(vectors)), lambda a, b: a % 2 == b % 2 and similarities[a, b] >= 0.8
    )
    vectors_df = create_df(
        spark,
        [
            (vec_id, vector, vec_id % 2)
            for vec_id, vector in enumerate(vectors.tolist())
        ],
        SCHEMA,
    )

    result_df = cluster_embeddings(vectors_df, threshold=0.8)

    assert sorted_rows(result_df) == sorted_rows(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (component_id, n_links) in expected.items()
    )


def test_empty_input(spark):
    assert cluster_embeddings(create_df(spark, [], SCHEMA)).collect() == []
