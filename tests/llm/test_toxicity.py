"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic test data."""

import random
from math import sqrt

import pytest
from pyspark.sql.functions import lit

from starmart.llm.folding import TextNormalizer
from starmart.llm.toxicity import ENGLISH_INSULTS, Lexicon, fit_lexicon, score_toxicity
from tests.llm.support import ODD_DOCUMENTS, sorted_rows, create_df, prose

LABEL_SCHEMA = "doc_id bigint, label int"


def test_normalizes_obfuscations_without_mapping_numbers_or_punctuation_to_letters():
    normalizer = TextNormalizer()
    obfuscated = [
        "IDIOT",
        "1d10t",
        "іdіоt",
        "id\u200biot",
        "ＩＤＩＯＴ",
        "id!0t!!",
        "@idiot,",
        "idiot$$$",
    ]
    assert set(normalizer(obfuscated)) == {" idiot "}
    assert normalizer(["R\u00c9", "re\u0301"]) == [" r\u00e9 "] * 2
    assert normalizer(["455 + $5\n\x00a$$", None, "", "...", "梦"]) == [
        " 455 5 ass ",
        " ",
        " ",
        " ",
        " 梦 ",
    ]


def test_score_applies_weights_word_boundaries_exceptions_and_length_normalization(
    spark,
):
    lexicon = Lexicon(
        {"trash": 0.5, "idiot*": 1.0, "idiots": 0.2, "shut up": 0.25},
        ["trash can"],
        midpoint=0.3,
    )
    cases = [
        ("you 1d10ts", 2, 1.2 / sqrt(2)),
        ("trash TRASH", 2, 1 / sqrt(2)),
        ("trash, in the trash\ncan", 1, 0.5 / sqrt(5)),
        ("trash cannot", 1, 0.5 / sqrt(2)),
        ("shut... up", 1, 0.25 / sqrt(2)),
        ("trashy antiidiot", 0, 0),
        ("word " * 249_999 + "idiot", 1, 1 / 500),
        *((text, 0, 0) for _, text in ODD_DOCUMENTS),
    ]
    docs_df = create_df(
        spark, [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    )

    scored = sorted(
        score_toxicity(docs_df.withColumn("density", lit("old")), lexicon)
        .drop("text")
        .collect()
    )

    expected = [
        (hits, density, density / (density + 0.3), int(density >= 0.3))
        for _, hits, density in cases
    ]
    assert [row[1:] for row in scored] == [pytest.approx(row) for row in expected]


def test_fit_learns_stem_and_downweights_seed_term_in_clean_texts(spark):
    rng = random.Random(10)
    toxic_texts = [
        f"{prose(rng, 50, 30)} grobn{vowel}{consonant}"
        for vowel in "aeouy"
        for consonant in "mrstxz"
    ]
    docs = list(
        enumerate(
            [*toxic_texts, *(f"{prose(rng, 50, 30)} grobe jerk" for _ in range(200))]
        )
    )
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id, _ in docs] + [
        (9001, 1),
        (9004, None),
        (None, 1),
    ]

    lexicon = fit_lexicon(
        create_df(spark, docs * 2 + ODD_DOCUMENTS),
        create_df(spark, labels * 2, LABEL_SCHEMA),
    )

    assert lexicon.weights.keys() - ENGLISH_INSULTS.weights.keys() == {"grobn*"}
    unseen_df = create_df(
        spark, [(1, f"{prose(rng, 50)} GR0BNIK"), (2, f"{prose(rng, 50)} jerk")]
    )
    assert sorted_rows(score_toxicity(unseen_df).select("doc_id", "predicted")) == [
        (1, 0),
        (2, 1),
    ]
    assert sorted_rows(
        score_toxicity(unseen_df, lexicon).select("doc_id", "predicted")
    ) == [(1, 1), (2, 0)]


def test_handles_empty_training_data_input_and_lexicon(spark):
    assert (
        fit_lexicon(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
        == ENGLISH_INSULTS
    )
    assert score_toxicity(create_df(spark, [])).collect() == []
    assert (
        score_toxicity(create_df(spark, [(None, "idiot")]), Lexicon({})).first().score
        == 0
    )
