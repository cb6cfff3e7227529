import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from starmart.llm import shards
from starmart.llm.substrings import (
    _hash_word_ranges,
    _verify_and_remove_spans,
    remove_repeated_spans,
)
from starmart.llm.words import TokenizedTexts
from tests.llm.support import (
    ODD_DOCUMENTS,
    sorted_rows,
    deduplicate_by_id,
    apply_random_edits,
    create_df,
    prose,
    split_words,
)


def expected_retained_words(docs, window):
    seen_ngrams, rows = set(), []
    for doc_id, text in deduplicate_by_id(docs).items():
        words = split_words(text)
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
        seen_ngrams.update(ngrams)
    return rows + [
        (None, len(split_words(text)), 0, split_words(text))
        for doc_id, text in docs
        if doc_id is None
    ]


def test_span_removal_matches_brute_force_with_multi_stage_shuffle(
    strained, monkeypatch
):
    monkeypatch.setattr(shards, "SHARD_BYTES", 100_000)
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 4)
    rng = random.Random(1)
    passage = prose(rng, 60)
    long_text = prose(rng, 60_000)
    texts = [
        f"{prose(rng, 9)}\n{apply_random_edits(rng, passage, i % 3)}\t{prose(rng, 5)}"
        for i in range(90)
    ]
    texts += [prose(rng, 300, vocabulary=2) for _ in range(20)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        "la " * 500,
        "la " * 12,
        "la  " * 13,
        passage.upper(),
    ]
    texts += [" ".join([prose(rng, 20)] * 3), "x" * 100_000]
    rng.shuffle(texts)
    docs = [*enumerate(texts, -20), *ODD_DOCUMENTS, (None, passage)]

    rows = remove_repeated_spans(
        create_df(strained, docs).withColumns({"shard": lit(1), "spans": lit("x")})
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(expected_retained_words(docs, 13))
    words_by_id = {
        doc_id: split_words(text) for doc_id, text in deduplicate_by_id(docs).items()
    }
    for row in rows:
        assert row.n_removed or (row.doc_id, row.text) in docs
        assert (
            len(
                {
                    span.start + offset
                    for span in row.spans
                    for offset in range(span.length)
                }
            )
            == row.n_removed
        )
        for start, length, source_id, source_start in row.spans:
            assert source_id < row.doc_id
            assert (
                words_by_id[row.doc_id][start : start + length]
                == words_by_id[source_id][source_start : source_start + length]
            )


def test_candidate_span_is_not_removed_on_digest_mismatch():
    (digest,) = _hash_word_ranges(
        TokenizedTexts(pa.array(["b c d"])), np.array([0]), np.array([3])
    ).to_pylist()
    candidate_span = {
        "start": 1,
        "edges": 2,
        "source_id": 0,
        "source_start": 0,
        "digest": digest,
    }
    _, n_removed, texts, _ = _verify_and_remove_spans(
        pa.array(["a\nb  c\td e", "a b x d e"]),
        pa.array([[candidate_span]] * 2),
        window=2,
    )
    assert n_removed.tolist() == [3, 0]
    assert texts.to_pylist() == ["a\ne", "a b x d e"]


def test_empty_input(spark):
    assert remove_repeated_spans(create_df(spark, [])).collect() == []
