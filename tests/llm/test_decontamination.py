import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.llm.decontamination import SuffixArray, decontaminate, find_contamination
from tests.llm.support import (
    ODD_DOCUMENTS,
    ascii_lower,
    sorted_rows,
    apply_random_edits,
    create_df,
    prose,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(doc_id, text, items):
    ngram_index = {}
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        for start in range(max(len(item) - 12, 1)):
            ngram_index.setdefault(tuple(item[start : start + 13]), set()).add(item_id)
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_suffix_array_is_sorted():
    tokens = np.append(
        np.random.default_rng(13).choice(4, 3000, p=[0.02, 0.8, 0.1, 0.08]), 0
    )
    text = bytes(tokens.tolist())
    suffixes = [
        text[start : text.index(0, start)] for start in SuffixArray(tokens).starts
    ]
    assert suffixes == sorted(
        text[start : text.index(0, start)] for start in np.flatnonzero(tokens)
    )


@pytest.mark.parametrize("block_bytes", [1 << 23, 700])
def test_contamination_matches_brute_force_and_spans_are_maximal(strained, block_bytes):
    rng = random.Random(14)
    passages = [
        prose(rng, 40),
        prose(rng, 13),
        prose(rng, 60, vocabulary=2),
        "la " * 30,
        "Short, ITEM!",
        "Ünique",
    ]
    items = [
        *enumerate(passages),
        (0, passages[0]),
        (10, passages[0]),
        (None, "no id"),
        (11, None),
        (12, " ?! "),
    ]
    texts = [
        f"{prose(rng, rng.randrange(600))} {apply_random_edits(rng, passages[0], i % 4)}"
        for i in range(40)
    ]
    texts += [prose(rng, 400, vocabulary=2) for _ in range(10)] + [
        f"{prose(rng, 100_000)} {passages[1]}"
    ]
    texts += ["la " * 12, "LA-" * 100, "a short\nitem", "ünique", "No id"]
    texts += [f"{'x ' * size}Ünique" for size in (19, 20)]
    docs = [*enumerate(texts), *ODD_DOCUMENTS, (None, passages[1])]

    rows = find_contamination(
        create_df(strained, docs).withColumn("matches", lit(1)),
        create_df(strained, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    ).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_contamination(*doc, items) for doc in docs
    )
    for row in rows:
        for start, length, item_id, item_start in row.matches:
            doc_window = ["^", *tokenize(row.text), "$"][start : start + length + 2]
            item_window = ["<", *tokenize(dict(items)[item_id]), ">"][
                item_start : item_start + length + 2
            ]
            assert [a == b for a, b in zip(doc_window, item_window)] == [
                False,
                *[True] * length,
                False,
            ]


def test_decontaminate_preserves_clean_rows_and_columns(spark):
    docs_df = create_df(spark, [(1, "the test item"), (2, "other words")]).withColumn(
        "contaminated", lit("mine")
    )
    benchmark_df = create_df(spark, [(1, "test item")], ITEM_SCHEMA)
    assert sorted_rows(decontaminate(docs_df, benchmark_df)) == [
        (2, "other words", "mine")
    ]
    assert sorted_rows(decontaminate(docs_df, benchmark_df.limit(0))) == sorted_rows(
        docs_df
    )
    assert decontaminate(docs_df.limit(0), benchmark_df).collect() == []
