import random

import pytest
from pyspark.sql.functions import create_map, length, lit

import corpus_pipeline
from tests.llm.support import (
    ODD_DOCUMENTS,
    sorted_rows,
    apply_random_edits,
    create_df,
    prose,
)

RNG = random.Random(15)
CLEAN_TEXTS = [f"{prose(RNG, 200)}\n{prose(RNG, 10)}" for _ in range(30)] + [
    prose(RNG, 50_000)
]
ITEM, OWN_LINE = prose(RNG, 20), prose(RNG, 100)
INJECTED_TEXTS = {
    # Synthetic, deliberately corrupted text.
    **{100 + i: prose(RNG, 50).replace(" ", " ### | ") for i in range(20)},
    200: CLEAN_TEXTS[0],
    201: f"{OWN_LINE}\n{CLEAN_TEXTS[1].splitlines()[1]}",
    300: apply_random_edits(RNG, CLEAN_TEXTS[2], 2),
    400: f"{prose(RNG, 100)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = create_df(
        spark, [*enumerate(CLEAN_TEXTS), *INJECTED_TEXTS.items(), *ODD_DOCUMENTS]
    )
    conflicting_columns = dict.fromkeys(
        ["score", "n_removed", "component_id", "contaminated", "row"], lit("mine")
    )
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("bigint"),
        **conflicting_columns,
    }
    docs_df.withColumns(
        {**extra_columns, "tags": create_map(lit(1), lit(2))}
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id < 100)) for doc_id in range(120)]
    create_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder, tmp_path):
    tokenized_rows = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()

    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dropped_ids = {
        "quality": [*range(100, 120), 9001, 9002, 9003, None],
        "line_dedup": [200],
        "near_duplicates": [300, 9004, 9005],
        "decontamination": [400],
    }
    for stage, doc_ids in expected_dropped_ids.items():
        output_df = spark.read.parquet(f"{tmp_path}/{stage}")
        assert output_df.dtypes == input_df.dtypes
        assert sorted_rows(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id"))
        ) == sorted_rows(zip(doc_ids))
        input_df = output_df

    retained_by_id = {row.doc_id: row for row in output_df.collect()}
    assert [
        retained_by_id[doc_id].text for doc_id in [*range(len(CLEAN_TEXTS)), 201]
    ] == [*CLEAN_TEXTS, OWN_LINE]
    assert all(
        row[2:] == (None, len(row.text), *["mine"] * 5, {1: 2})
        for row in retained_by_id.values()
    )
    assert sorted_rows(
        (row.doc_id, row.round_trip) for row in tokenized_rows
    ) == sorted_rows(output_df.select("doc_id", lit(True)))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, folder, stage):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert dict(corpus_pipeline.STAGES)[stage](spark, empty_df, folder).collect() == []
