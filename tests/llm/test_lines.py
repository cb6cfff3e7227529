import random
from collections import defaultdict
from os.path import commonprefix

from pyspark.sql.functions import lit

import corpus_pipeline
from starmart.llm import jobs, suffixes
from starmart.llm.lines import remove_repeated_lines, find_repeated_line_runs
from tests.llm.support import (
    ODD_DOCUMENTS,
    sorted_rows,
    deduplicate_by_id,
    create_df,
    prose,
)


def non_blank_lines(text):
    return [
        (line_no, line.strip())
        for line_no, line in enumerate((text or "").split("\n"))
        if line.strip()
    ]


def brute_force(docs, min_lines, min_chars):
    seen_suffixes, runs = defaultdict(list), []
    for doc_id, text in deduplicate_by_id(docs).items():
        numbered_lines, max_stop = non_blank_lines(text), 0
        lines = [line for _, line in numbered_lines]
        for start, line in enumerate(lines):
            length = max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes[line]
                ),
                default=0,
            )
            stop = start + length
            if (
                stop > max_stop
                and length >= min_lines
                and sum(map(len, lines[start:stop])) >= min_chars
            ):
                runs.append(
                    (
                        doc_id,
                        numbered_lines[start][0],
                        numbered_lines[stop - 1][0],
                        length,
                    )
                )
            max_stop = max(max_stop, stop)
            seen_suffixes[line].append(lines[start:])
    return runs


def test_maximal_runs_match_brute_force_across_small_blocks(strained, monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK_ENTRIES", 7)
    monkeypatch.setattr(suffixes, "_BLOCKS_MERGED", 12)
    rng = random.Random(5)
    choices = ["a", "bb", "  bb\r", "ccc", ""]
    texts = [
        "\n".join(rng.choices([*choices, prose(rng, 2)], k=rng.randrange(1, 16)))
        for _ in range(120)
    ]
    texts += [texts[0]] * 30 + ["a\n" * 8]
    rng.shuffle(texts)
    docs = [*enumerate(texts, -3), *ODD_DOCUMENTS]

    runs = find_repeated_line_runs(
        create_df(strained, docs), min_lines=2, min_chars=5
    ).collect()

    assert sorted_rows(run[:4] for run in runs) == sorted_rows(brute_force(docs, 2, 5))
    lines_by_id = {
        doc_id: non_blank_lines(text)
        for doc_id, text in deduplicate_by_id(docs).items()
    }
    for run in runs:
        repeated_lines = [
            line
            for line_no, line in lines_by_id[run.doc_id]
            if run.first_line <= line_no <= run.last_line
        ]
        assert run.source_id <= run.doc_id
        assert "\n".join(repeated_lines) in "\n".join(
            line for _, line in lines_by_id[run.source_id]
        )


def test_removes_repeated_lines_and_preserves_rows_and_columns(spark):
    notice = "This notice is long enough to count as a run on its own."
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, f"{notice}\nend\n}}", f"{notice}\nend\n}}"),
        (2, f"own start\n {notice}\n\nend\nown end\n", "own start\nown end\n"),
        (3, "short repeats go\n}", "short repeats go"),
        (4, long_text, long_text),
        (5, long_text, ""),
        (6, f"z\n{notice}", "z"),
        (6, f"z\n{notice}", "z"),
        (6, "a\nb", "a\nb"),
        (None, notice, notice),
        *((doc_id, text, text) for doc_id, text in ODD_DOCUMENTS),
    ]
    extra_columns = {"runs": lit("mine"), "a.b": lit(1), "n_removed": lit("replaced")}
    docs_df = create_df(spark, [row[:2] for row in cases]).withColumns(extra_columns)

    result_df = remove_repeated_lines(docs_df)

    assert result_df.columns == [
        "doc_id",
        "text",
        "runs",
        "a.b",
        "n_lines",
        "n_removed",
    ]
    rows = result_df.collect()
    assert sorted_rows(row[:4] for row in rows) == sorted_rows(
        (doc_id, expected_text, "mine", 1) for doc_id, _, expected_text in cases
    )
    line_counts = {row.doc_id: row[4:] for row in rows if row.n_removed}
    assert line_counts == {2: (6, 3), 3: (2, 1), 5: (20_000, 20_000), 6: (2, 1)}


def test_short_boilerplate_line_is_kept_only_in_first_document(spark, tmp_path):
    # Synthetic 30-character boilerplate notice.
    notice = "All rights kept by the author."
    docs_df = create_df(
        spark,
        [(doc_id, f"start {doc_id}\n{notice}\nend {doc_id}") for doc_id in range(300)],
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = [(0, f"start 0\n{notice}\nend 0")]
    expected += [(doc_id, f"start {doc_id}\nend {doc_id}") for doc_id in range(1, 300)]

    job_output_df = jobs.deduplicated_lines(spark, str(tmp_path))
    assert sorted_rows(job_output_df.select("doc_id", "text")) == sorted_rows(expected)
    assert sorted_rows(
        corpus_pipeline.delete_repeated_lines(spark, docs_df, str(tmp_path))
    ) == sorted_rows(expected)
