"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    collect_list,
    lag,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.frames import (
    add_ordered_id,
    named,
    deduplicate_by_key,
    store,
    with_arrow_columns,
)
from starmart.llm.suffixes import find_longest_previous_matches
from starmart.operators.joins import lookup_join_by_keys
from starmart.operators.skew import estimate_salt_counts, salted_join
from starmart.storage.scratch import release_materialized

_WHITESPACE_CHARS = " \t\v\f\r"


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Find the maximal runs of lines that also occur under a smaller `doc_id` or earlier in the same text.

    Lines are split on line feeds and trimmed before comparison; blank lines are skipped.
    By default every run is reported, even a single "}"; set `min_lines` and `min_chars` to filter
    out shorter runs. Each row has `doc_id`, the zero-based `first_line` and `last_line`,
    `n_lines` (excluding blank lines), the `source_id` of an earlier occurrence, and the
    document's `text_hash`. For duplicate ids, only the greatest text is searched.
    """
    symbols = _encode_repeated_lines(
        deduplicate_by_key(docs, "doc_id", "text").filter(col("doc_id").isNotNull())
    )
    prev_length = lag("length", default=0).over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    matches = find_longest_previous_matches(symbols).withColumn("before", prev_length)
    maximal_matches = matches.filter(
        (col("length") >= col("before")) & (col("length") >= max(min_lines, 1))
    )
    run_ends = symbols.select(
        "doc_id",
        col("position").alias("end"),
        struct("line", "chars_so_far").alias("last"),
    )
    runs = maximal_matches.withColumn("end", col("position") + col("length") - 1).join(
        run_ends, ["doc_id", "end"]
    )
    return runs.filter(
        col("last.chars_so_far") - col("chars_so_far") + col("chars") >= min_chars
    ).select(
        "doc_id",
        col("line").alias("first_line"),
        col("last.line").alias("last_line"),
        col("length").alias("n_lines"),
        "source_id",
        "text_hash",
    )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 0
) -> DataFrame:
    """Remove the runs found by `find_repeated_line_runs` from `text`, including blank lines within them.

    Runs are detected on the original input, and the first occurrence of a line is always retained. All rows
    and columns are returned, plus `n_lines` and `n_removed`, which overwrite existing columns of those names.

    Null texts stay null and, like empty texts, have zero lines; text length is unlimited. Rows with a null id
    are not compared. Rows with the same id and text count as one document and get the same edits; if
    an id has several texts, only the greatest is edited. Empty input gives empty output.
    """
    runs_by_doc = find_repeated_line_runs(docs, min_lines, min_chars).groupBy(
        "doc_id", "text_hash"
    )
    edits = store(
        runs_by_doc.agg(
            sort_array(collect_list(array("first_line", "last_line"))).alias("runs")
        )
    )

    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("text", "n_lines", "n_removed")
    ]
    df = docs.select(
        "doc_id", "text", struct(*map(named, passthrough_cols)).alias("row")
    )
    df = salted_join(df, edits, "doc_id", estimate_salt_counts(docs, "doc_id"), "left")
    df = df.withColumn("runs", when(xxhash64("text") == col("text_hash"), col("runs")))
    edited = with_arrow_columns(
        df,
        ["text", "runs"],
        _delete_lines,
        "text string, n_lines bigint, n_removed bigint",
        ["row"],
    )
    output_cols = [
        name for name in docs.columns if name.lower() not in ("n_lines", "n_removed")
    ]
    return edited.select("row.*", "text", "n_lines", "n_removed").select(
        *map(named, output_cols), "n_lines", "n_removed"
    )


def _encode_repeated_lines(docs: DataFrame) -> DataFrame:
    """Encode documents as sequences of line ids. A unique line cannot match, so it gets no id and ends a sequence."""
    trimmed_lines = transform(
        split("text", "\n"),
        lambda line, line_number: struct(
            btrim(line, lit(_WHITESPACE_CHARS)).alias("content"),
            line_number.alias("line"),
        ),
    )
    non_blank_lines = posexplode(
        F.filter(trimmed_lines, lambda line: line["content"] != "")
    )
    lines = docs.withColumn("text_hash", xxhash64("text")).select(
        "doc_id", "text_hash", non_blank_lines
    )
    lines = store(
        lines.select(
            "doc_id",
            "text_hash",
            col("pos").cast("bigint").alias("position"),
            "col.line",
            length("col.content").alias("chars"),
            unhex(substring(sha2("col.content", 256), 1, 32)).alias("digest"),
        )
    )
    repeated_digests = store(
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    line_ids = store(add_ordered_id(repeated_digests, "symbol", "digest"))

    doc_window = Window.partitionBy("doc_id").orderBy("position")
    symbols = lookup_join_by_keys(lines, line_ids, ["digest"]).withColumns(
        {
            "sequence": col("position") - row_number().over(doc_window),
            "chars_so_far": F.sum("chars").over(doc_window),
        }
    )
    suffix_length = (
        F.max("position").over(Window.partitionBy("doc_id", "sequence"))
        - col("position")
        + 1
    )
    symbols = store(
        symbols.withColumn("remaining", suffix_length).drop("digest", "sequence")
    )
    release_materialized(lines, repeated_digests, line_ids)
    return symbols


def _delete_lines(texts: pa.Array, edits: pa.ListArray) -> list[pa.Array]:
    results = []
    for text, runs in zip(texts.to_pylist(), edits.to_pylist()):
        lines = text.split("\n") if text else []
        retained_lines = []
        cursor = 0
        for first_line, last_line in runs or ():
            retained_lines += lines[cursor:first_line]
            cursor = max(cursor, last_line + 1)
        retained_lines += lines[cursor:]
        results.append(
            (
                "\n".join(retained_lines) if runs else text,
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return [
        pa.array(column, dtype)
        for column, dtype in zip(zip(*results), (pa.string(), pa.int64(), pa.int64()))
    ]
