"""Cross-document substring deduplication using a compacted word-level De Bruijn graph.

Each window of k words is an edge, and each document is a path. A repeated edge is identified by its source:
the document and position of its first occurrence. Later documents form walks over these edges. The graph
branches wherever a walk starts or ends, and the paths between these junctions are compacted into unitigs.
Each unitig's source digest is computed once, regardless of how many documents contain it.
"""

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
)

from starmart.llm.arrays import (
    range_coverage_mask,
    find_key_indices,
    to_list_array,
    to_struct_array,
    runs,
    strings,
)
from starmart.llm.frames import deduplicate_by_key, store, with_arrow_columns
from starmart.llm.shards import (
    BLOCKS,
    Shards,
    to_block_table,
    unpack_sorted_responses,
    unpack_blocks,
)
from starmart.llm.words import TokenizedTexts
from starmart.operators.joins import lookup_join_by_keys
from starmart.operators.skew import salted_join
from starmart.storage.scratch import release_materialized

_WALKS_SCHEMA = (
    "doc_id bigint, start bigint, edges bigint, source_id bigint, source_start bigint"
)
_SPAN_TYPE = (
    "struct<start bigint, length bigint, source_id bigint, source_start bigint>"
)

# Walks are joined to unitigs in buckets of this many source positions to bound the size of each joined row.
_POSITION_BUCKET_SIZE = 256


def remove_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and repeats within a single document are kept. Returns one row per document with
    `doc_id`, `n_words`, `n_removed`, `text` (without the removed words and their trailing whitespace) and
    `spans` (each removed span's `start` and `length` in words, plus its `source_id` and `source_start`).

    Edges are 64-bit hashes. A span is removed only if its BLAKE2 digest matches that of its source, so an
    edge collision cannot cause a false removal; at worst, the colliding window is missed.

    Null texts and texts shorter than a window are unchanged, and there is no length limit. Rows are
    deduplicated by ID, keeping the greatest text. Rows with a null ID are never compared.
    Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_by_key(docs, "doc_id", "text")
    walks = _find_repeated_walks(docs, window)
    unitigs = store(_with_source_digests(_build_unitigs(walks), docs, window))
    candidates = store(_build_candidate_matches(walks, unitigs))
    release_materialized(walks, unitigs)
    schema = f"n_words bigint, n_removed bigint, text string, spans array<{_SPAN_TYPE}>"
    joined = salted_join(docs, candidates, "doc_id", hot={}, how="left")
    return with_arrow_columns(
        joined,
        ["text", "claims"],
        partial(_verify_and_remove_spans, window=window),
        schema,
        ["doc_id"],
    )


def _find_repeated_walks(docs: DataFrame, window: int) -> DataFrame:
    """Find the maximal runs of edges in each document that match consecutive edges of an earlier document."""

    def count_edges(shard: pa.Table) -> np.ndarray:
        edges = np.sort(TokenizedTexts(shard["text"]).windows(window)[1])
        starts, counts = runs(edges)
        return np.stack([edges[starts], counts])

    def locate_repeated_edges(
        group_key: tuple, shard: pa.Table, repeated_edges: pa.Table
    ) -> pa.Table:
        words = TokenizedTexts(shard["text"])
        starts, edges = words.windows(window)
        is_repeated = (
            find_key_indices(unpack_sorted_responses(repeated_edges, 1)[0], edges) >= 0
        )
        text_idx = words.text[starts[is_repeated]]
        occurrences = [
            edges[is_repeated],
            shard["doc_id"].to_numpy()[text_idx],
            starts[is_repeated] - words.bounds[text_idx],
        ]
        return to_block_table([group_key[0].as_py()], [np.stack(occurrences)])

    def find_first_in_shard(blocks: pa.Table) -> np.ndarray:
        occurrences = unpack_blocks(blocks, 3)
        occurrences = occurrences[:, np.argsort(occurrences[0])]
        starts, _ = runs(occurrences[0])
        return np.vstack(
            [
                occurrences[0, starts],
                _find_first_occurrences(occurrences[1:], starts)[1],
            ]
        )

    def build_walks(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        occurrences = unpack_blocks(blocks, 3)
        sources = unpack_sorted_responses(responses, 2)
        matches = np.vstack(
            [occurrences[1:], sources[1:, find_key_indices(sources[0], occurrences[0])]]
        )
        doc_id, start, source_id, source_start = matches[:, matches[0] > matches[2]]
        row_idx = np.arange(len(doc_id))
        run_starts, edge_counts = runs(
            doc_id, source_id, start - row_idx, source_start - row_idx
        )
        columns = {
            "doc_id": doc_id,
            "start": start,
            "source_id": source_id,
            "source_start": source_start,
        }
        return pa.table(
            {name: column[run_starts] for name, column in columns.items()}
            | {"edges": edge_counts}
        )

    shards = Shards.sized_for(docs)
    repeated_edges = shards.repeated_keys(docs, count_edges)
    occurrences = store(
        shards.group(docs)
        .cogroup(repeated_edges.groupBy("shard"))
        .applyInArrow(locate_repeated_edges, BLOCKS)
    )
    sources = shards.ask(
        occurrences.groupBy("shard"),
        find_first_in_shard,
        _find_first_occurrences,
        values=2,
    )
    walks = store(
        occurrences.groupBy("shard")
        .cogroup(sources.groupBy("shard"))
        .applyInArrow(build_walks, _WALKS_SCHEMA)
    )
    release_materialized(repeated_edges, occurrences, sources)
    return walks


def _find_first_occurrences(
    places: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each edge's smallest document ID and its first position in that document."""
    doc_id, position = places
    source_id = np.minimum.reduceat(doc_id, starts)
    in_source = doc_id == np.repeat(source_id, np.diff(starts, append=len(doc_id)))
    source_start = np.minimum.reduceat(
        np.where(in_source, position, np.iinfo(np.int64).max), starts
    )
    return np.ones(len(starts), bool), np.stack([source_id, source_start])


def _build_unitigs(walks: DataFrame) -> DataFrame:
    """Return the paths between consecutive junctions that are covered by a walk, in source coordinates."""
    start_event = struct(col("source_start"), lit(1).alias("change"))
    end_event = struct(
        (col("source_start") + col("edges")).alias("source_start"),
        lit(-1).alias("change"),
    )
    events = walks.select("source_id", inline(array(start_event, end_event)))
    junctions = events.groupBy("source_id", "source_start").agg(
        F.sum("change").alias("change")
    )
    source_window = Window.partitionBy("source_id").orderBy("source_start")
    paths = junctions.withColumns(
        {
            "edges": lead("source_start").over(source_window) - col("source_start"),
            "walkers": F.sum("change").over(source_window),
        }
    )
    return paths.filter("walkers > 0").select("source_id", "source_start", "edges")


def _with_source_digests(unitigs: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """Hash each unitig's words in its source document, then group the unitigs by source and start position bucket."""

    def compute_digests(texts: pa.Array, paths: pa.ListArray) -> list[pa.Array]:
        words = TokenizedTexts(texts)
        flat_paths = paths.flatten()
        sizes = paths.value_lengths().to_numpy()
        starts = (
            np.repeat(words.bounds[:-1], sizes)
            + flat_paths.field("source_start").to_numpy()
        )
        return [
            to_list_array(
                sizes,
                _hash_word_ranges(
                    words,
                    starts,
                    starts + flat_paths.field("edges").to_numpy() + window - 1,
                ),
            )
        ]

    paths = unitigs.groupBy("source_id").agg(
        collect_list(struct("source_start", "edges")).alias("path")
    )
    sources = docs.withColumnRenamed("doc_id", "source_id").join(paths, "source_id")
    sources = with_arrow_columns(
        sources,
        ["text", "path"],
        compute_digests,
        "digest array<binary>",
        ["source_id", "path"],
    )
    hashed_unitigs = sources.select("source_id", inline(arrays_zip("path", "digest")))
    return hashed_unitigs.groupBy(
        "source_id", _position_bucket(col("path.source_start")).alias("stretch")
    ).agg(
        collect_list(struct("path.source_start", "path.edges", "digest")).alias(
            "unitigs"
        )
    )


def _build_candidate_matches(walks: DataFrame, unitigs: DataFrame) -> DataFrame:
    """Collect the unitigs covered by each document's walks, with their start positions in that document."""
    first_edge = col("source_start")
    last_edge = col("source_start") + col("edges") - 1
    bucketed_walks = walks.withColumn(
        "stretch",
        explode(sequence(_position_bucket(first_edge), _position_bucket(last_edge))),
    )
    walk_unitigs = F.filter(
        "unitigs", lambda unitig: unitig["source_start"].between(first_edge, last_edge)
    )
    matches = lookup_join_by_keys(
        bucketed_walks, unitigs, ["source_id", "stretch"]
    ).withColumn("unitig", explode(walk_unitigs))
    start = (col("start") + col("unitig.source_start") - first_edge).alias("start")
    candidate = struct(
        start, "unitig.edges", "source_id", "unitig.source_start", "unitig.digest"
    )
    return matches.groupBy("doc_id").agg(
        sort_array(collect_list(candidate)).alias("claims")
    )


def _verify_and_remove_spans(
    texts: pa.Array, claims: pa.ListArray, window: int
) -> list[pa.Array | np.ndarray]:
    words = TokenizedTexts(texts)
    candidates = claims.flatten()
    text_idx = np.repeat(np.arange(len(texts)), claims.value_lengths().fill_null(0))
    fields = np.stack(
        [
            text_idx,
            *(
                candidates.field(name)
                for name in ("start", "edges", "source_id", "source_start")
            ),
        ]
    )
    range_starts = words.bounds[text_idx] + fields[1]
    range_stops = range_starts + fields[2] + window - 1
    is_verified = np.asarray(
        _hash_word_ranges(words, range_starts, range_stops)
    ) == np.asarray(candidates.field("digest"))
    removed_idx = np.flatnonzero(
        range_coverage_mask(
            range_starts[is_verified], range_stops[is_verified], len(words)
        )
    )

    text_idx, start, edge_counts, source_id, source_start = fields[:, is_verified]
    run_starts, _ = runs(
        text_idx,
        source_id,
        source_start - start,
        start - (np.cumsum(edge_counts) - edge_counts),
    )
    spans = to_struct_array(
        start=start[run_starts],
        length=np.add.reduceat(edge_counts, run_starts) + window - 1,
        source_id=source_id[run_starts],
        source_start=source_start[run_starts],
    )
    span_lists = to_list_array(
        np.bincount(text_idx[run_starts], minlength=len(texts)), spans
    )
    cleaned_texts = pc.if_else(
        texts.is_null(), texts, _remove_words(words, removed_idx)
    )
    return [words.counts, words.per_text(removed_idx), cleaned_texts, span_lists]


def _remove_words(words: TokenizedTexts, removed_idx: np.ndarray) -> pa.StringArray:
    """Return the texts with the given words and their trailing whitespace removed."""
    separator_offsets = words.text_offsets[1:] - 1
    starts = words.starts[removed_idx]
    stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        separator_offsets[words.text[removed_idx]],
    )
    toggles = np.zeros(len(words.data), bool)
    toggles[starts] ^= True
    toggles[stops] ^= True
    keep_mask = ~np.logical_xor.accumulate(toggles)
    keep_mask[separator_offsets] = False
    removed_bytes = np.bincount(
        words.text[removed_idx], stops - starts, len(words.counts)
    ).astype(np.int64)
    return strings(
        np.diff(words.text_offsets) - 1 - removed_bytes, words.data[keep_mask]
    )


def _hash_word_ranges(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    buffer, offsets = words.spaced()
    byte_ranges = zip(offsets[starts].tolist(), offsets[stops].tolist())
    return pa.array(
        [
            blake2b(buffer[start:stop], digest_size=16).digest()
            for start, stop in byte_ranges
        ],
        pa.binary(),
    )


def _position_bucket(position: Column) -> Column:
    return floor(position / _POSITION_BUCKET_SIZE)
