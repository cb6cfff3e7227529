"""Benchmark contamination detection in training documents, using a suffix array per corpus shard."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    first,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.arrays import (
    expand_indices,
    to_list_array,
    to_struct_array,
    runs,
    iter_batch_slices,
)
from starmart.llm.frames import (
    broadcast,
    store,
    with_arrow_columns,
    transform_with_passthrough,
)
from starmart.llm.words import NOT_PUNCTUATION, TokenizedTexts
from starmart.operators.joins import lookup_join_by_keys

SHARD_BYTES = 1 << 22

_MATCH_BATCH_SIZE = 1 << 20


class SuffixArray:
    """A suffix array over positive token ids, with 0 as a separator that terminates suffixes."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        ends = np.flatnonzero(tokens == 0)
        lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(tokens))
        self.starts = np.flatnonzero(tokens)

        # Prefix doubling: each pass re-sorts only the suffixes that are still tied, by a prefix twice as long.
        rank = np.zeros(len(tokens), np.int64)
        indices = np.arange(len(self.starts))
        keys = tokens[self.starts]
        prefix_len = 1
        while len(indices):
            order = np.argsort(keys)
            self.starts[indices] = starts = self.starts[indices[order]]
            run_starts, run_lengths = runs(keys[order])
            rank[starts] = np.repeat(indices[run_starts] + 1, run_lengths)
            unresolved = np.repeat(run_lengths > 1, run_lengths) & (
                lengths[starts] >= prefix_len
            )
            indices = indices[unresolved]
            starts = starts[unresolved]
            keys = rank[starts] * len(tokens) + rank[starts + prefix_len]
            prefix_len *= 2

    def first_place(
        self, low: np.ndarray, high: np.ndarray, depth: int, token: np.ndarray
    ) -> np.ndarray:
        """Binary-search for the lower bound of the next `token` in each range of suffixes sharing `depth` tokens."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            mid = (low[pending] + high[pending]) // 2
            is_less = self.tokens[self.starts[mid] + depth] < token[pending]
            low[pending[is_less]] = mid[is_less] + 1
            high[pending[~is_less]] = mid[~is_less]
            pending = pending[low[pending] < high[pending]]
        return low

    def matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of maximal exact matches as (corpus start, query start, length).

        The search ranges of all query suffixes are narrowed together, one token at a time. A corpus suffix's match
        length is the depth at which it leaves the range. A match at query position p needs `min_lengths[p]` tokens.
        """
        suffixes, depth = np.flatnonzero(query), 0
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.starts))
        while len(suffixes):
            token = query[suffixes + depth]
            new_low = self.first_place(low, high, depth, token)
            new_high = np.where(
                token == 0, new_low, self.first_place(new_low, high, depth, token + 1)
            )
            meets_min_length = depth >= min_lengths[suffixes]
            for start, stop in ((low, new_low), (new_high, high)):
                ended = np.flatnonzero(meets_min_length & (start < stop))
                for batch in iter_batch_slices(
                    stop[ended] - start[ended], _MATCH_BATCH_SIZE
                ):
                    parent, offset = expand_indices(
                        stop[ended[batch]] - start[ended[batch]]
                    )
                    pos = self.starts[start[ended[batch]][parent] + offset]
                    query_pos = suffixes[ended[batch]][parent]
                    is_left_maximal = (query[query_pos - 1] == 0) | (
                        query[query_pos - 1] != self.tokens[pos - 1]
                    )
                    yield np.stack([pos, query_pos, np.full_like(pos, depth)])[
                        :, is_left_maximal
                    ]
            active = new_low < new_high
            suffixes = suffixes[active]
            low = new_low[active]
            high = new_high[active]
            depth = depth + 1


class _BenchmarkBlock:
    """A block of benchmark items encoded as one sequence of token ids, with a 0 separator after each item."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"], NOT_PUNCTUATION, lower=True)
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = words.strings().unique()
        self.tokens, self.firsts = self._numbered(words)
        self.least = np.repeat(np.minimum(words.counts, window), words.counts + 1)

    def _numbered(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and each text's start offset. Out-of-vocabulary words can't match, so they also map to 0."""
        tokens = np.zeros(len(words) + len(words.counts), np.int32)
        vocab_indices = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        tokens[np.arange(len(words)) + words.text] = vocab_indices + 1
        return tokens, words.bounds[:-1] + np.arange(len(words.counts))

    def search(self, shard: pa.Array) -> list[pa.Array | np.ndarray]:
        words = TokenizedTexts(shard, NOT_PUNCTUATION, lower=True)
        tokens, offsets = self._numbered(words)
        match_batches = SuffixArray(tokens).matches(self.tokens, self.least)
        pos, query_pos, length = np.concatenate(
            [np.empty((3, 0), np.int64), *match_batches], axis=1
        )
        doc = np.searchsorted(offsets, pos, "right") - 1
        item = np.searchsorted(self.firsts, query_pos, "right") - 1
        matches = to_struct_array(
            start=pos - offsets[doc],
            length=length,
            item_id=self.ids.take(item),
            item_start=query_pos - self.firsts[item],
        )
        return [
            words.counts,
            to_list_array(
                np.bincount(doc, minlength=len(shard)), matches.take(np.argsort(pos))
            ),
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 1 << 23,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Annotate each row with the spans of its `text` that appear verbatim in a benchmark item.

    `benchmark` has `item_id` and `text`. Word comparison ignores ASCII punctuation and ASCII case.
    A span matches if it has at least `window` words or covers a whole item. The new columns are:

    - `n_words`, and `n_hit`, the number of words covered by any match;
    - `matches`: `start`, `length`, `item_id` and `item_start` of every maximal match, in words, zero-based;
    - `item_ids`, the distinct items matched, and `longest_match`;
    - `contaminated`: whether `n_hit` is positive and at least `min_percent` percent of `n_words`.

    Each task builds suffix arrays over its documents, `SHARD_BYTES` at a time, and binary-searches
    them for all suffixes of the items. The items are broadcast in blocks of about `block_bytes`,
    with one corpus scan per block; a single block needs no shuffle.

    Each row is evaluated independently on its full text, including duplicates and null ids. Null texts have no words,
    and items without words match nothing. An item with a null id counts toward `n_hit` but is omitted from `item_ids`.
    The columns in `keep` (default: all) are preserved unless a new column has the same name.
    """
    items = benchmark.select("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[
        0
    ]
    n_blocks = ceil((total_bytes or 1) / block_bytes)
    item_id_type = items.schema["item_id"].dataType.simpleString()
    match_type = f"struct<start bigint, length bigint, item_id {item_id_type}, item_start bigint>"

    def search_block(
        block_id: int, df: DataFrame, keep: Sequence[str] | None
    ) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        block_bc = broadcast(docs.sparkSession, _BenchmarkBlock(block_items, window))
        schema = f"n_words bigint, matches array<{match_type}>"
        return with_arrow_columns(
            df,
            ["text"],
            lambda shard: block_bc.value.search(shard),
            schema,
            keep,
            SHARD_BYTES,
        )

    if n_blocks == 1:
        result = search_block(0, docs, keep)
    else:
        hashed_docs = docs.withColumn("_text_digest", sha2("text", 256))
        result = store(
            search_block(
                0, hashed_docs, None if keep is None else [*keep, "_text_digest"]
            )
        )
        for block_id in range(1, n_blocks):
            block_matches = search_block(
                block_id, hashed_docs, ["_text_digest"]
            ).filter(size("matches") > 0)
            block_matches = store(
                block_matches.groupBy("_text_digest").agg(
                    first("matches").alias("_more")
                )
            )
            result = lookup_join_by_keys(
                result, block_matches, ["_text_digest"], "left"
            )
            result = result.withColumn(
                "matches", concat("matches", coalesce("_more", array()))
            ).drop("_more")
        result = result.drop("_text_digest")

    result = result.withColumn("matches", sort_array("matches")).withColumns(
        {
            "n_hit": _count_covered_words("matches"),
            "item_ids": sort_array(array_distinct(array_compact("matches.item_id"))),
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
        }
    )
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    return transform_with_passthrough(
        docs,
        ["text"],
        lambda df: find_contamination(df, benchmark, window, min_percent).filter(
            "NOT contaminated"
        ),
    )


def _count_covered_words(matches_col: str) -> Column:
    """Count the words in the union of the match ranges, which must be sorted by start."""

    def merge_range(acc: Column, match: Column) -> Column:
        stop = greatest(acc["stop"], match["start"] + match["length"])
        n_covered = acc["words"] + stop - greatest(acc["stop"], match["start"])
        return struct(n_covered.alias("words"), stop.alias("stop"))

    zero = lit(0).cast("bigint")
    return aggregate(
        matches_col, struct(zero.alias("words"), zero.alias("stop")), merge_range
    )["words"]
