"""Synthetic corpus data and reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.scratch import materialize

Documents = list[tuple[int | None, str | None]]

# Edge cases: null, empty and blank texts, a duplicate row, an id with conflicting texts, and null ids.
ODD_DOCUMENTS: Documents = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "a row that is delivered twice"),
    (9004, "a row that is delivered twice"),
    (9005, "first of two texts"),
    (9005, "second of two texts"),
    (None, "a row without an id"),
    (None, "a row without an id"),
    (None, None),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"wörd{rng.randrange(vocabulary)}" for _ in range(words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def deduplicate_by_id(docs: Documents) -> dict[int, str | None]:
    """Return the lexicographically greatest text for each non-null id, ordered by id."""
    docs_with_id = (doc for doc in docs if doc[0] is not None)
    return dict(
        sorted(docs_with_id, key=lambda doc: (doc[0], doc[1] is not None, doc[1]))
    )


def brute_force_components(
    ids: Iterable[int], is_linked: Callable[[int, int], bool]
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each id to (minimum id in its connected component, degree)."""
    adjacency = {node: set() for node in sorted(ids)}
    for a, b in combinations(adjacency, 2):
        if is_linked(a, b):
            adjacency[a].add(b)
            adjacency[b].add(a)
    component_ids: dict[int, int] = {}
    for start in adjacency:
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return {node: (component_ids[node], len(adjacency[node])) for node in adjacency}


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
