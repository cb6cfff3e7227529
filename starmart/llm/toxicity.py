"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from math import sqrt

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from starmart.llm.arrays import runs, iter_batch_slices
from starmart.llm.folding import TextNormalizer
from starmart.llm.frames import (
    broadcast,
    sample_labelled_documents,
    store,
    with_arrow_columns,
)
from starmart.llm.words import TokenizedTexts
from starmart.storage.scratch import release_materialized

_STEM_LENGTHS = range(3, 9)
_SLICE_BYTES = 1 << 21

# Cap on a term's density per text, so that one repetitive text cannot dominate term selection.
_SINGLE_TEXT_DENSITY = 0.3

# Slope of the logistic regression: the increase in log odds per unit of density.
_STEEPNESS = 100
_WEIGHT_PENALTY = 5.0
_FIT_STEPS = 600


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems ("idiot*"), with benign exception phrases and a score midpoint.

    A text's density is the total weight of its matches divided by the square root of its word count.
    The score is 0.5 when the density equals `midpoint`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    midpoint: float = 0.05


# Common English insults, weighted by the probability of abusive use, and benign phrases that contain them.
ENGLISH_INSULTS = Lexicon(
    {
        "asshole*": 1.0,
        "bastard*": 0.8,
        "dumbass*": 1.0,
        "fuck*": 1.0,
        "garbage": 0.3,
        "idiot*": 0.9,
        "imbecile*": 0.9,
        "jerk": 0.6,
        "kill yourself": 1.0,
        "loser*": 0.6,
        "moron*": 0.9,
        "scum": 0.8,
        "shut up": 0.6,
        "stupid": 0.7,
        "trash": 0.3,
    },
    (
        "garbage collection",
        "garbage truck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "trash can",
    ),
)


class _LexiconMatcher:
    """Matches a lexicon's normalized terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon, normalizer: TextNormalizer):
        self._fold = normalizer
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for entry_id, (entry, normalized) in reversed(
            list(enumerate(zip(entries, normalizer(entries))))
        ):
            if not normalized.strip():
                raise ValueError(f"{entry!r} has no letter or digit to match")
            pattern = normalized.rstrip() if entry.endswith("*") else normalized
            self._automaton.add_word(pattern, (entry_id, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, texts: pa.Array) -> Iterator[tuple[Counter[int], float]]:
        """Yield each text's term counts and sqrt(word count), ignoring matches that start in an exception phrase."""
        for text in self._fold(texts.to_pylist()):
            matches, excluded_offsets = [], set()
            for end, (entry_id, length) in (
                self._automaton.iter(text) if len(self._automaton) else ()
            ):
                if entry_id < len(self._weights):
                    matches.append((end - length + 1, entry_id))
                else:
                    excluded_offsets.update(range(end - length + 1, end))
            yield Counter(
                term for start, term in matches if start not in excluded_offsets
            ), sqrt(max(text.count(" ") - 1, 1))

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        text_hits = list(self.hits(texts))
        density = [
            sum(self._weights[term] * count for term, count in hits.items()) / norm
            for hits, norm in text_hits
        ]
        return [np.array([hits.total() for hits, _ in text_hits]), np.array(density)]

    def itemize(self, texts: pa.Array) -> list[pa.Array]:
        term_densities = [
            [(term, count / norm) for term, count in hits.items()]
            for hits, norm in self.hits(texts)
        ]
        return [
            pa.array(
                term_densities,
                pa.list_(pa.struct({"term": pa.int64(), "density": pa.float64()})),
            )
        ]


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_INSULTS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `n_hits`, `density`, a `score` from 0 to 1, and `predicted` (1 if score >= 0.5) for each row's full `text`.

    Texts and terms use the same normalization. Terms match whole words, or prefixes if they end in "*",
    and all matches are summed. No shuffle is required. Scores depend only on the text, so duplicate rows
    get the same score; null and empty texts score 0. Columns in `keep` (default: all) are retained unless
    an output column has the same name.
    """
    matcher = broadcast(docs.sparkSession, _LexiconMatcher(lexicon, TextNormalizer()))
    schema = "n_hits bigint, density double"
    with_density = with_arrow_columns(
        docs, ["text"], lambda texts: matcher.value.measure(texts), schema, keep
    )
    score = col("density") / (col("density") + lexicon.midpoint)
    return with_density.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_INSULTS,
    max_examples: int = 20_000,
    max_terms: int = 2000,
    min_documents: int = 3,
    min_share: float = 0.6,
) -> Lexicon:
    """Extend and reweight a lexicon using a sample of at most `max_examples` labelled documents.

    `labels` has `doc_id` and `label` (1 for toxic); null and conflicting labels are ignored. Up to
    `max_terms` candidate words and stems are selected. Each must occur in at least `min_documents` toxic
    examples and have at least `min_share` of its total density in toxic examples. A logistic regression
    then fits the midpoint and adjusts the weights. Returns `seed_lexicon` unchanged unless the sample
    contains both classes.
    """
    normalizer = TextNormalizer()
    examples = store(sample_labelled_documents(docs, labels, max_examples))
    toxic_density = col("toxic_density")
    clean_density = col("clean_density")
    is_candidate = (col("toxic_documents") >= min_documents) & (
        toxic_density >= min_share * (toxic_density + clean_density)
    )
    sort_keys = (
        F.round(2 * clean_density - toxic_density, 9),
        desc(F.length("term")),
        "term",
    )
    candidates = (
        _compute_term_statistics(examples, normalizer)
        .filter(is_candidate)
        .orderBy(*sort_keys)
        .take(max_terms)
    )
    initial_lexicon = replace(
        seed_lexicon,
        weights={**_estimate_initial_weights(candidates), **seed_lexicon.weights},
    )

    matcher = broadcast(docs.sparkSession, _LexiconMatcher(initial_lexicon, normalizer))
    schema = "uses array<struct<term bigint, density double>>"
    features = with_arrow_columns(
        examples,
        ["text"],
        lambda texts: matcher.value.itemize(texts),
        schema,
        ["doc_id", "label"],
    )
    features = features.toArrow().sort_by("doc_id")
    release_materialized(examples)
    if len(features["label"].unique()) < 2:
        return seed_lexicon
    return _fit_weights(
        initial_lexicon, features["uses"].combine_chunks(), features["label"].to_numpy()
    )


def _compute_term_statistics(
    examples: DataFrame, normalizer: TextNormalizer
) -> DataFrame:
    broadcast_normalizer = broadcast(examples.sparkSession, normalizer)

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_batch_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _SLICE_BYTES
            ):
                yield _count_terms(
                    broadcast_normalizer.value(batch["text"][rows].to_pylist()),
                    batch["label"][rows].to_numpy(),
                )

    schema = "term string, toxic_documents double, toxic_density double, clean_density double"
    counts = examples.mapInArrow(count_partition_terms, schema)
    return counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


def _count_terms(normalized_texts: list[str], labels: np.ndarray) -> pa.RecordBatch:
    """Compute the toxic document frequency and per-class density of each word and stem."""
    words = TokenizedTexts(pa.array(normalized_texts))
    encoded_words = words.strings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    lengths = pc.utf8_length(encoded_words.dictionary).to_numpy()
    stems = [
        pc.utf8_slice_codeunits(encoded_words.dictionary, 0, length)
        for length in _STEM_LENGTHS
    ]
    forms = [
        encoded_words.dictionary,
        *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
    ]
    terms = pa.concat_arrays(forms).dictionary_encode()
    ids_by_form = terms.indices.to_numpy().reshape(len(forms), len(lengths))
    pairs = [
        (words.text << 32 | ids[word_ids])[lengths[word_ids] >= size]
        for size, ids in zip((0, *_STEM_LENGTHS), ids_by_form)
    ]
    pairs = np.sort(np.concatenate(pairs))
    run_starts, counts = runs(pairs)
    text_idx = pairs[run_starts] >> 32
    term_ids = pairs[run_starts] & 0xFFFFFFFF
    is_toxic = labels[text_idx]
    density = np.minimum(counts / np.sqrt(words.counts[text_idx]), _SINGLE_TEXT_DENSITY)
    sums = {
        "toxic_documents": is_toxic,
        "toxic_density": density * is_toxic,
        "clean_density": density * (1 - is_toxic),
    }
    sums = {
        name: np.bincount(term_ids, values, len(terms.dictionary)).astype(float)
        for name, values in sums.items()
    }
    return pa.record_batch({"term": terms.dictionary, **sums})


def _estimate_initial_weights(candidates: list[Row]) -> dict[str, float]:
    """Estimate term weights, keeping only the higher-ranked term when one is a prefix of another.

    A weight approaches 1 when the term's toxic density is high and its clean density is zero.
    """
    weights: dict[str, float] = {}
    for term, _, toxic_density, clean_density in candidates:
        if not any(
            term.startswith(other.rstrip("*")) or other.startswith(term.rstrip("*"))
            for other in weights
        ):
            weights[term] = (toxic_density / (toxic_density + clean_density + 1)) ** 3
    return weights


def _fit_weights(
    lexicon: Lexicon, term_densities: pa.ListArray, labels: np.ndarray
) -> Lexicon:
    """Minimize log loss with an L1 penalty on deviations from the initial weights, using proximal RMSProp."""
    example_idx = term_densities.value_parent_indices().to_numpy()
    term_ids, density = (
        term_densities.flatten().field(name).to_numpy() for name in ("term", "density")
    )
    initial_weights = np.array(list(lexicon.weights.values()))
    weights, midpoint, mean_sq_grad = (
        initial_weights,
        lexicon.midpoint,
        np.full(len(initial_weights), _WEIGHT_PENALTY**2),
    )
    for _ in range(_FIT_STEPS):
        log_odds = _STEEPNESS * (
            np.bincount(example_idx, weights[term_ids] * density, len(labels))
            - midpoint
        )
        probs = (1 + np.tanh(log_odds / 2)) / 2
        grad = _STEEPNESS * np.bincount(
            term_ids, (probs - labels)[example_idx] * density, len(initial_weights)
        )
        mean_sq_grad = 0.9 * mean_sq_grad + 0.1 * (grad**2 + _WEIGHT_PENALTY**2)
        step_size = 0.02 / np.sqrt(mean_sq_grad)
        delta = weights - step_size * grad - initial_weights
        weights = np.maximum(
            initial_weights
            + np.sign(delta)
            * np.maximum(np.abs(delta) - step_size * _WEIGHT_PENALTY, 0),
            0,
        )
        midpoint_step = (probs - labels).sum() / (1 + (probs * (1 - probs)).sum())
        midpoint = max(
            midpoint + np.clip(midpoint_step, -0.1, 0.1) / _STEEPNESS, 1 / _STEEPNESS
        )
    positive_weights = {
        term: round(weight, 4)
        for term, weight in zip(lexicon.weights, weights.tolist())
        if weight > 0
    }
    return replace(
        lexicon, weights=positive_weights, midpoint=round(float(midpoint), 6)
    )
