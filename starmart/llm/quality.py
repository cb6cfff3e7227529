"""Score text quality with a k-nearest-neighbours vote over labelled examples in a latent semantic space."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from starmart.llm.arrays import to_list_array, splitmix64
from starmart.llm.frames import broadcast, sample_labelled_documents, with_arrow_columns
from starmart.llm.words import TokenizedTexts

# A word's shape encodes the classes of its first and last bytes, its length bucket, and whether it repeats the previous word.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        [byte in byte_class for byte_class in (*_BYTE_CLASSES, range(256))].index(True)
        for byte in range(256)
    ]
)
_LENGTH_BUCKET_BOUNDS = (2, 4, 8)

_NUM_SHAPE_TERMS = (
    _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * (len(_LENGTH_BUCKET_BOUNDS) + 1) * 2
)
_NUM_SHAPE_PAIR_TERMS = 312
_NUM_WORD_TERMS = 512
_NUM_TERMS = _NUM_SHAPE_TERMS + _NUM_SHAPE_PAIR_TERMS + _NUM_WORD_TERMS

_BLOCK_ROWS = 128
_TIE_TOLERANCE = 1e-9


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the word shapes, hashed shape bigrams and hashed words in each full text."""
    words = TokenizedTexts(texts)
    bigram_ends = np.flatnonzero(words.text[1:] == words.text[:-1]) + 1
    boundary_classes = (
        _BYTE_TO_CLASS[words.data[words.starts]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[words.data[words.stops - 1]]
    )
    length_bucket = sum(
        words.stops - words.starts >= bound for bound in _LENGTH_BUCKET_BOUNDS
    )
    shape = (boundary_classes * (len(_LENGTH_BUCKET_BOUNDS) + 1) + length_bucket) * 2
    shape[bigram_ends] += words.hashes[bigram_ends] == words.hashes[bigram_ends - 1]
    shape_pair = (
        splitmix64(
            (shape[bigram_ends - 1] * _NUM_SHAPE_TERMS + shape[bigram_ends]).view(
                np.uint64
            )
        )
        % _NUM_SHAPE_PAIR_TERMS
    )

    row_offsets = words.text * _NUM_TERMS
    flat_indices = [
        row_offsets + shape,
        row_offsets[bigram_ends] + _NUM_SHAPE_TERMS + shape_pair.view(np.int64),
        row_offsets
        + _NUM_SHAPE_TERMS
        + _NUM_SHAPE_PAIR_TERMS
        + (words.hashes % _NUM_WORD_TERMS).view(np.int64),
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_TERMS
    ).reshape(-1, _NUM_TERMS)


@dataclass(frozen=True)
class QualityModel:
    """A projection from terms to the latent space, with the unit vectors and labels of the training examples."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, term_counts: np.ndarray) -> np.ndarray:
        return _normalize_rows(np.sqrt(term_counts) @ self.projection)

    def score(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        term_counts = count_terms(texts)
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if k := min(neighbours, len(self.labels)):
            for start in range(0, len(texts), _BLOCK_ROWS):
                similarities = (
                    self.embed(term_counts[start : start + _BLOCK_ROWS])
                    @ self.vectors.T
                )
                cutoff = (
                    np.partition(similarities, -k, axis=1)[:, -k, None] - _TIE_TOLERANCE
                )
                doc_idx, example_idx = np.nonzero(similarities > np.maximum(cutoff, 0))
                weights = similarities[doc_idx, example_idx]
                total_weight = np.bincount(doc_idx, weights)
                positive_weight = np.bincount(
                    doc_idx, weights * self.labels[example_idx]
                )
                matched_idx = np.flatnonzero(total_weight)
                scores[start + matched_idx] = (
                    positive_weight[matched_idx] / total_weight[matched_idx]
                )
        return np.where(term_counts.any(axis=1), scores, 0.0)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit latent semantic analysis (a truncated SVD of the TF-IDF matrix) on labelled documents.

    `labels` has `doc_id` and `label`, 1 for good and 0 for bad. At most `max_examples` are sampled,
    which bounds both training memory and model size. Null labels, conflicting labels and
    examples without words are ignored.
    """

    def vectorize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                np.full(len(texts), _NUM_TERMS),
                count_terms(texts).astype(np.int32).ravel(),
            )
        ]

    sample = sample_labelled_documents(docs, labels, max_examples)
    examples = with_arrow_columns(
        sample, ["text"], vectorize_batch, "terms array<int>", ["doc_id", "label"]
    )
    examples = examples.filter(array_max("terms") > 0).toArrow()

    # Fill a single matrix row by row, in id order, to limit memory use and keep the fit deterministic.
    sort_order = np.argsort(examples["doc_id"].to_numpy())
    tfidf = np.empty((len(sort_order), _NUM_TERMS))
    for row, example_idx in zip(tfidf, sort_order):
        np.sqrt(examples["terms"][example_idx].values.to_numpy(), out=row)
    idf = 1 + np.log((1 + len(sort_order)) / (1 + np.count_nonzero(tfidf, axis=0)))
    tfidf = _normalize_rows(np.multiply(tfidf, idf, out=tfidf))

    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(sort_order))]
    example_labels = examples["label"].to_numpy()[sort_order].astype(float)
    return QualityModel(
        idf[:, None] * components, _normalize_rows(tfidf @ components), example_labels
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 9,
    threshold: float = 0.3,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `score` from 0 to 1 for each row's `text`, and `predicted`: 1 if it is at least `threshold`, else 0.

    The model is broadcast, and the exact cosine similarity of every text to every example is computed in
    blocks. The score is the similarity-weighted fraction of positive labels among the nearest `neighbours`,
    including any examples tied with the last neighbour.

    The score depends only on the text, whatever its length, so duplicate rows get the same score. Null texts
    and texts without words score 0. A text with no similar example gets the mean training label, or 0.5 if there
    are no examples. Columns in `keep` (default: all) are retained unless a new column has the same name.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    scored = with_arrow_columns(
        docs,
        ["text"],
        lambda texts: [broadcast_model.value.score(texts, neighbours)],
        "score double",
        keep,
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows in place, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)
