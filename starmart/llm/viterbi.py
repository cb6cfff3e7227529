"""Subword segmentation using a Viterbi search vectorized across words of equal length."""

from functools import cached_property
from itertools import pairwise

import numpy as np

from starmart.llm.arrays import (
    to_code_points,
    expand_indices,
    find_key_indices,
    splitmix64,
    sizes_to_offsets,
    runs,
    iter_batch_slices,
)
from starmart.llm.piece_model import BPE, NORMAL, UNKNOWN, PieceModel
from starmart.llm.words import HASH_BASE

# As in SentencePiece, an unknown character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_BATCH_CHARACTERS = 1 << 17
_MEMO_BITS = 20
_NO_MERGE_RANK = np.iinfo(np.int64).max


class _MergeOrder:
    """Determines which pieces can be adjacent in the output of byte-pair encoding.

    BPE scores are merge priorities, so maximizing their sum does not give the BPE segmentation. The correct
    path is the unique one in which every adjacent pair of pieces stays unmerged when encoded in isolation.
    """

    def __init__(self, vocab: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        merges = {
            (vocab[text[:split]], vocab[text[split:]]): piece_id
            for text, piece_id in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        self._pairs = np.array(
            [left * self._size + right for left, right in sorted(merges)], np.int64
        )
        self._pair_turn = np.array(
            [*(ranks[merges[pair]] for pair in sorted(merges)), _NO_MERGE_RANK]
        )

        # The final merge that produces each piece: its rank (-1 for a single character) and its two children.
        self._turn, self._left, self._right = np.full((3, self._size), -1)
        self.reachable: dict[str, int] = {}
        for text, piece_id in vocab.items():
            parts = [vocab.get(character) for character in text]
            while candidates := [
                (ranks[merges[pair]], i)
                for i, pair in enumerate(pairwise(parts))
                if pair in merges
            ]:
                self._turn[piece_id], i = min(candidates)
                self._left[piece_id], self._right[piece_id] = best_pair = tuple(
                    parts[i : i + 2]
                )
                parts[i : i + 2] = [merges[best_pair]]
            if parts == [piece_id]:
                self.reachable[text] = piece_id

    @cached_property
    def _memo(self) -> np.ndarray:
        return np.full(1 << _MEMO_BITS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left * self._size + right
        slots = (pair_keys.view(np.uint64) * HASH_BASE >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        cached = self._memo[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pair_keys)):
            cached[misses] = self._memo[slots[misses]] = pair_keys[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return cached & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo the merges at each pair's boundary, latest first, checking that no cross-boundary merge takes priority."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_limit = right_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pending):
            cross_rank = self._pair_turn[
                find_key_indices(self._pairs, left * self._size + right)
            ]
            would_merge = (cross_rank < left_limit) & (cross_rank <= right_limit)
            is_valid[pending[would_merge]] = False
            left_rank = self._turn[left]
            right_rank = self._turn[right]
            next_state = np.where(
                right_rank >= left_rank,
                [pending, left, left_limit, self._left[right], right_rank],
                [pending, self._right[left], left_rank, right, right_limit],
            )
            pending, left, left_limit, right, right_limit = next_state[
                :, ~would_merge & ((left_rank >= 0) | (right_rank >= 0))
            ]
        return is_valid


class Segmenter:
    """Segments each word into pieces along the highest-scoring path or, for BPE, the path its merge order allows."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece.text: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self.unknown = next(
            piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == UNKNOWN
        )
        # The trailing score is for the sentinel ID -1 (no piece).
        self._scores = np.array([*(piece.score for piece in model.pieces), -np.inf])
        self._scores[self.unknown] = (
            self._scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )
        self._merges = _MergeOrder(vocab, self._scores) if model.kind == BPE else None
        vocab = self._merges.reachable if self._merges else vocab
        self._longest = max(map(len, vocab))

        # Index piece prefixes too, so the search can stop extending a substring that is not a prefix of any piece.
        keys, pieces = [], []
        for size in range(1, self._longest + 1):
            prefixes = sorted({text[:size] for text in vocab if len(text) >= size})
            hashes = np.zeros(len(prefixes), np.uint64)
            for column in to_code_points("".join(prefixes)).reshape(-1, size).T:
                hashes = _extend_hashes(hashes, column)
            keys.append(hashes)
            pieces += [vocab.get(text, -1) for text in prefixes]
        order = np.argsort(keys := np.concatenate(keys))
        self._keys = keys[order]
        self._pieces = np.array(pieces)[order]

    def segment(self, characters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character of the concatenated words, or -1 if none ends there."""
        piece_ids = np.empty(len(characters), np.int32)
        starts = sizes_to_offsets(lengths)
        length_order = np.argsort(lengths)
        for run_start, count in zip(*runs(lengths[length_order])):
            word_idx = length_order[run_start : run_start + count]
            for batch in iter_batch_slices(lengths[word_idx], _BATCH_CHARACTERS):
                char_idx = (
                    starts[word_idx[batch]] + np.arange(lengths[word_idx[0]])[:, None]
                )
                piece_ids[char_idx] = self._best_paths(
                    self._lattice(characters[char_idx])
                )
        return piece_ids

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Build a lattice of piece IDs indexed by [end position, piece length - 1, word] from `characters[position, word]`."""
        length, n_words = characters.shape
        lattice = np.full((length, min(length, self._longest), n_words), -1, np.int32)
        end, word_idx = expand_indices(np.full(length, n_words))
        hashes = np.zeros(len(end), np.uint64)
        for size_idx in range(lattice.shape[1]):
            hashes = _extend_hashes(hashes, characters[end, word_idx])
            key_idx = find_key_indices(self._keys, hashes)
            lattice[end, size_idx, word_idx] = np.where(
                key_idx >= 0, self._pieces[key_idx], -1
            )
            active = np.flatnonzero((key_idx >= 0) & (end + 1 < length))
            end = end[active] + 1
            word_idx = word_idx[active]
            hashes = hashes[active]
        lattice[:, 0][lattice[:, 0] < 0] = self.unknown
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        length, _, n_words = lattice.shape
        all_words = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece, backpointers = np.full((2, length + 1, n_words), self.unknown)
        for end in range(1, length + 1):
            pieces = lattice[end - 1, :end]
            scores = best_scores[end - len(pieces) : end][::-1] + self._scores[pieces]
            if self._merges:
                size_idx, word_idx = np.nonzero(pieces >= 0)
                is_invalid = ~self._merges.stay_apart(
                    last_piece[end - 1 - size_idx, word_idx], pieces[size_idx, word_idx]
                )
                scores[size_idx[is_invalid], word_idx[is_invalid]] = -np.inf
            size_idx = scores.argmax(axis=0)
            best_scores[end], last_piece[end], backpointers[end] = (
                scores[size_idx, all_words],
                pieces[size_idx, all_words],
                end - 1 - size_idx,
            )

        on_path = np.zeros((length + 1, n_words), bool)
        end, backpointers[0] = np.full(n_words, length), 0
        while end.any():
            on_path[end, all_words] = True
            end = backpointers[end, all_words]
        return np.where(on_path, last_piece, -1)[1:]


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return splitmix64(hashes + characters + HASH_BASE)
