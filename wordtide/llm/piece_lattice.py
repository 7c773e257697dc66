"""SentencePiece vocabulary and the lattice of all possible word segmentations."""

import os
from collections.abc import Iterator
from math import exp, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from wordtide.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    binary_array,
    get_bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_SYMBOL = "▁"
_NONE = -1
_LONG_WORD_BYTES = 128
_TAIL_NODE_BATCH_SIZE = 1 << 13


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback, stored as arrays indexed by piece id.

    Unigram model scores are already log probabilities. BPE models only rank their pieces, so
    probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model_file: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=model_file or get_tokenizer_path(DEFAULT_MODEL)
        )
        piece_bytes = [b""] * len(model)
        normal_pieces = {}
        self.byte_pieces = np.full(256, _NONE)
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self.byte_pieces[piece_bytes[piece_id][0]] = piece_id
            elif not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes[piece_id] = piece.replace(_SPACE_SYMBOL, " ").encode()
                normal_pieces[piece_bytes[piece_id]] = piece_id
        if _NONE in self.byte_pieces:
            raise ValueError(
                "the model needs byte fallback, or some texts could not be encoded"
            )

        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array([len(encoded) for encoded in piece_bytes])
        scores = np.array(model.get_score(list(range(len(model)))))
        self.log_probs = (
            scores
            if np.any(scores % 1)
            else _zipf_log_probs(len(model), list(normal_pieces.values()))
        )
        self._index_suffixes(normal_pieces)

    def __len__(self) -> int:
        return len(self.lengths)

    def _index_suffixes(self, piece_to_id: dict[bytes, int]) -> None:
        """Build a trie of reversed pieces and link each piece to its longest proper suffix in the vocabulary."""
        children, node_to_piece_id = {}, {}
        self.shorter = np.full(len(self), _NONE)
        for piece in sorted(piece_to_id, key=len):
            node = 0
            for byte in reversed(piece):
                if node in node_to_piece_id:
                    self.shorter[piece_to_id[piece]] = node_to_piece_id[node]
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece_id[node] = piece_to_id[piece]
        self._children = pd.Index(list(children), np.int64)
        self._piece_at = np.array(
            [node_to_piece_id.get(node, _NONE) for node in range(len(children) + 1)]
        )

    def longest_ending(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte within its word, falling back to the byte piece."""
        longest = self.byte_pieces[data]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(ends):
            positions = ends - depth
            nodes = self._children.get_indexer(nodes << 8 | data[positions]) + 1
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero(pieces != _NONE)
            longest[ends[matches]] = pieces[matches]
            active = np.flatnonzero((nodes > 0) & ~is_word_start[positions])
            ends = ends[active]
            nodes = nodes[active]
            depth = depth + 1
        return longest

    def split_long(self, words: Words) -> Words:
        """Split long words (e.g. in scripts without spaces) at positions that no piece spans.

        All segmentations are preserved. The lattice vectorises short words, so they are much faster to process.
        """
        data, offsets = get_bytes_and_offsets(words.distinct)
        lengths = np.diff(offsets)
        long_words = np.flatnonzero(lengths > _LONG_WORD_BYTES)
        if not len(long_words):
            return words
        positions = ranges(offsets[long_words], lengths[long_words])
        starts = (
            positions
            + 1
            - self.lengths[
                self.longest_ending(
                    data[positions], lengths_to_offsets(lengths[long_words])
                )
            ]
        )
        boundaries = np.union1d(
            offsets, positions[np.minimum.accumulate(starts[::-1])[::-1] == positions]
        )
        return words.split_further(
            list_array(
                binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
            )
        )


class PieceLattice:
    """Segmentation lattice for a batch of words, with a node before each word and after each of its bytes.

    The pieces ending at a node are the longest match and its suffix chain, so one piece id per node encodes
    all edges. Each pass is vectorised across words and advances one byte at a time. Too few words exceed
    `_LONG_WORD_BYTES` to benefit from this, so their remaining bytes (the tail) are processed edge by edge.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        data, offsets = get_bytes_and_offsets(words)
        self._vocabulary = vocabulary
        self._lengths = np.diff(offsets)
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = self.first + self._lengths
        self._tail_lengths = np.maximum(self._lengths - _LONG_WORD_BYTES, 0)
        self._longest = np.full(len(data) + len(words), _NONE)
        self._longest[np.arange(1, len(data) + 1) + offsets_to_run_ids(offsets)] = (
            vocabulary.longest_ending(data, offsets)
        )

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each node's forward log probability, with one column per model if `log_probs` is 2-D."""
        alpha = np.zeros((len(self._longest), *log_probs.shape[1:]))
        for nodes in self._levels():
            edges = self._edges_into(nodes)
            _, pieces, sources = next(edges)
            scale = alpha.take(sources, 0) + log_probs.take(pieces, 0)
            total = np.ones_like(scale)
            for rows, pieces, sources in edges:
                total[rows] += np.exp(
                    alpha.take(sources, 0)
                    + log_probs.take(pieces, 0)
                    - scale.take(rows, 0)
                )
            alpha[nodes] = scale + np.log(total)
        model_ids = np.arange(log_probs[0].size)
        for targets, pieces, sources in self._tail_edges():
            alpha[targets] = -np.inf
            targets, sources = (
                (nodes[:, None] * len(model_ids) + model_ids).ravel()
                for nodes in (targets, sources)
            )
            _accumulate_forward_log_probs(
                alpha.ravel(), sources, targets, log_probs[pieces].ravel()
            )
        return alpha

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
        alpha = self.forward(log_probs)
        visits = np.zeros(len(alpha))
        counts = np.zeros(len(log_probs))
        visits[self.last] = word_counts
        for targets, pieces, sources in self._tail_edges(backwards=True):
            edge_probs = np.exp(alpha[sources] + log_probs[pieces] - alpha[targets])
            visits_view = visits.data
            for source, target, edge_prob in zip(
                sources.data, targets.data, edge_probs.data
            ):
                visits_view[source] += visits_view[target] * edge_prob
            np.add.at(counts, pieces, visits[targets] * edge_probs)
        for nodes in self._levels(backwards=True):
            for rows, pieces, sources in self._edges_into(nodes):
                edge_counts = visits[nodes[rows]] * np.exp(
                    alpha[sources] + log_probs[pieces] - alpha[nodes[rows]]
                )
                visits[sources] += edge_counts
                np.add.at(counts, pieces, edge_counts)
        return counts

    def sample(
        self, log_probs: np.ndarray, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation for each of `words` using its own seed. Words must be non-empty and may repeat.

        Returns the piece ids in order and the position of each piece's last byte in the concatenated words.
        """
        alpha = self.forward(log_probs)
        piece_lengths = self._vocabulary.lengths
        offsets = lengths_to_offsets(self._lengths[words])
        piece_by_end = np.full(offsets[-1], _NONE, np.int32)
        nodes = self.last[words]
        positions = offsets[1:] - 1

        # Sample all tail nodes at once, then keep only those reached by backtracking from the end of the word.
        long_words = np.flatnonzero(self._tail_lengths[words])
        tail_lengths = self._tail_lengths[words[long_words]]
        rows = np.repeat(long_words, tail_lengths)
        offsets_from_end = ranges(0, tail_lengths)
        tail_seeds = (
            mix64(seeds[rows]) + offsets_from_end.view(np.uint64) * GOLDEN_GAMMA
        )
        tail_samples = self._draw(
            alpha, log_probs, nodes[rows] - offsets_from_end, tail_seeds
        )
        for row, sampled in zip(
            long_words, np.split(tail_samples, np.cumsum(tail_lengths))
        ):
            path, n_consumed = _follow(piece_lengths[sampled])
            piece_by_end[positions[row] - path] = sampled[path]
            nodes[row], positions[row] = (
                nodes[row] - n_consumed,
                positions[row] - n_consumed,
            )

        while len(active := np.flatnonzero(self._longest[nodes] != _NONE)):
            nodes = nodes[active]
            positions = positions[active]
            seeds = seeds[active] + GOLDEN_GAMMA
            sampled = self._draw(alpha, log_probs, nodes, seeds)
            piece_by_end[positions] = sampled
            steps = piece_lengths[sampled]
            nodes = nodes - steps
            positions = positions - steps
        ends = np.flatnonzero(piece_by_end != _NONE)
        return piece_by_end[ends], ends

    def _draw(
        self,
        alpha: np.ndarray,
        log_probs: np.ndarray,
        nodes: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample one piece ending at each node, weighted by its contribution to the node's forward probability."""
        draws = (mix64(seeds) >> np.uint64(11)).view(np.int64) * 2.0**-53
        sampled = self._longest[nodes]
        rows, pieces = np.arange(len(nodes)), sampled
        while len(rows):
            draws -= np.exp(
                alpha[nodes - self._vocabulary.lengths[pieces]]
                + log_probs[pieces]
                - alpha[nodes]
            )
            pieces = self._vocabulary.shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NONE))
            rows = rows[active]
            nodes = nodes[active]
            pieces = pieces[active]
            draws = draws[active]
            sampled[rows] = pieces
        return sampled

    def _levels(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield the nodes of all words one byte depth at a time, excluding the tails."""
        order = np.argsort(self._lengths, kind="stable")
        start_nodes = self.first[order]
        lengths = self._lengths[order]
        depths = range(1, min(lengths.max(initial=0), _LONG_WORD_BYTES) + 1)
        for depth in reversed(depths) if backwards else depths:
            yield start_nodes[lengths.searchsorted(depth) :] + depth

    def _tail_edges(
        self, backwards: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (targets, pieces, sources) for edges ending in a tail, ordered by target."""
        step = -1 if backwards else 1
        tail_nodes = ranges(self.last + 1 - self._tail_lengths, self._tail_lengths)[
            ::step
        ]
        for start in range(0, len(tail_nodes), _TAIL_NODE_BATCH_SIZE):
            nodes = tail_nodes[start : start + _TAIL_NODE_BATCH_SIZE]
            rows, pieces, sources = map(np.concatenate, zip(*self._edges_into(nodes)))
            order = np.argsort(rows, kind="stable")
            yield nodes[rows[order]], pieces[order], sources[order]

    def _edges_into(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield incoming edges as (indices into `nodes`, pieces, source nodes), longest pieces first."""
        rows = np.arange(len(nodes))
        pieces = self._longest[nodes]
        while len(rows):
            yield rows, pieces, nodes[rows] - self._vocabulary.lengths[pieces]
            pieces = self._vocabulary.shorter[pieces]
            active = (pieces != _NONE).nonzero()[0]
            rows, pieces = rows[active], pieces[active]


def _accumulate_forward_log_probs(
    alpha: np.ndarray, sources: np.ndarray, targets: np.ndarray, log_probs: np.ndarray
) -> None:
    """Update `alpha` in place, sequentially adding each edge's path probability to its target in log space."""
    alpha_view = alpha.data
    for source, target, log_prob in zip(sources.data, targets.data, log_probs.data):
        old = alpha_view[target]
        new = alpha_view[source] + log_prob
        alpha_view[target] = (
            old + log1p(exp(new - old)) if old > new else new + log1p(exp(old - new))
        )


def _follow(steps: np.ndarray) -> tuple[np.ndarray, int]:
    """Advance from 0 by `steps[position]`, returning the visited positions and the first one out of bounds."""
    path, position, steps_view = [], 0, steps.data
    while position < len(steps_view):
        path.append(position)
        position += steps_view[position]
    return np.array(path), position


def _zipf_log_probs(n_pieces: int, ranked_ids: list[int]) -> np.ndarray:
    """Return Zipf log probabilities by rank. Pieces missing from `ranked_ids` share the last rank."""
    ranks = np.full(n_pieces, len(ranked_ids), float)
    ranks[ranked_ids] = np.arange(1, len(ranked_ids) + 1)
    return -np.log(ranks * (1 / ranks).sum())
