"""Vectorised dictionary matching for one Arrow batch of texts.

The texts are concatenated into one array of code points. Each dictionary match or single Han character
is a lattice edge from its start position to its end position, and a segmentation is a path through the
lattice. Positions that no edge crosses split it into short independent segments, which are processed
in lockstep to avoid Python loops over rows, words or characters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from wordtide.functions.text import HAN_PATTERN

_SEPARATOR, _SPACED, _HAN = range(3)
_CODE_POINT_BITS = 21


class Trie(NamedTuple):
    """An array-backed trie storing, per depth, sorted prefix keys and their entry indices (-1 if non-terminal)."""

    prefixes: list[np.ndarray]
    entries: list[np.ndarray]
    scores: np.ndarray


def build_trie(words: pa.Array, scores: np.ndarray) -> Trie:
    """Build a trie of dictionary words. Each prefix key packs its parent's index with its last code point."""
    code_points, offsets = _to_code_points(words)
    lengths = np.diff(offsets) - 1
    active = np.flatnonzero(lengths)
    nodes = np.zeros(len(active), np.int64)
    trie = Trie([], [], scores)
    while len(active):
        depth = len(trie.prefixes)
        keys, nodes = np.unique(
            nodes << _CODE_POINT_BITS | code_points[offsets[active] + depth],
            return_inverse=True,
        )
        is_terminal = lengths[active] == depth + 1
        entries = np.full(len(keys), -1)
        entries[nodes[is_terminal]] = active[is_terminal]
        trie.prefixes.append(keys)
        trie.entries.append(entries)
        active = active[~is_terminal]
        nodes = nodes[~is_terminal]
    return trie


class Lattice:
    """All candidate segmentations of the Han runs in a batch of texts. A path is an array of edge indices."""

    def __init__(self, texts: pa.Array, trie: Trie, unknown_score: float = 0.0):
        self.points, self.bounds = _to_code_points(texts)
        self.kinds = _classify_characters(self.points)
        self.starts, self.ends, entries = _build_edges(
            np.where(self.kinds == _HAN, self.points, -1), trie
        )
        self.scores = np.append(trie.scores, unknown_score)[entries]
        size = len(self.points) + 1
        crossing_deltas = np.bincount(self.starts + 1, minlength=size) - np.bincount(
            self.ends, minlength=size
        )
        self.uncrossed = np.cumsum(crossing_deltas) == 0

    def longest_from_left(self) -> np.ndarray:
        return self._follow(np.arange(len(self.starts)), self.starts, self.ends)

    def longest_from_right(self) -> np.ndarray:
        return self._follow(np.arange(len(self.starts)), self.ends, self.starts)

    def best_path(self) -> np.ndarray:
        """Return the path with the highest total score (Viterbi)."""
        edge_scores, best_scores = self._sweep(np.maximum, forward=True)
        return self._follow(
            np.flatnonzero(edge_scores == best_scores[self.ends]),
            self.ends,
            self.starts,
        )

    def edge_shares(self) -> np.ndarray:
        """Return each edge's marginal probability (forward-backward), treating scores as log probabilities."""
        log_alpha, log_z = self._sweep(np.logaddexp, forward=True)
        log_beta, _ = self._sweep(np.logaddexp, forward=False)
        boundaries = np.flatnonzero(self.uncrossed)
        return np.exp(
            log_alpha
            + log_beta
            - self.scores
            - log_z[boundaries[np.searchsorted(boundaries, self.ends)]]
        )

    def path_scores(self, path: np.ndarray) -> np.ndarray:
        """Sum the edge scores along `path` for each text."""
        row_ids = np.searchsorted(self.bounds, self.starts[path], side="right") - 1
        return np.bincount(
            row_ids, self.scores[path], minlength=len(self.bounds) - 1
        ).astype(float)

    def words(self, path: np.ndarray) -> pa.ListArray:
        """Return each text's tokens in order: the words on `path` and each non-Han alphanumeric run."""
        transitions = np.diff((self.kinds == _SPACED).astype(np.int8), prepend=0)
        starts = np.sort(
            np.concatenate([self.starts[path], np.flatnonzero(transitions == 1)])
        )
        ends = np.sort(
            np.concatenate([self.ends[path], np.flatnonzero(transitions == -1)])
        )
        return self.per_text(starts, self.substrings(starts, ends))

    def per_text(self, starts: np.ndarray, values: pa.Array) -> pa.ListArray:
        """Group `values` into one list per text by their start positions, which must be ascending."""
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.bounds).astype(np.int32), values
        )

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        code_points = self.points[
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        ]
        utf8 = code_points.tobytes().decode("utf-32-le").encode()
        char_starts = np.flatnonzero(
            np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80
        )
        byte_offsets = char_starts[offsets].astype(np.int32)
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(byte_offsets), pa.py_buffer(utf8)
        )

    def _follow(
        self, allowed_edges: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Traverse each segment, greedily taking the longest allowed edge. Edges are indexed shortest first."""
        next_edge = np.full(len(self.uncrossed), -1)
        np.maximum.at(next_edge, sources[allowed_edges], allowed_edges)
        steps = [next_edge[self.uncrossed & (next_edge >= 0)]]
        while len(steps[-1]):
            frontier = targets[steps[-1]]
            steps.append(next_edge[frontier[~self.uncrossed[frontier]]])
        return np.concatenate(steps)

    def _sweep(self, combine: np.ufunc, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward or backward pass over each segment, returning accumulated scores per edge and position."""
        sources, targets = (
            (self.starts, self.ends) if forward else (self.ends, self.starts)
        )
        edge_scores = np.empty(len(sources))
        position_scores = np.full(len(self.uncrossed), -np.inf)
        edges_by_depth = self._waves()
        for edges in edges_by_depth if forward else reversed(edges_by_depth):
            source_scores = np.where(
                self.uncrossed[sources[edges]], 0.0, position_scores[sources[edges]]
            )
            edge_scores[edges] = source_scores + self.scores[edges]
            combine.at(position_scores, targets[edges], edge_scores[edges])
        return edge_scores, position_scores

    def _waves(self) -> list[np.ndarray]:
        """Group edges by their start offset within their segment."""
        segment_starts = np.maximum.accumulate(
            np.arange(len(self.uncrossed)) * self.uncrossed
        )
        depth = self.starts - segment_starts[self.starts]
        return np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a separator after each text, and the text offsets."""
    values = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(" ".join([*values, ""]).encode("utf-32-le"), np.int32)
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return code_points, np.concatenate([[0], np.cumsum(lengths + 1)])


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    char_counts = np.bincount(code_points)
    alphabet = "".join(map(chr, np.flatnonzero(char_counts)))
    kinds = np.full(len(char_counts), _SEPARATOR, np.int8)
    for kind, pattern in ((_SPACED, r"[\p{L}\p{N}]"), (_HAN, HAN_PATTERN)):
        kinds[list(map(ord, regex.findall(pattern, alphabet)))] = kind
    return kinds[code_points]


def _build_edges(han_code_points: np.ndarray, trie: Trie) -> tuple[np.ndarray, ...]:
    """Return the start, end and dictionary entry (-1 if out of vocabulary) of every edge, shortest first.

    `han_code_points` must be -1 outside Han runs.
    """
    active = np.flatnonzero(han_code_points >= 0)
    single_char_entries = np.full(len(active), -1)
    edges = [(active, active + 1, single_char_entries)]
    nodes = np.zeros(len(active), np.int64)
    for depth, (prefixes, entries) in enumerate(zip(trie.prefixes, trie.entries)):
        keys = nodes << _CODE_POINT_BITS | han_code_points[active + depth]
        nodes = np.minimum(np.searchsorted(prefixes, keys), len(prefixes) - 1)
        is_match = prefixes[nodes] == keys
        active, nodes = active[is_match], nodes[is_match]
        if depth == 0:
            single_char_entries[is_match] = entries[nodes]
        else:
            is_terminal = entries[nodes] >= 0
            edges.append(
                (
                    active[is_terminal],
                    active[is_terminal] + depth + 1,
                    entries[nodes[is_terminal]],
                )
            )
    return tuple(np.concatenate(column) for column in zip(*edges))
