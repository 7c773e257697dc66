"""Brute-force reference implementations of the corpus operators, for small inputs."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def enumerate_segmentations(vocabulary, text):
    """Return every segmentation of `text` as piece ids, with byte fallback for out-of-vocabulary characters."""
    byte_pieces = set(vocabulary.byte_pieces.tolist())
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
        if piece_id not in byte_pieces
    }

    def segment(suffix):
        if not suffix:
            return [()]
        heads = [
            (n, (ids[suffix[:n].encode()],))
            for n in range(1, len(suffix) + 1)
            if suffix[:n].encode() in ids
        ]
        if suffix[0].encode() not in ids:
            heads.append(
                (1, tuple(vocabulary.byte_pieces[list(suffix[0].encode())].tolist()))
            )
        return [head + tail for n, head in heads for tail in segment(suffix[n:])]

    return segment(text)


def shingles(text, width):
    words = WORD.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def links(sets, threshold):
    """Return (a, b, intersection size) for all id pairs whose Jaccard similarity meets the threshold."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2))
    return [
        (a, b, n)
        for a, b, n in pairs
        if n and n >= Fraction(str(threshold)) * (len(sets[a]) + len(sets[b]) - n)
    ]


def components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def text_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for `text`."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def best_fit_bins(lengths, capacity):
    """Return the sorted bin loads produced by best-fit decreasing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def min_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))
