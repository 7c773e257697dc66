"""Brute-force reference implementations of the segmentation algorithms."""

import math
from collections import Counter

import regex


def runs(text):
    return regex.findall(
        r"(?V1)\p{Script=Han}+|[[\p{L}\p{N}]--\p{Script=Han}]+", (text or "").lower()
    )


def is_han(text):
    return bool(regex.fullmatch(r"\p{Script=Han}+", text or ""))


def segment_longest_match(text, dictionary):
    words = []
    for run in runs(text):
        while run:
            match_lengths = [
                n for n in range(1, len(run) + 1) if n == 1 or run[:n] in dictionary
            ]
            length = max(match_lengths) if is_han(run) else len(run)
            words.append(run[:length])
            run = run[length:]
    return words


def enumerate_segmentations(run, dictionary):
    if not run:
        yield []
    for length in range(1, len(run) + 1):
        if length == 1 or run[:length] in dictionary:
            for rest in enumerate_segmentations(run[length:], dictionary):
                yield [run[:length], *rest]


def score_segmentation(words, scores, unknown_score):
    return sum(scores.get(word, unknown_score) for word in words if is_han(word))


def best_score(run, scores, unknown_score):
    best = [0.0]
    for end in range(1, len(run) + 1):
        candidates = [
            best[start] + scores[run[start:end]]
            for start in range(end - 1)
            if run[start:end] in scores
        ]
        best.append(
            max([*candidates, best[-1] + scores.get(run[end - 1], unknown_score)])
        )
    return best[-1]


def expected_word_counts(run, probabilities):
    segmentations = [
        (words, math.prod(probabilities[word] for word in words))
        for words in enumerate_segmentations(run, probabilities)
    ]
    total = sum(weight for _, weight in segmentations)
    counts = Counter()
    for words, weight in segmentations:
        for word in words:
            counts[word] += weight / total
    return counts
