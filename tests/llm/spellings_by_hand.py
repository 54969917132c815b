"""Reference implementation that finds spelling variants by pairwise comparison of vocabulary words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_latin_words(text):
    return re.findall("[a-zÀ-ÿ]+", (text or "").translate(_LOWER_CASE))


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_length = next(
        (index for index, letter in enumerate(shorter) if letter != longer[index]),
        len(shorter),
    )
    return (
        left != right
        and shorter[prefix_length + (len(shorter) == len(longer)) :]
        == longer[prefix_length + 1 :]
    )


def compute_expected_spellings(words):
    counts = {
        word: n for word, n in Counter(words).items() if n >= 3 and len(word) >= 5
    }
    by_length = defaultdict(list)
    neighbours = {}
    corrections = {}
    for word in counts:
        by_length[len(word)].append(word)
    for word, n in counts.items():
        candidates = (
            candidate
            for length in range(len(word) - 1, len(word) + 2)
            for candidate in by_length[length]
        )
        neighbours[word] = [
            candidate for candidate in candidates if is_one_edit_apart(word, candidate)
        ]
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        if counts[most_frequent] >= 2 * n:
            corrections[word] = most_frequent
    for word, n in counts.items():
        root = word
        while root in corrections:
            root = corrections[root]
        yield word, corrections.get(word), root, n, len(neighbours[word]), counts.get(
            corrections.get(word)
        )
