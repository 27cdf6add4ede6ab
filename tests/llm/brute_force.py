"""Pure Python reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_duplicate_groups(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster (doc_id, text) rows by all-pairs Jaccard similarity.

    Return (doc_id, n_shingles, component_id, kept) for each row.
    """
    shingle_sets = [build_shingles(text, shingle_size) for _, text in rows]
    min_jaccard = Fraction(threshold)
    groups = [{idx} for idx in range(len(rows))]
    candidates = [
        idx for idx, row in enumerate(rows) if shingle_sets[idx] and row[0] is not None
    ]
    for a, b in combinations(candidates, 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            groups[a] is not groups[b]
            and min_size >= 0.99 * float(min_jaccard) * max_size
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if overlap >= min_jaccard * (min_size + max_size - overlap):
                merged = groups[a] | groups[b]
                for idx in merged:
                    groups[idx] = merged
    min_ids = [min(rows[idx][0] for idx in group) for group in groups]
    return [
        (row[0], len(s), min_id, row[0] == min_id)
        for row, s, min_id in zip(rows, shingle_sets, min_ids)
    ]


def compute_source_targets(
    sizes: dict, weights: dict, scale: float, max_copies: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    targets, uncapped, budget = {}, dict(weights), scale * sum(sizes.values())
    while uncapped:
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if allocations[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = max_copies * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets
