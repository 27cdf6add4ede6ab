"""Shingle sets, MinHash signatures, and a sequential Bayesian similarity test.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). A signature stores one byte of
each minimum (Li and König, WWW 2010), so two signatures match at a given position with
probability s + (1 - s) / 256 at Jaccard similarity s.
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from saleday.llm.batches import sizes_to_offsets

SIGNATURE_BYTES = 256
BATCH_BYTES = 32

_SHINGLE_CHUNK_SIZE = 512
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(SIGNATURE_BYTES)],
    np.uint32,
)


def shingle_sets(texts: pa.Array, width: int, *, exact: bool) -> list[np.ndarray]:
    """Return each non-null text's distinct, ASCII-lowercased `width`-word shingles as integers.

    A text with fewer than `width` words has one shingle, or none if it has no words. The integers
    are 64-bit hashes or, if `exact`, small collision-free ids comparable only within this call.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    n_words = np.bincount(
        tokens.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    if exact:
        word_ids = words.indices.to_numpy().astype(np.uint64) + 1
    else:
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_ids = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices
        ]

    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.insert(word_ids, np.repeat(np.cumsum(n_words), width - 1), 0)
    shingles = padded
    for shift in range(1, width):
        shingles = (_dictionary_encode_ngrams if exact else _hash_ngrams)(
            shingles[:-1], padded[shift:]
        )
    starts = sizes_to_offsets(n_words + width - 1)[:-1]
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    return [
        _distinct(shingles[start:end]) for start, end in zip(starts, ends, strict=True)
    ]


def _hash_ngrams(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((phrases ^ phrases >> 29) * 0xBF58476D1CE4E5B9 + words) * 0x94D049BB133111EB


def _dictionary_encode_ngrams(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (
        pa.array(phrases << 32 | words)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.uint64)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def signature(hashes: np.ndarray) -> bytes:
    """Compute the MinHash signature: one byte of the minimum shingle hash per permutation."""
    keys = (hashes >> 32).astype(np.uint32) | 1
    min_hashes = np.full(SIGNATURE_BYTES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), _SHINGLE_CHUNK_SIZE):
        permuted = np.multiply.outer(
            keys[start : start + _SHINGLE_CHUNK_SIZE], _MULTIPLIERS
        )
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes >> 1).astype(np.uint8).tobytes()


class SimilarityTest:
    """Tests pairs against a Jaccard `threshold`, with false negative rate `miss_probability`.

    The error budget is split equally between LSH banding and pruning by signature batch.
    """

    def __init__(self, threshold: float, miss_probability: float):
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        match_prob = threshold + (1 - threshold) / 256
        error_budget = miss_probability / 2
        valid_widths = [
            width
            for width in range(1, SIGNATURE_BYTES + 1)
            if (1 - match_prob**width) ** (SIGNATURE_BYTES // width) <= error_budget
        ]
        if not (0 < threshold <= 1 and valid_widths):
            raise ValueError(
                "no banding finds this threshold with this miss probability"
            )
        self.band_bytes = max(valid_widths)
        self.n_bands = SIGNATURE_BYTES // self.band_bytes
        prefix_lengths = range(BATCH_BYTES, SIGNATURE_BYTES + 1, BATCH_BYTES)
        self.fewest_matches = [
            _min_required_matches(n, match_prob, error_budget / len(prefix_lengths))
            for n in prefix_lengths
        ]

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the candidate `pairs` of row indices not pruned by any signature batch."""
        matches = np.zeros(len(pairs), np.int64)
        batches = np.split(signatures, len(self.fewest_matches), axis=1)
        for batch, min_matches in zip(batches, self.fewest_matches, strict=True):
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )


def _min_required_matches(
    n_compared: int, match_prob: float, error_budget: float
) -> int:
    """Return the number of matches a pair needs in `n_compared` positions to avoid pruning.

    With fewer matches, the posterior probability of a match rate of at least `match_prob` is below
    `error_budget`. With a uniform prior, it is P(Binomial(n_compared + 1, match_prob) <= matches).
    """
    binomial_pmf = (
        math.comb(n_compared + 1, k)
        * match_prob**k
        * (1 - match_prob) ** (n_compared + 1 - k)
        for k in range(n_compared)
    )
    return sum(posterior < error_budget for posterior in accumulate(binomial_pmf))
