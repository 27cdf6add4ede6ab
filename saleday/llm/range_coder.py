"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes that advance in lockstep, each with its own range coder, so every
operation is vectorized over thousands of ids. All lanes share one model, which is reset for each
block and updated after each step with the same ids during encoding and decoding. All results are
exact integers, so decoding is deterministic across machines.
"""

import struct
import zlib

import numpy as np

from saleday.llm.batches import sizes_to_offsets

MAX_ID = 2**19 - 1

_LANE_IDS = 512
_WEIGHT_BITS, _MAX_COUNT_BITS = 10, 20
_WORD_BITS = 32
_MIN_RANGE = 1 << 31
_TRUST_BITS = 3
_MAX_TRUST = (1 << _TRUST_BITS) - 1
_STATES = 2 << 2 * _TRUST_BITS
_ORDER2_BITS = 18
_RECOUNT_STEPS = 128
# Weights converge quickly, so after the warm-up steps they are only updated periodically.
_EARLY_STEPS, _REWEIGH_STEPS = 32, 8
_HEADER = "<QI"


class _Mixture:
    """P(x) = w0 * frequency(x) + w1 * [x = order-1 prediction] + w2 * [x = order-2 prediction].

    Order 0 counts all symbols. For each context (the last one or two symbols), orders 1 and 2
    predict the next symbol by streaming majority vote and use the vote counter as a confidence
    score. Weights are learned per combination of both scores and whether the predictions agree.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._count_bits = min(n_symbols.bit_length() + 5, _MAX_COUNT_BITS)
        self.total_bits = self._count_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._votes = [
            np.zeros(n_symbols, np.int32),
            np.zeros(1 << _ORDER2_BITS, np.int32),
        ]
        self._contexts = [np.zeros(n_lanes, np.int64)] * 2
        self._wins = np.ones((3, _STATES), np.int64)
        self._steps = 0
        self._scale_counts()
        self._scale_wins()

    def _scale_counts(self) -> None:
        remaining_mass = (1 << self._count_bits) - len(self._counts)
        self._sizes = (1 + self._counts * remaining_mass // self._counts.sum()).astype(
            np.int32
        )
        self._below = sizes_to_offsets(self._sizes).astype(np.int32)
        self._symbol_at = None

    def _scale_wins(self) -> None:
        weights = 1 + self._wins * ((1 << _WEIGHT_BITS) - 3) // self._wins.sum(axis=0)
        weights[1:] <<= self._count_bits
        self._weights = weights.astype(np.int32)

    def predict(self) -> None:
        """Look up the predictions and mixture weights for each lane's next symbol."""
        votes = list(map(_take_unchecked, self._votes, self._contexts))
        self._guesses = [vote >> _TRUST_BITS for vote in votes]
        self._trusts = [vote.astype(np.uint8) & _MAX_TRUST for vote in votes]
        predictions_agree = (self._guesses[0] == self._guesses[1]).view(np.uint8)
        confidence_index = self._trusts[0] * (_MAX_TRUST + 1) + self._trusts[1]
        self._state = (2 * confidence_index + predictions_agree).astype(np.intp)
        self._weight, *self._masses = (
            _take_unchecked(weights, self._state) for weights in self._weights
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval within [0, 2 ** total_bits)."""
        indices = symbols.astype(np.intp)
        start, size = (
            self._weight * _take_unchecked(table, indices)
            for table in (self._below, self._sizes)
        )
        for prediction, mass in zip(self._guesses, self._masses):
            start += mass * (symbols > prediction)
            size += mass * (symbols == prediction)
        return start, size

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Invert `interval`: subtract the prediction masses, then look up the order-0 symbol."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        (pred1, pred2), (mass1, mass2) = self._guesses, self._masses
        offset1 = (
            points
            - self._weight * _take_unchecked(self._below, pred1)
            - mass2 * (pred2 < pred1)
        )
        offset2 = (
            points
            - self._weight * _take_unchecked(self._below, pred2)
            - mass1 * (pred1 <= pred2)
        )
        for offset, mass in ((offset1, mass1), (offset2, mass2)):
            points = points - np.minimum(offset, mass) * (offset > 0)
        return _take_unchecked(self._symbol_at, (points / self._weight).astype(np.intp))

    def learn(self, symbols: np.ndarray) -> None:
        hits = [(symbols == prediction).view(np.uint8) for prediction in self._guesses]
        if self._steps < _EARLY_STEPS or self._steps % _REWEIGH_STEPS == 0:
            win_indices = (
                np.maximum(hits[0], 2 * hits[1]).astype(np.intp) * _STATES + self._state
            )
            self._wins += np.bincount(win_indices, minlength=3 * _STATES).reshape(3, -1)
            self._scale_wins()

        for order, hit in enumerate(hits):
            prediction, confidence = self._guesses[order], self._trusts[order]
            should_replace = (confidence == 0).view(np.uint8)
            prediction = prediction + (symbols - prediction) * should_replace
            confidence = confidence + 2 * (hit | should_replace) - 1
            confidence -= (confidence > _MAX_TRUST).view(np.uint8)
            # If lanes share a context, the last lane's update overwrites the others.
            self._votes[order][self._contexts[order]] = (
                prediction << _TRUST_BITS | confidence
            )

        last_symbols = symbols.view(np.uint32)
        context_hash = (
            self._contexts[0].astype(np.uint32) * 0x2545F491 + last_symbols * 0x9E3779B1
        )
        self._contexts = [
            last_symbols.astype(np.intp),
            (context_hash >> (32 - _ORDER2_BITS)).astype(np.intp),
        ]
        self._uncounted.append(symbols)
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _RECOUNT_STEPS == 0:
            pending_symbols, self._uncounted = np.concatenate(self._uncounted), []
            self._counts += 4 * np.bincount(
                pending_symbols, minlength=len(self._counts)
            )
            self._scale_counts()


def _take_unchecked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `table[places]`, assuming all indices are in bounds."""
    return table.take(places, mode="wrap")


def _fast_floor_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Return `values // divisors` for quotients below 2 ** 30.

    Rounding and correcting a float64 estimate is faster than integer division.
    """
    estimates = (values / divisors + 0.5).astype(np.int32)
    return estimates - (estimates * divisors > values)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(-(-n_ids // _LANE_IDS), 1)
    return n_lanes, -(-n_ids // n_lanes)


def encode_ids(ids: np.ndarray) -> bytes:
    """Encode token ids as a count, an alphabet bitmap and all lanes' code words in decode order."""
    if ids.max(initial=0) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} cannot be coded")
    n_lanes, n_steps = _lane_shape(len(ids))
    grid = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    is_present = np.bincount(ids, minlength=1) > 0
    is_present[0] = True
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    model = _Mixture(int(is_present.sum()), n_lanes)

    # Each lane's code is a big integer in base 2 ** 32. Carry propagation is deferred to the end.
    digit, shifts = np.zeros(n_lanes, np.int64), []
    width = np.full(n_lanes, 1 << _WORD_BITS)
    for row in grid:
        symbols = _take_unchecked(id_to_symbol, row)
        model.predict()
        start, size = model.interval(symbols)
        unit = width >> model.total_bits
        digit += unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        shifts.append((renorm_lanes, digit[renorm_lanes]))
        digit[renorm_lanes] = 0
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbols)

    words = []
    for lanes, earlier_digits in reversed(shifts):
        later_digits = digit[lanes]
        words.append(later_digits.astype("<u4"))
        digit[lanes] = earlier_digits + (later_digits >> _WORD_BITS)
    alphabet = zlib.compress(np.packbits(is_present))
    header = struct.pack(_HEADER, len(ids), len(alphabet))
    return b"".join([header, alphabet, digit.astype("<u4"), *reversed(words)])


def decode_ids(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode_ids` into the original token ids."""
    n_ids, alphabet_bytes = struct.unpack_from(_HEADER, encoded)
    n_lanes, n_steps = _lane_shape(n_ids)
    alphabet_offset = struct.calcsize(_HEADER)
    words_offset = alphabet_offset + alphabet_bytes
    is_present = np.unpackbits(
        np.frombuffer(zlib.decompress(encoded[alphabet_offset:words_offset]), np.uint8)
    )
    symbol_to_id = np.flatnonzero(is_present).astype("<u4")
    words = np.frombuffer(encoded, "<u4", offset=words_offset).astype(np.int64)
    model = _Mixture(len(symbol_to_id), n_lanes)

    grid = np.empty((n_steps, n_lanes), "<u4")
    value, words = words[:n_lanes], words[n_lanes:]
    width = np.full(n_lanes, 1 << _WORD_BITS)
    for row in grid:
        model.predict()
        unit = width >> model.total_bits
        symbols = model.symbols_at(_fast_floor_divide(value, unit))
        start, size = model.interval(symbols)
        value -= unit * start
        width = unit * size
        renorm_lanes = np.flatnonzero(width < _MIN_RANGE)
        value[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
        )
        words = words[len(renorm_lanes) :]
        width[renorm_lanes] <<= _WORD_BITS
        model.learn(symbols)
        row[:] = _take_unchecked(symbol_to_id, symbols)
    return grid.T.ravel()[:n_ids]
