"""Cutting-stock solver for a length histogram (Gilmore and Gomory, Operations Research 1961).

A pattern specifies how many items of each length share one sequence. A linear program (LP) decides
how often to use each pattern. There are too many to enumerate, so column generation solves a
knapsack subproblem to find patterns with negative reduced cost at the current dual prices. Time
and memory depend only on the capacity (memory quadratically), not on the number of items.
"""

from collections import Counter

import numpy as np

# Maps each item length to its count in one sequence.
Pattern = Counter[int]

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 96


def plan_patterns(
    demand: dict[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    max_pricings: int = 100,
) -> list[tuple[Pattern, int]]:
    """Return patterns and usage counts that exactly meet the `demand` for each length.

    The LP stops once it is provably within `tolerance` or half a sequence of its optimum, or
    after `max_pricings` pricing rounds. Stopping early adds padding but never drops items. Usage
    counts are rounded down, and the small residual demand is packed greedily.
    """
    if not demand:
        return []
    plan, residual = [], dict(demand)
    for pattern, uses in solve_relaxation(demand, capacity, tolerance, max_pricings):
        int_uses = min(
            int(uses + _EPSILON),
            *(residual[length] // n for length, n in pattern.items()),
        )
        if int_uses > 0:
            plan.append((pattern, int_uses))
            for length, count in pattern.items():
                residual[length] -= count * int_uses
    return plan + pack_greedily(residual, capacity)


def pack_greedily(
    demand: dict[int, int], capacity: int, fractional: bool = False
) -> list[tuple[Pattern, float]]:
    """Seed each pattern with the longest remaining item and repeat it until a length is exhausted.

    With `fractional` usage counts, each pattern exhausts exactly one length, so they form a basis.
    """
    residual, plan = np.zeros(capacity + 1), []
    residual[list(demand)] = list(demand.values())
    while residual.any():
        pattern = _next_pattern(residual, np.divide if fractional else np.floor_divide)
        bottleneck = min(pattern, key=lambda length: residual[length] / pattern[length])
        uses = residual[bottleneck] / pattern[bottleneck]
        plan.append((pattern, uses := uses if fractional else int(uses)))
        for length, count in pattern.items():
            residual[length] -= count * uses
            if fractional:
                residual[length] = (
                    0 if length == bottleneck else max(residual[length], _EPSILON)
                )
    return plan


def _next_pattern(residual: np.ndarray, divide: np.ufunc) -> Pattern:
    """Build a pattern, preferring an exact fit, then the most common exact pair, then the longest."""
    pattern = Counter()
    free_space = len(residual) - 1
    supply = residual.copy()
    while (fitting := supply[: free_space + 1]).any():
        pair_counts = np.minimum(fitting, fitting[::-1])
        use_pair = pattern and not fitting[free_space] and pair_counts.any()
        length = int(pair_counts.argmax() if use_pair else np.flatnonzero(fitting)[-1])
        pattern[length] += 1
        supply[length] = divide(residual[length], pattern[length] + 1)
        free_space -= length
    return pattern


def solve_relaxation(
    demand: dict[int, int], capacity: int, tolerance: float, max_pricings: int
) -> list[tuple[Pattern, float]]:
    """Solve the LP relaxation by column generation, minimising total uses subject to the demand."""
    lengths = np.array(sorted(demand))
    demands = np.array([demand[length] for length in lengths], float)
    initial_patterns = np.zeros((len(lengths), len(lengths)))
    for row, (pattern, _) in zip(
        initial_patterns, pack_greedily(demand, capacity, True), strict=True
    ):
        row[np.searchsorted(lengths, list(pattern))] = list(pattern.values())

    basis = _Basis(initial_patterns, demands)
    lower_bound = demands @ lengths / capacity
    for _ in range(max_pricings):
        columns = find_best_patterns(lengths, basis.prices, capacity)
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible.
        lower_bound = max(
            lower_bound, basis.prices @ demands / (columns @ basis.prices).max()
        )
        if basis.uses.sum() - lower_bound <= max(tolerance * lower_bound, 0.5):
            break
        basis.admit(columns)
    return [
        (Counter({int(lengths[i]): int(row[i]) for i in np.flatnonzero(row)}), uses)
        for row, uses in zip(basis.patterns, basis.uses, strict=True)
    ]


class _Basis:
    """A simplex basis: one pattern per length, with the usage counts and dual prices."""

    def __init__(self, patterns: np.ndarray, demands: np.ndarray):
        self.patterns = patterns
        self._inverse = _invert_greedy_basis(patterns)
        self.uses, self.prices = np.maximum(
            self._inverse @ demands, 0
        ), self._inverse.sum(axis=0)

    def admit(self, columns: np.ndarray) -> None:
        """Pivot in the columns with the most negative reduced cost, batching inverse updates."""
        pattern_indices, length_indices = np.nonzero(columns)
        counts = columns[pattern_indices, length_indices]
        updates, pivot_rows = np.zeros((2, _PIVOTS_PER_PRICING, len(self.uses)))
        for i in range(_PIVOTS_PER_PRICING):
            gains = (
                np.bincount(pattern_indices, counts * self.prices[length_indices]) - 1
            )
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            item_indices = np.repeat(np.arange(len(self.uses)), columns[entering])
            correction = _linear_combination(
                pivot_rows[:i, item_indices].sum(axis=1), updates[:i]
            )
            direction = self._inverse[:, item_indices].sum(axis=1) - correction
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[
                ((self.uses[eligible] + _EPSILON) / direction[eligible]).argmin()
            ]

            pivot_rows[i] = self._inverse[leaving] - _linear_combination(
                updates[:i, leaving], pivot_rows[:i]
            )
            pivot_rows[i] /= direction[leaving]
            updates[i] = direction
            updates[i, leaving] -= 1
            step = self.uses[leaving] / direction[leaving]
            self.uses = np.maximum(self.uses - step * updates[i], 0)
            self.prices -= gains[entering] * pivot_rows[i]
            self.patterns[leaving] = columns[entering]
        self._inverse -= updates.T @ pivot_rows


def _invert_greedy_basis(patterns: np.ndarray) -> np.ndarray:
    """Invert a greedy basis by substitution, since each pattern is the last to use one length.

    LAPACK's multithreaded inversion can hang in a process that has forked, as PySpark's has.
    """
    inverse = np.zeros_like(patterns)
    n_later_patterns = (patterns[::-1] > 0).argmax(axis=0)
    for row, pivot_col in enumerate(np.argsort(-n_later_patterns)):
        prior_rows = np.flatnonzero(patterns[:row, pivot_col])
        inverse[row] = -_linear_combination(
            patterns[prior_rows, pivot_col], inverse[prior_rows]
        )
        inverse[row, pivot_col] += 1
        inverse[row] /= patterns[row, pivot_col]
    return inverse


def _linear_combination(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute weights @ rows in one thread, as threading overhead dominates on a busy machine."""
    return np.einsum("i,ij->j", weights, rows)


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, as a row of item counts.

    `lengths` must be ascending. One unbounded knapsack pass solves every size up to `capacity`.
    """
    values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(lengths)), np.int32)
    n_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(lengths[0], capacity + 1):
        candidates = (
            prices[: n_fitting[size]] + values[size - lengths[: n_fitting[size]]]
        )
        best = candidates.argmax()
        if candidates[best] > 0:
            values[size], counts[size] = candidates[best], counts[size - lengths[best]]
            counts[size, best] += 1
    patterns = counts[capacity - lengths]
    patterns[np.diag_indices(len(lengths))] += 1
    return patterns
