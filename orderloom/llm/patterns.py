"""Plan sequence packing from a histogram of lengths (based on Krell et al., 2021).

A pattern is a tuple of piece lengths packed into one sequence. The planning cost depends only on
the sequence length, not on the number of pieces.
"""

from collections import Counter

import numpy as np

PackingPlan = Counter[tuple[int, ...]]


def plan_sequences(histogram: np.ndarray, capacity: int) -> PackingPlan:
    """Return the pattern counts needed to pack all `histogram[n]` pieces of each length n."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[1 : len(histogram)] = histogram[1:]
    plan: PackingPlan = Counter()

    def add_pattern(lengths, max_count: float) -> None:
        pattern = tuple(int(length) for length in lengths if length)
        available = min(
            remaining[length] // pattern.count(length) for length in pattern
        )
        if count := int(min(max_count, available)):
            plan[pattern] += count
            np.subtract.at(remaining, list(pattern), count)

    # Two pieces that fill a sequence exactly are part of some optimal packing (Martello and Toth,
    # 1990). Assigning those pairs first halves the number of lengths left to fit.
    for length in range(1, capacity // 2 + 1):
        add_pattern((capacity - length, length), np.inf)
    patterns = exact_patterns(remaining > 0, capacity)
    pattern_counts = fit_pattern_counts(patterns, remaining)
    for pattern_idx in np.argsort(-pattern_counts, kind="stable")[
        : np.count_nonzero(pattern_counts)
    ]:
        add_pattern(patterns[pattern_idx], pattern_counts[pattern_idx] + 1e-6)
    return plan + best_fit_decreasing(remaining, capacity)


def exact_patterns(length_mask: np.ndarray, capacity: int) -> np.ndarray:
    """Enumerate the patterns of up to three available lengths that sum to `capacity`, zero-padded."""
    is_available = np.append(True, length_mask[1:])
    patterns = [np.empty((0, 3), np.int64)]
    for shortest in np.flatnonzero(is_available[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        candidates = np.stack(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)],
            axis=1,
        )
        patterns.append(candidates[is_available[candidates].all(axis=1)])
    return np.concatenate(patterns)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = 0.01
) -> np.ndarray:
    """Fit pattern counts by non-negative least squares (Lawson-Hanson active-set method).

    Residuals are weighted by length, since a missing short piece adds little padding. The fit stops
    when no pattern's gradient exceeds `tolerance`, which is far below the cost of rounding. It uses
    no more patterns than there are distinct lengths, which keeps the rounding error small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    columns = np.ascontiguousarray(patterns.T)
    solver = _ActiveSet(weights, np.count_nonzero(histogram))
    selected = np.empty(0, np.int64)
    counts = np.empty(0)
    for _ in range(10 * len(histogram) if len(patterns) else 0):
        residual = weights * (histogram - solver.pieces(counts))
        gradients = residual[columns[0]] + residual[columns[1]] + residual[columns[2]]
        gradients[selected] = 0
        best = gradients.argmax()
        if gradients[best] <= tolerance or not solver.add(
            patterns[best], gradients[best]
        ):
            break
        selected = np.append(selected, best)
        counts = np.append(counts, 0)
        while (negative := np.flatnonzero(solver.solution < 0)).size:
            # Step towards the solution until a count reaches zero, then remove that pattern.
            step_sizes = counts[negative] / (counts - solver.solution)[negative]
            blocking = negative[step_sizes.argmin()]
            counts = np.maximum(
                counts + step_sizes.min() * (solver.solution - counts), 0
            )
            solver.remove(blocking)
            selected[blocking], counts[blocking] = selected[-1], counts[-1]
            selected, counts = selected[:-1], counts[:-1]
        counts = solver.solution.copy()
    return np.bincount(selected, counts, len(patterns))


class _ActiveSet:
    """Maintains the least-squares `solution` incrementally as patterns are added and removed.

    Each change is a rank-one update to the inverse Gram matrix. Updates are buffered and applied
    in batches, which is much faster.
    """

    def __init__(self, weights: np.ndarray, max_patterns: int):
        self._weights = weights
        self._patterns = np.empty((0, 3), np.int64)
        self._inverse = np.zeros((max_patterns, max_patterns))
        self._steps = np.zeros((32, max_patterns))
        self._scales = np.zeros(32)
        self._pending = 0
        self.solution = np.empty(0)

    def pieces(self, counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._patterns.ravel(), np.repeat(counts, 3), len(self._weights)
        )

    def add(self, pattern: np.ndarray, gradient: float) -> bool:
        """Append a pattern, unless it is linearly dependent on the existing ones."""
        column = np.bincount(pattern, minlength=len(self._weights))
        gram_column = (self._weights * column)[self._patterns].sum(axis=1)
        coefficients = self._combine(
            np.flatnonzero(gram_column), gram_column[gram_column > 0]
        )
        squared_residual = self._weights @ (column - self.pieces(coefficients)) ** 2
        if squared_residual < 1e-12 or len(coefficients) == len(self._inverse):
            return False
        step = np.append(-coefficients, 1)
        self._patterns = np.vstack([self._patterns, pattern])
        self.solution = np.append(self.solution, 0) + step * gradient / squared_residual
        self._update(step, 1 / squared_residual)
        return True

    def remove(self, index: int) -> None:
        """Remove the pattern at `index`, replacing it with the last pattern."""
        step = self._combine([index], np.ones(1))
        last = len(self._patterns) - 1
        self.solution -= step * self.solution[index] / step[index]
        self._update(step, -1 / step[index])
        for matrix in (self._inverse, self._inverse.T, self._steps.T, self._patterns):
            matrix[index] = matrix[last]
            matrix[last] = 0
        self.solution[index] = self.solution[last]
        self._patterns, self.solution = self._patterns[:last], self.solution[:last]

    def _combine(self, row_indices, factors: np.ndarray) -> np.ndarray:
        """Return a weighted sum of rows of the inverse Gram matrix, including pending updates."""
        pending = (self._scales * (self._steps[:, row_indices] @ factors)) @ self._steps
        return (factors @ self._inverse[row_indices] + pending)[: len(self._patterns)]

    def _update(self, step: np.ndarray, scale: float) -> None:
        self._steps[self._pending, : len(step)], self._scales[self._pending] = (
            step,
            scale,
        )
        self._pending += 1
        if self._pending == len(self._steps):
            self._inverse += (self._steps.T * self._scales) @ self._steps
            self._steps[:], self._pending = 0, 0


def best_fit_decreasing(histogram: np.ndarray, capacity: int) -> PackingPlan:
    """Run best-fit decreasing bin packing, batching equal-length pieces and identical sequences."""
    bins_by_space: list[list[tuple[tuple[int, ...], int]]] = [
        [] for _ in range(capacity + 1)
    ]
    bins_by_space[capacity].append(((), int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            pattern, count = bins_by_space[free_space].pop()
            copies = min(free_space // length, remaining)
            bins_used = min(count, remaining // copies)
            if bins_used < count:
                bins_by_space[free_space].append((pattern, count - bins_used))
            bins_by_space[free_space - copies * length].append(
                (pattern + (length,) * copies, bins_used)
            )
            remaining -= bins_used * copies
    plan: PackingPlan = Counter()
    for groups in bins_by_space[:capacity]:
        for pattern, count in groups:
            plan[pattern] += count
    return plan
