"""Bin packing that minimises the number of bins, given only the item count for each size.

This is the cutting-stock problem, solved by column generation (Gilmore and Gomory, 1961). A pattern
specifies how many items of each size share a bin. A linear program (LP) chooses how often to use
the known patterns, and a knapsack over its dual prices finds better ones. The running time depends
only on the capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

Plan = list[tuple[tuple[int, ...], int]]

# Column generation stops once the LP is provably within this optimality gap.
_RELATIVE_GAP, _ABSOLUTE_GAP = 5e-4, 0.5
_EPSILON = 1e-7


def plan_bin_packing(demand: np.ndarray) -> Plan:
    """Return ``(sizes, num_bins)`` entries that pack exactly ``demand[size]`` items of each size.

    The bin capacity is ``len(demand) - 1``, and ``demand[0]`` must be 0. Pattern counts are
    rounded down, and the few remaining items are packed with first-fit decreasing.
    """
    plan, remaining = [], demand.copy()
    for pattern, bin_count in zip(*solve_relaxation(demand)):
        used_sizes = np.flatnonzero(pattern)
        num_bins = min(
            int(bin_count + 1e-3), (remaining[used_sizes] // pattern[used_sizes]).min()
        )
        if num_bins > 0:
            plan.append(_to_plan_entry(pattern, num_bins))
            remaining -= num_bins * pattern
    # With few items per size, the rounded LP solution can be worse than first-fit decreasing.
    return min(
        plan + _first_fit_decreasing(remaining),
        _first_fit_decreasing(demand),
        key=count_bins,
    )


def count_bins(plan: Plan) -> int:
    return sum(num_bins for _, num_bins in plan)


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex. Return patterns and their fractional bin counts."""
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    # Perturb the demand so that the simplex method does not stall on degenerate pivots.
    perturbed_demand = demand[sizes] + np.random.default_rng(0).uniform(
        0, 1e-4, len(sizes)
    )
    basis = _build_greedy_basis(sizes, perturbed_demand, capacity)
    lower_bound = perturbed_demand @ sizes / capacity
    inverse = _invert_upper_triangular(basis.T)
    bin_counts = inverse @ perturbed_demand

    while bin_counts.sum() - lower_bound > max(
        _ABSOLUTE_GAP, _RELATIVE_GAP * lower_bound
    ):
        dual_prices = inverse.sum(axis=0)
        candidates = _find_best_patterns(sizes, dual_prices, capacity)
        gains = candidates @ dual_prices - 1
        if gains.max() <= _EPSILON:
            break
        lower_bound = max(lower_bound, bin_counts.sum() / (1 + gains.max()))
        min_gain = max(_EPSILON, gains.max() / 10)
        while gains.max() > min_gain:
            entering = candidates[gains.argmax()]
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            leaving = eligible_rows[
                (bin_counts[eligible_rows] / direction[eligible_rows]).argmin()
            ]

            pivot_row = inverse[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            bin_counts -= step * direction
            inverse[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering,
            )
            gains -= gains.max() * (candidates @ pivot_row)

    patterns = np.zeros((len(sizes), capacity + 1), np.int64)
    patterns[:, sizes] = basis
    return patterns, bin_counts


def _find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, using one unbounded knapsack table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        num_fitting = np.searchsorted(sizes, subcapacity, "right")
        candidate_values = (
            best_values[subcapacity - sizes[:num_fitting]] + dual_prices[:num_fitting]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[best],
                best_patterns[subcapacity - sizes[best]],
            )
            best_patterns[subcapacity, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis: meet each size's demand, filling gaps with smaller sizes in demand."""
    basis = np.zeros((len(sizes), len(sizes)))
    remaining = demand.copy()
    for i in reversed(range(len(sizes))):
        basis[i, i], free_space = divmod(capacity, sizes[i])
        num_bins = remaining[i] / basis[i, i]
        while len(
            candidates := np.flatnonzero(
                (sizes[:i] <= free_space) & (remaining[:i] > num_bins)
            )
        ):
            basis[i, candidates[-1]] += 1
            remaining[candidates[-1]] -= num_bins
            free_space -= sizes[candidates[-1]]
    return basis


def _invert_upper_triangular(matrix: np.ndarray) -> np.ndarray:
    """Invert by back substitution. OpenBLAS's inversion can hang in a process that started Spark."""
    inverse = np.eye(len(matrix))
    for row in reversed(range(len(matrix))):
        off_diagonal = np.flatnonzero(matrix[row])[1:]
        inverse[row] = (
            inverse[row] - matrix[row, off_diagonal] @ inverse[off_diagonal]
        ) / matrix[row, row]
    return inverse


def _first_fit_decreasing(demand: np.ndarray) -> Plan:
    """Pack items with first-fit decreasing, one pattern at a time."""
    plan, remaining = [], demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        while len(
            fitting_sizes := np.flatnonzero((remaining - pattern)[: free_space + 1])
        ):
            size = fitting_sizes[-1]
            pattern[size] = min(remaining[size], free_space // size)
            free_space -= size * pattern[size]
        num_bins = (remaining[pattern > 0] // pattern[pattern > 0]).min()
        plan.append(_to_plan_entry(pattern, num_bins))
        remaining -= num_bins * pattern
    return plan


def _to_plan_entry(pattern: np.ndarray, num_bins: int) -> tuple[tuple[int, ...], int]:
    return tuple(np.repeat(np.arange(len(pattern)), pattern)[::-1].tolist()), int(
        num_bins
    )
