"""Sequence packing plans computed from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The configuration linear
program (Gilmore and Gomory, 1961) chooses how often to use each one to cover all pieces with the
fewest sequences. Its size depends only on the sequence capacity, not on the corpus.
"""

import bisect
import collections

import numpy as np

from tallyhouse.llm.hashing import lengths_to_offsets

# Configuration: (length, count) pairs, longest first. Plan: number of sequences per configuration.
Configuration = tuple[tuple[int, int], ...]
Plan = collections.Counter[Configuration]

_UPDATES_PER_PHASE = 100
# Primal step sizes for the first and last phases. The dual (price) step is inversely proportional.
_STEPS = (2.0, 200.0)
# Prune a configuration once it covers less than this fraction of demand for each of its lengths.
_TOLERANCE = 1e-4


def plan_sequences(demand: np.ndarray, phases: int = 24) -> Plan:
    """Build a packing plan with exactly ``demand[length]`` pieces of each length.

    The capacity is ``len(demand) - 1``. Column generation starts from a best-fit packing. Each phase
    adds the improving configurations at the current dual prices and updates the weights. The
    solution is rounded every fourth phase. Returns the plan with the fewest sequences found,
    breaking ties in favor of the latest.
    """
    best_plan = pack_best_fit(demand)
    if not best_plan:
        return best_plan
    program = _LinearProgram(demand, best_plan)
    for phase, step_size in enumerate(np.geomspace(*_STEPS, phases)):
        program.admit(_find_improving_configurations(program.prices))
        program.update(step_size)
        if (phases - phase) % 4 == 1:
            best_plan = min(program.rounded(), best_plan, key=collections.Counter.total)
    return best_plan


def pack_best_fit(demand: np.ndarray, initial_plan: Plan | None = None) -> Plan:
    """Pack pieces using best-fit decreasing, placing pieces of equal length in bulk."""
    capacity = len(demand) - 1
    bins_by_space: dict[int, Plan] = collections.defaultdict(collections.Counter)
    free_spaces: list[int] = []

    def add_bins(configuration: Configuration, free_space: int, count: int) -> None:
        if count:
            if not bins_by_space[free_space]:
                bisect.insort(free_spaces, free_space)
            bins_by_space[free_space][configuration] += count

    for configuration, count in (initial_plan or {}).items():
        add_bins(
            configuration, capacity - sum(size * n for size, n in configuration), count
        )
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            free_space, configuration, count = capacity, (), remaining
            if (index := bisect.bisect_left(free_spaces, length)) < len(free_spaces):
                free_space = free_spaces[index]
                configuration, count = bins_by_space[free_space].popitem()
                if not bins_by_space[free_space]:
                    del free_spaces[index]
            per_bin = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_bin)
            add_bins(
                _add_pieces(configuration, length, per_bin),
                free_space - per_bin * length,
                n_filled,
            )
            add_bins(
                configuration, free_space, count - n_filled if configuration else 0
            )
            remaining -= per_bin * n_filled
    return collections.Counter(
        {key: n for plan in bins_by_space.values() for key, n in plan.items()}
    )


class _LinearProgram:
    """Restricted master LP over the configurations added so far, with one dual price per length."""

    def __init__(self, demand: np.ndarray, start: Plan):
        self.prices = np.where(
            demand > 0, np.arange(len(demand)) / (len(demand) - 1), 0
        )
        self._demand = demand
        self._per_piece = 1 / np.maximum(demand, 1)
        self._load(dict(start))

    def admit(self, configurations: list[Configuration]) -> None:
        """Prune inactive configurations and add the new ones with a small initial weight."""
        coverage = (
            np.repeat(self._uses, self._widths)
            * self._counts
            * self._per_piece[self._lengths]
        )
        is_active = np.maximum.reduceat(coverage, self._firsts) > _TOLERANCE
        weights = {
            configuration: min(self._demand[length] / n for length, n in configuration)
            / 100
            for configuration in configurations
        }
        for index in np.flatnonzero(is_active):
            configuration = self._configurations[index]
            weights[configuration] = max(
                self._uses[index], weights.get(configuration, 0)
            )
        self._load(weights)

    def update(self, step_size: float) -> None:
        """Apply multiplicative weights updates to the primal and dual variables.

        A configuration's weight increases when its total price exceeds the cost of one sequence,
        and a length's price increases when its demand is not covered. Price updates use coverage
        extrapolated one step ahead to prevent oscillation.
        """
        previous_coverage = self._coverage()
        for _ in range(_UPDATES_PER_PHASE):
            values = np.add.reduceat(
                self.prices[self._lengths] * self._counts, self._firsts
            )
            self._uses *= np.exp(np.clip(step_size * (values - 1), -1, 1))
            coverage = self._coverage()
            self.prices *= np.exp(
                np.clip(1 - (2 * coverage - previous_coverage), -2, 2) * 0.8 / step_size
            )
            previous_coverage = coverage

    def rounded(self) -> Plan:
        """Round the solution to integer counts and pack the remaining pieces by best fit."""
        remaining = self._demand.tolist()
        plan = collections.Counter()
        rounded_weights = np.floor(self._uses + 0.05)
        for index in np.argsort(-rounded_weights, kind="stable")[
            : np.count_nonzero(rounded_weights)
        ]:
            configuration = self._configurations[index]
            count = min(
                int(rounded_weights[index]),
                *(remaining[length] // n for length, n in configuration),
            )
            plan[configuration] = count
            for length, n in configuration:
                remaining[length] -= n * count
        return pack_best_fit(np.array(remaining), plan)

    def _coverage(self) -> np.ndarray:
        piece_counts = np.repeat(self._uses, self._widths) * self._counts
        return (
            np.bincount(self._lengths, piece_counts, len(self._demand))
            * self._per_piece
        )

    def _load(self, weights: dict[Configuration, float]) -> None:
        self._configurations = list(weights)
        self._uses = np.array(list(weights.values()), float)
        self._widths = np.array([len(configuration) for configuration in weights])
        self._firsts = lengths_to_offsets(self._widths)[:-1]
        self._lengths, counts = np.array(
            [pair for key in weights for pair in key]
        ).T.copy()
        self._counts = counts.astype(float)


def _find_improving_configurations(prices: np.ndarray) -> list[Configuration]:
    """Return the highest-value configuration containing each length, if its value exceeds 1.

    A single unbounded knapsack table gives the best way to fill the space left by any first piece.
    """
    capacity = len(prices) - 1
    best_values = np.zeros(capacity + 1)
    last_lengths = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        # Lengths with no demand have a price of zero and represent unused space.
        candidates = best_values[:space] + prices[space:0:-1]
        remainder = int(candidates.argmax())
        best_values[space], last_lengths[space] = (
            candidates[remainder],
            space - remainder,
        )

    solutions: list[Configuration] = [()]
    for space in range(1, capacity + 1):
        partial = solutions[space - last_lengths[space]]
        solutions.append(
            _add_pieces(partial, last_lengths[space], 1)
            if prices[last_lengths[space]]
            else partial
        )
    improving_lengths = np.flatnonzero(
        (prices > 0) & (prices + best_values[::-1] > 1 - 1e-9)
    ).tolist()
    return [
        _add_pieces(solutions[capacity - length], length, 1)
        for length in improving_lengths
    ]


def _add_pieces(configuration: Configuration, length: int, count: int) -> Configuration:
    counts_by_length = dict(configuration)
    counts_by_length[length] = counts_by_length.get(length, 0) + count
    return tuple(sorted(counts_by_length.items(), reverse=True))
