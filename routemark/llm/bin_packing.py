"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index, with no gaps in the indices. Each gene is a whole bin.
"""

from bisect import bisect_left, insort

import numpy as np

# Limits on the number of bins that crossover injects from the second parent and that mutation removes.
_MAX_INJECTED_BINS = 12
_MAX_DISSOLVED_BINS = 24


class Island:
    """Evolves packings of ``sizes`` into bins of ``capacity``. Results are deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self._sizes, self._capacity = sizes, capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = lower_bound(sizes, capacity)

    def found(self, population_size: int) -> list[np.ndarray]:
        """Create the initial population: best-fit decreasing, plus variants with a slightly perturbed item order."""
        unassigned = np.full(len(self._sizes), -1)
        return [
            self._best_fit(unassigned, jitter=0.01 * i) for i in range(population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Breed ``n_children`` and return the fittest ``population_size`` packings, best first.

        Stops early if a packing reaches the lower bound.
        """
        population = sorted(
            ((self._cost(packing), packing) for packing in packings),
            key=lambda entry: entry[0],
        )
        for _ in range(n_children):
            del population[population_size:]
            if population[0][0][0] <= self._fewest_bins:
                break
            # Binary tournament selection: each parent is the fitter of two random candidates.
            recipient, donor = (
                population[rank][1]
                for rank in self._random.integers(len(population), size=(2, 2)).min(1)
            )
            child = self._best_fit(
                self._mutate(self.cross(recipient, donor)),
                jitter=self._random.choice([0, 0.1, 0.5]),
            )
            cost = self._cost(child)
            if all(cost != other_cost for other_cost, _ in population):
                insort(population, (cost, child), key=lambda entry: entry[0])
        return [packing for _, packing in population[:population_size]]

    def cross(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting some of the donor's fuller bins, intact, into the recipient.

        Recipient bins that would duplicate an injected item are removed. Their other items become unassigned (-1).
        """
        loads = self._fills(donor)
        sampled_bins = self._random.integers(
            len(loads), size=2 * self._random.integers(1, _MAX_INJECTED_BINS + 1)
        )
        is_injected = _items_in_bins(
            donor,
            sampled_bins[
                np.argsort(-loads[sampled_bins], kind="stable")[
                    : len(sampled_bins) // 2
                ]
            ],
        )
        child = np.where(
            _items_in_bins(recipient, recipient[is_injected]), -1, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of randomly chosen bins, favouring bins with more free space."""
        loads = self._fills(packing)
        weights = np.where(loads > 0, self._capacity - loads + 0.5, 0)
        n_bins = self._random.integers(1, _MAX_DISSOLVED_BINS + 1)
        removed_bins = self._random.choice(
            len(loads), n_bins, p=weights / weights.sum()
        )
        return np.where(_items_in_bins(packing, removed_bins), -1, packing)

    def _best_fit(self, packing: np.ndarray, jitter: float) -> np.ndarray:
        """Put each unassigned item, roughly largest first, in the bin where it leaves the least free space."""
        unassigned = np.flatnonzero(packing < 0)
        unassigned = unassigned[
            np.argsort(
                -self._sizes[unassigned]
                * self._random.uniform(1, 1 + jitter, len(unassigned)),
                kind="stable",
            )
        ]
        loads = self._fills(packing)
        partly_filled = np.flatnonzero(
            (loads > 0) & (loads <= self._capacity - self._sizes[unassigned].min())
        )
        open_bins = sorted(
            zip(
                (self._capacity - loads[partly_filled]).tolist(), partly_filled.tolist()
            )
        )
        assignments, n_bins = [], len(loads)
        for size in self._sizes[unassigned].tolist():
            index = bisect_left(open_bins, (size,))
            if index < len(open_bins):
                free_space, bin_id = open_bins.pop(index)
            else:
                free_space = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            assignments.append(bin_id)
            if free_space > size:
                insort(open_bins, (free_space - size, bin_id))
        complete = packing.copy()
        complete[unassigned] = assignments
        return (np.cumsum(np.bincount(complete) > 0) - 1)[complete]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._sizes)[1:].astype(np.int64)

    def _cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth, 1990).

    For any ``k`` up to half the capacity, an item that leaves less than ``k`` free can share its bin only with
    items smaller than ``k``. Ignoring those items, it counts as a full bin.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volumes = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    volumes = (
        (len(sizes) - cum_counts[capacity - k]) * capacity
        + cum_volumes[capacity - k]
        - cum_volumes[k - 1]
    )
    return int(
        max(
            -(-volumes.max(initial=cum_volumes[-1]) // capacity),
            len(sizes) - cum_counts[capacity // 2],
        )
    )


def _items_in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items assigned to any of ``bins``."""
    is_selected = np.zeros(packing.max() + 2, bool)
    is_selected[bins] = True
    return is_selected[packing]
