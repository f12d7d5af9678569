"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin, with contiguous bin ids starting at 0. Genes
are whole bins: crossover injects well-filled bins from one parent into the other, removes the bins
that held the same items, and reinserts the unassigned items using best fit.
"""

from bisect import bisect_left, insort

import numpy as np

_MAX_INJECTED_BINS = 8
_MAX_EMPTIED_BINS = 4
_MAX_SWAPS = 12
_MAX_SWAP_ITEMS = 24


class Island:
    """The genetic operators for one list of item lengths."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self._fewest_possible = lower_bound(self._lengths, capacity)

    def founders(self) -> list[np.ndarray]:
        """Seed with best-fit decreasing, plus an exact-fit packing unless provably optimal."""
        unassigned = np.full(len(self._lengths), -1)
        greedy = self.best_fit(unassigned)
        return (
            [greedy]
            if self._optimal(greedy)
            else [greedy, self.best_fit(self._exact_fits())]
        )

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Generate up to ``n_children`` offspring and keep the ``size`` best packings by cost."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_children):
            top_costs = sorted(by_cost)[:size]
            if self._optimal(by_cost[top_costs[0]]):
                break
            first, second, donor = self._random.integers(len(top_costs), size=3)
            child = self.cross(
                by_cost[top_costs[min(first, second)]], by_cost[top_costs[donor]]
            )
            by_cost = {cost: by_cost[cost] for cost in top_costs} | {
                self.cost(child): child
            }
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fractional reward for consolidating free space."""
        fill_ratios = self._fills(packing) / self._capacity
        return float(len(fill_ratios) - np.mean(fill_ratios**2) / 2)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled bins from ``donor`` and mutate by emptying some underfilled bins."""
        injected = self._draw(self._fills(donor), _MAX_INJECTED_BINS)[donor]
        loads = self._fills(receiver)
        emptied = self._draw(self._capacity + 1 - loads, _MAX_EMPTIED_BINS)
        emptied[receiver[injected]] = True
        child = np.where(emptied[receiver], -1, receiver)
        child[injected] = len(loads) + donor[injected]
        return self.best_fit(self._trade_up(_renumber_bins(child)))

    def best_fit(self, packing: np.ndarray) -> np.ndarray:
        """Place each unassigned item (-1), longest first, in the fullest bin it fits into."""
        packing, residuals = packing.copy(), self._capacity - self._fills(packing)
        items = self._unplaced(packing)
        n_bins = len(residuals)
        usable = np.flatnonzero(
            residuals >= self._lengths[items].min(initial=self._capacity)
        )
        open_bins = np.sort(residuals[usable] << 32 | usable).tolist()
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            pos = bisect_left(open_bins, length << 32)
            if pos < len(open_bins):
                residual, bin_id = divmod(open_bins.pop(pos), 1 << 32)
            else:
                residual = self._capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            packing[item] = bin_id
            if residual > length:
                insort(open_bins, (residual - length) << 32 | bin_id)
        return packing

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Improve bin utilization by swapping in one or two unassigned items for a shorter one."""
        residuals = np.append(self._capacity - self._fills(packing), 0)
        for _ in range(_MAX_SWAPS):
            free = self._random.permutation(np.flatnonzero(packing < 0))[
                :_MAX_SWAP_ITEMS
            ]
            swap_sizes = np.add.outer(self._lengths[free], self._lengths[free])
            np.fill_diagonal(swap_sizes, self._lengths[free])
            # Find the largest replacement that fits into each amount of available space.
            size_lookup = np.zeros(2 * self._capacity + 1, np.int64)
            size_lookup[swap_sizes] = swap_sizes
            available = residuals[packing] + self._lengths
            best_sizes = np.maximum.accumulate(size_lookup)[available]
            slack = np.where(
                best_sizes > self._lengths, available - best_sizes, self._capacity
            )
            if (min_slack := slack.min()) == self._capacity:
                break
            evicted = self._random.choice(np.flatnonzero(slack == min_slack))
            residuals[packing[evicted]] = min_slack
            packing[free[np.argwhere(swap_sizes == best_sizes[evicted])[0]]] = packing[
                evicted
            ]
            packing[evicted] = -1
        return packing

    def _exact_fits(self) -> np.ndarray:
        """Group items, longest first, with one or two others that fill a bin exactly."""
        packing = np.full(len(self._lengths), -1)
        n_bins = 0
        counts = np.bincount(self._lengths, minlength=self._capacity + 1)
        by_length = [
            part.tolist()
            for part in np.split(np.argsort(self._lengths), counts.cumsum())
        ]
        for length in np.flatnonzero(counts)[::-1].tolist():
            while by_length[length]:
                first = by_length[length].pop()
                residual = self._capacity - length
                counts[length] -= 1
                if parts := self._completion(counts, residual):
                    np.subtract.at(counts, parts, 1)
                    packing[[first, *(by_length[part].pop() for part in parts)]] = (
                        n_bins
                    )
                    n_bins += 1
        return packing

    def _completion(self, counts: np.ndarray, residual: int) -> list[int]:
        """Find an available length equal to ``residual``, or else a random pair summing to it."""
        if counts[residual]:
            return [residual]
        pairs = counts[: residual + 1] * counts[residual::-1]
        pairs[residual // 2] -= residual % 2 == 0
        shorter = np.flatnonzero(pairs[: residual // 2 + 1] > 0)
        if not len(shorter):
            return []
        # Short items are saved for later, as they fit anywhere.
        part = int(shorter[int(len(shorter) * self._random.random() ** 0.25)])
        return [part, residual - part]

    def _draw(self, scores: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` random bins, heavily weighted toward high scores."""
        sort_keys = (
            self._random.exponential(size=len(scores)) / (scores / self._capacity) ** 8
        )
        kth = min(self._random.integers(max_bins), len(sort_keys) - 1)
        return sort_keys <= np.partition(sort_keys, kth)[kth]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _unplaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing < 0)
        return items[np.argsort(-self._lengths[items], kind="stable")]

    def _optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_possible


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the L2 lower bound on the number of bins (Martello and Toth, 1990)."""
    counts = np.bincount(lengths, minlength=capacity + 2)
    tail_counts = counts[::-1].cumsum()[::-1]
    tail_volume = (counts * np.arange(len(counts)))[::-1].cumsum()[::-1]
    small = np.arange(capacity // 2 + 1)
    large = capacity + 1 - small
    volume_bounds = (
        tail_counts[large] - (tail_volume[large] - tail_volume[small]) // capacity
    )
    return int(max(volume_bounds.max(), tail_counts[capacity // 2 + 1]))


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Make bin ids contiguous, leaving unassigned items as -1."""
    used = np.bincount(packing + 1) > 0
    used[0] = True
    return used.cumsum()[packing + 1] - 2
