"""Hamming search planning with the generalised pigeonhole principle (Qin et al., ICDE 2018).

The bits are split into partitions, each with a threshold of at least -1, such that the sum of
``threshold + 1`` equals ``max_distance + 1``. Any two fingerprints within ``max_distance`` are then
within the threshold in at least one partition. Partitions with threshold -1 are skipped, so it is
cheaper to group correlated, low-entropy bits together and allocate the threshold budget to the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# Approximate cost of shuffling one probe, measured in comparisons within a task.
PROBE_COST = 50


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions and the maximum Hamming distance between candidates on those bits."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[tuple[int, ...]]:
        """Return every combination of up to ``threshold`` bits to flip when generating probes."""
        return [
            bits
            for n in range(self.threshold + 1)
            for bits in combinations(self.bits, n)
        ]


@dataclass(frozen=True)
class BitStatistics:
    """The fingerprint count and a co-occurrence matrix of how often each pair of bits is set."""

    count: int
    both: np.ndarray

    def joint(self, a: int, b: int) -> np.ndarray:
        """Return the smoothed 2x2 joint distribution of bits ``a`` and ``b``."""
        ones_a = self.both[a, a]
        ones_b = self.both[b, b]
        ones_both = self.both[a, b]
        counts = [
            [self.count - ones_a - ones_b + ones_both, ones_b - ones_both],
            [ones_a - ones_both, ones_both],
        ]
        return (np.array(counts) + 0.25) / (self.count + 1)

    def correlation(self) -> np.ndarray:
        """Return how far each bit pair's agreement rate is from 50%, scaled to [0, 1].

        Constant bits also count as correlated with each other.
        """
        ones = np.diag(self.both)
        mismatches = ones[:, None] + ones[None, :] - 2 * self.both
        strength = np.abs(1 - 2 * mismatches / max(1, self.count))
        np.fill_diagonal(strength, 0)
        return strength

    def distances(self, bits: Sequence[int]) -> np.ndarray:
        """Estimate the distribution of the Hamming distance between two fingerprints on ``bits``.

        Mismatches are modelled as a Markov chain, with each bit conditioned on the previous one.
        """
        p_one = (self.both[bits[0], bits[0]] + 0.5) / (self.count + 1)
        probs = np.zeros((2, len(bits) + 1))
        probs[1, 1] = 2 * p_one * (1 - p_one)
        probs[0, 0] = 1 - probs[1, 1]
        for previous_bit, bit in pairwise(bits):
            joint = self.joint(previous_bit, bit)
            mismatch_joint = np.array(
                [[np.sum(joint * joint[::x, ::y]) for y in (1, -1)] for x in (1, -1)]
            )
            p_match, p_mismatch = (
                mismatch_joint / mismatch_joint.sum(axis=1, keepdims=True)
            ).T @ probs
            probs = np.array([p_match, np.roll(p_mismatch, 1)])
        return probs.sum(axis=0)


def plan_search(statistics: BitStatistics, max_distance: int) -> list[BitPartition]:
    """Return the partitions and thresholds with the lowest estimated cost per fingerprint."""

    def estimate_costs(bits: Sequence[int]) -> list[float]:
        thresholds = range(min(max_distance, len(bits)) + 1)
        n_probes = np.cumsum([float(math.comb(len(bits), n)) for n in thresholds])
        n_candidates = (
            statistics.count * np.cumsum(statistics.distances(bits))[thresholds]
        )
        return list(PROBE_COST * n_probes + n_candidates)

    plans = []
    for n_groups in range(1, min(max_distance + 2, len(statistics.both)) + 1):
        groups = group_bits(statistics.correlation(), n_groups)
        cost, thresholds = allocate_thresholds(
            [estimate_costs(bits) for bits in groups], max_distance
        )
        plans.append((cost, list(map(BitPartition, groups, thresholds))))
    return min(plans, key=lambda plan: plan[0])[1]


def group_bits(correlation: np.ndarray, n_groups: int) -> list[tuple[int, ...]]:
    """Build similarly sized groups of bits by greedily adding the most correlated unassigned bit."""
    unassigned = list(range(len(correlation)))
    groups = []
    for groups_left in range(n_groups, 0, -1):
        group_size = len(unassigned) // groups_left
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds, given ``costs[partition][threshold]``.

    Uses dynamic programming over the partitions, where the state is how much of the
    ``max_distance + 1`` budget has been allocated.
    """
    best = {0: (0.0, ())}
    for partition_costs in costs:
        next_best = {}
        for used_budget, (total_cost, thresholds) in best.items():
            for allocation, cost in enumerate(
                [0.0, *partition_costs][: max_distance + 2 - used_budget]
            ):
                candidate = (total_cost + cost, (*thresholds, allocation - 1))
                next_best[used_budget + allocation] = min(
                    candidate, next_best.get(used_budget + allocation, candidate)
                )
        best = next_best
    return best[max_distance + 1]
