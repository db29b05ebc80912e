"""Plan a Hamming-distance join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in some partition. Any
such allocation is valid, so each fingerprint uses the one that minimizes its candidates: -1 skips a partition in
which its value is frequent. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

N_BITS = 64
HISTOGRAM_BITS = 16

# Shuffling one more probe costs about as much as verifying this many candidates.
_PROBE_COST = 32

Bits = tuple[int, ...]


def to_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, N_BITS
    )


def bit_mask(bits: Sequence[int]) -> np.int64:
    """Return a signed 64-bit mask with only the given bits set."""
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def gather_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low bits of an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _n_probes(width: int, threshold: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(threshold + 1))


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count for random fingerprints. Larger inputs favour wider keys and more probes."""

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        probes = sum(
            _n_probes(width, (distance - rank) // n_partitions)
            for rank in range(n_partitions)
        )
        return probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[Bits]:
    """Greedily group bits into balanced partitions, seeding each with the bit most correlated with those unassigned.

    ``cooccurrence[i, j]`` counts the fingerprints with both bits i and j set. Grouping correlated bits confines their
    skew to a few partitions, which threshold allocation can then avoid.
    """
    means = np.diag(cooccurrence) / n_fingerprints
    variances = np.maximum(means * (1 - means), 1e-12)
    affinity = (cooccurrence / n_fingerprints - np.outer(means, means)) ** 2 / np.outer(
        variances, variances
    )
    np.fill_diagonal(affinity, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members: list[int] = []
        for _ in range(width):
            members.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(members))
    return partitions


def histogram_fields(partition: Bits) -> list[Bits]:
    """Split a partition into fields of at most ``HISTOGRAM_BITS`` bits, narrow enough for a full histogram."""
    return [
        tuple(field.tolist())
        for field in np.array_split(partition, -(-len(partition) // HISTOGRAM_BITS))
    ]


def neighbour_shares(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at each exact Hamming distance from each value of a field."""
    shares = np.zeros((distance + 1, len(histogram)), np.float32)
    shares[0] = histogram / histogram.sum()
    for bit in range(len(histogram).bit_length() - 1):
        shares[1:] += shares[:-1, np.arange(len(histogram)) ^ 1 << bit]
    return shares


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest thresholds by partition and fingerprint for ``costs[partition, threshold + 1, fingerprint]``.

    Uses dynamic programming to distribute a budget of ``distance + 1`` threshold increments across the partitions.
    """
    n_partitions, n_levels, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    increments = np.zeros((n_partitions, n_fingerprints), int)
    remaining = np.full(n_fingerprints, n_levels - 1)
    for partition in reversed(range(1, n_partitions)):
        increments[partition] = choices[partition - 1][
            remaining, np.arange(n_fingerprints)
        ]
        remaining -= increments[partition]
    increments[0] = remaining
    return increments - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the :func:`neighbour_shares` of their fields. Plan size is independent of input size."""

    distance: int
    n_fingerprints: int
    partitions: Sequence[Bits]
    shares: dict[Bits, np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the threshold for each partition and fingerprint."""
        return allocate_thresholds(
            np.array([self._costs(fingerprints, bits) for bits in self.partitions])
        )

    def _costs(self, fingerprints: np.ndarray, partition: Bits) -> np.ndarray:
        """Estimate candidate plus probe cost at each threshold from -1, assuming the fields are independent."""
        levels = range(self.distance + 1)
        fields = histogram_fields(partition)
        shares, *other_shares = (
            self.shares[bits][:, gather_bits(fingerprints, bits)] for bits in fields
        )
        for field_shares in other_shares:
            shares = np.array(
                [
                    (shares[level::-1] * field_shares[: level + 1]).sum(axis=0)
                    for level in levels
                ]
            )
        # The exact-match probe is free: it reuses the row that indexes the fingerprint in its own bucket.
        probes = np.array(
            [_n_probes(len(partition), level) - 1 for level in levels], float
        )
        costs = (
            shares.cumsum(axis=0) * self.n_fingerprints + _PROBE_COST * probes[:, None]
        )
        return np.vstack([np.zeros(len(fingerprints)), costs])

    def signatures(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """Yield the fingerprint row indices and bucket columns for all index entries and probes."""
        all_rows = np.arange(len(fingerprints))
        for partition_id, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints), strict=True)
        ):
            keys = fingerprints & bit_mask(bits)
            for n_flips in range(max(thresholds.max(), 0) + 1):
                flip_masks = np.array(
                    [bit_mask(flipped) for flipped in combinations(bits, n_flips)]
                )
                source_rows = (
                    np.flatnonzero(thresholds >= n_flips) if n_flips else all_rows
                )
                rows = np.repeat(source_rows, len(flip_masks))
                yield rows, {
                    "key": (keys[source_rows, None] ^ flip_masks).ravel(),
                    "partition": np.full(len(rows), partition_id, np.int8),
                    "is_entry": np.full(len(rows), n_flips == 0),
                    "is_probe": thresholds[rows] >= 0,
                }
