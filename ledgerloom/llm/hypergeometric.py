"""Sample how many rows each block sends to each cell in a uniform random shuffle.

See Gustedt, "Efficient sampling of random permutations", 2008.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random matrix with fixed row and column sums, distributed as under a uniform permutation.

    The full matrix is never materialized. Cell capacities are split recursively between the two
    halves of the block range. Every task uses the same seed for a given split, so each computes
    its own row in a logarithmic number of draws, without coordinating with other tasks.
    """

    block_sizes: np.ndarray
    cell_sizes: np.ndarray
    seed: int

    def row(self, block: int) -> np.ndarray:
        """Return the number of rows that `block` sends to each cell."""
        low = 0
        high = len(self.block_sizes)
        counts = self.cell_sizes
        while high - low > 1:
            mid = (low + high) // 2
            rng = self._random(low, high)
            left_counts = sample_multivariate_hypergeometric(
                rng, counts, self.block_sizes[low:mid].sum()
            )
            if block < mid:
                high, counts = mid, left_counts
            else:
                low, counts = mid, counts - left_counts
        return counts

    def destinations(self, block: int) -> np.ndarray:
        """Return the destination cell of each row in `block`, in a uniformly random order."""
        cells = np.arange(len(self.cell_sizes), dtype=np.int32).repeat(self.row(block))
        return self._random(block, block + 1).permutation(cells)

    def _random(self, start_block: int, end_block: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, start_block, end_block])


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, category_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's population limit of 10**9.

    Bernoulli sampling gives a uniform subset of approximately `sample_size` items. The surplus or
    shortfall, about the square root of that size, is then removed or added recursively.
    """
    if sample_size == 0:
        return np.zeros_like(category_counts)
    sampled = rng.binomial(category_counts, sample_size / category_counts.sum())
    surplus = sampled.sum() - sample_size
    if surplus >= 0:
        return sampled - sample_multivariate_hypergeometric(rng, sampled, surplus)
    return sampled + sample_multivariate_hypergeometric(
        rng, category_counts - sampled, -surplus
    )
