"""BagMinHash: signatures whose components match with a probability equal to the weighted Jaccard similarity.

Weights are discretised into integer levels. Each level of each element has a Poisson process of rate 1 whose
points are assigned to random components. A component of a bag's signature is its minimum point over all levels up to
the elements' weights (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).

The levels form a hierarchy, so an element of weight w costs O(log w) rather than O(w). One merged process runs
for each of the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on that overlap (0, w], and each of its points is
assigned to a single level by random bisection of the range. Processes stop once every component has a value, since
later points can't lower a minimum. Most stop before their first point.
"""

import numpy as np

from quayside.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, concat_ranges


def minhash_signatures(
    elements: Ragged, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``n_hashes`` per bag of distinct hashed elements. Empty bags share a signature."""
    n_ranges = np.frexp(weights - 1)[1] + 1
    lower_bound = (1 << concat_ranges(0, n_ranges)) >> 1
    rate = np.maximum(lower_bound, 1)
    n_valid_levels = np.repeat(weights, n_ranges) - lower_bound
    bag_ids = np.repeat(elements.owners(), n_ranges)
    rng_state = mix64(
        np.repeat(elements.values, n_ranges) + lower_bound.astype(np.uint64)
    )
    next_point = _exponential(rng_state) / rate

    min_points = np.full((len(elements.sizes), n_hashes), np.inf)
    # On average, a bag's processes generate one point per component in each period.
    period = n_hashes / np.maximum(elements.sums(weights), 1)
    horizon = np.log(n_hashes) * period
    active = np.arange(len(bag_ids))
    while len(active):
        horizon += period
        pending = active
        while len(pending := pending[next_point[pending] <= horizon[bag_ids[pending]]]):
            random_bits = mix64(~rng_state[pending]).view(np.int64)
            # Each low bit bisects the remaining range. Points at levels above the weight are discarded.
            is_valid = (random_bits & (rate[pending] - 1)) < n_valid_levels[pending]
            flat_indices = bag_ids[pending] * n_hashes + (random_bits >> 32) % n_hashes
            np.minimum.at(
                min_points.ravel(),
                flat_indices[is_valid],
                next_point[pending][is_valid],
            )
            rng_state[pending] += GOLDEN_GAMMA
            next_point[pending] += _exponential(rng_state[pending]) / rate[pending]
        active = active[np.isinf(min_points).any(axis=1)[bag_ids[active]]]
    # Round to float32 to mask last-digit differences in log() across CPUs.
    return min_points.astype(np.float32).view(np.uint32)


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH bucket hash per row and band, using a different seed for each band."""
    buckets = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for components in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = mix64(buckets * GOLDEN_GAMMA + components)
    return buckets


def _exponential(rng_state: np.ndarray) -> np.ndarray:
    return -np.log(((mix64(rng_state) >> 12) + 0.5) * 2.0**-52)
