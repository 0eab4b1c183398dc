"""Sign sketches (Charikar, 2002): 16-byte signatures for prefiltering pairs of similar vectors.

Each bit records which side of a random hyperplane a vector lies on, so two vectors differ in a bit
with probability angle / pi. Sketches are shuffled to the hash buckets instead of the full vectors.
"""

import math

import numpy as np

SKETCH_BITS = 128
SKETCH_COLUMNS = ["sketch_high", "sketch_low"]


def compute_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Compute :data:`SKETCH_COLUMNS` for unit vectors. Hyperplanes are seeded by dimensionality."""
    dimension = unit_vectors.shape[1]
    normals = np.random.default_rng([SKETCH_BITS, dimension]).standard_normal(
        (dimension, SKETCH_BITS)
    )
    return np.packbits(unit_vectors @ normals > 0, axis=1).view(np.int64).T.copy()


def hamming_threshold(min_cosine: float, miss_rate: float) -> int:
    """Return the lowest threshold with a false negative rate <= ``miss_rate`` at ``min_cosine``."""
    p_flip = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if tail_prob > miss_rate:
            return bits
    return 0


def hamming_distances(
    columns: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distances between the sketches at row indices ``left`` and ``right``."""
    return sum(
        np.bitwise_count((bits[left] ^ bits[right]).view(np.uint64)) for bits in columns
    )
