"""Locality-sensitive hashing for cosine similarity, using quantized Gaussian projections.

See Datar, Immorlica, Indyk and Mirrokni, Locality-sensitive hashing scheme based on p-stable
distributions, 2004. The projected difference of two vectors is normally distributed, with a
standard deviation equal to their distance, so nearby vectors tend to fall into the same bin.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from penprint.llm.batches import GOLDEN_GAMMA, split_by_weight, mix64

# Bin width, as a multiple of the maximum distance between two matching unit vectors.
_WIDTH_IN_RADII = 4.0
_MIN_WIDTH = 0.01
# Comparing with this many unrelated vectors costs about as much as shuffling one more copy.
_TARGET_BUCKET_SIZE = 64
_MIN_PROJECTIONS_PER_TABLE = 4
_QUANTIZATION_SCALE = 2.0**18
_VALUES_PER_BATCH = 1 << 20


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix.

    Each row is scaled by a power of two so that its squared norm cannot overflow or underflow.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each row of `left` with each row of `right`."""
    squared_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)]
    return left @ right.T / np.sqrt(np.outer(*squared_norms))


def _collision_probability(width: float, cosine: float) -> float:
    ratio = width / math.sqrt(2 - 2 * cosine)
    boundary_correction = (
        math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    )
    return math.erf(ratio / math.sqrt(2)) - boundary_correction


@dataclass(frozen=True)
class RandomProjectionLSH:
    """LSH with `n_tables` hash tables, each combining `per_table` projections binned by `width`."""

    n_tables: int
    per_table: int
    width: float
    seed: int = 0

    @classmethod
    def for_search(cls, min_cosine: float, recall: float, n_vectors: int) -> Self:
        """Choose parameters that keep buckets small and reach `recall` at `min_cosine`."""
        width = max(_WIDTH_IN_RADII * math.sqrt(2 - 2 * min_cosine), _MIN_WIDTH)
        required_projections = math.log(
            _TARGET_BUCKET_SIZE / max(n_vectors, 1),
            _collision_probability(width, cosine=0),
        )
        single_table = cls(
            1, max(math.ceil(required_projections), _MIN_PROJECTIONS_PER_TABLE), width
        )
        n_tables = math.log1p(-recall) / math.log1p(-single_table.recall(min_cosine))
        return replace(single_table, n_tables=math.ceil(n_tables))

    def recall(self, cosine: float) -> float:
        """Return the probability that a pair at this similarity collides in at least one table."""
        return (
            1
            - (1 - _collision_probability(self.width, cosine) ** self.per_table)
            ** self.n_tables
        )

    def buckets(self, vectors: pa.ListArray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every table. Different scopes use separate buckets."""
        bucket_ids = np.zeros((len(vectors), self.n_tables), np.uint64)
        salts = mix64(np.arange(self.n_tables, dtype=np.uint64))
        for row_indices, bins in self._intervals(vectors):
            keys = mix64(scopes[row_indices, None].view(np.uint64) + salts)
            for projection_bins in bins.view(np.uint64).transpose(2, 0, 1):
                keys = mix64(keys * GOLDEN_GAMMA + projection_bins)
            bucket_ids[row_indices] = keys
        return bucket_ids.view(np.int64)

    def _intervals(
        self, vectors: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and their projection bins.

        Both operands are quantized, so the dot products are exact and identical on every machine.
        """
        dims = vectors.value_lengths().to_numpy()
        n_projections = self.n_tables * self.per_table
        for dim in np.unique(dims):
            rng = np.random.default_rng(self.seed)
            shifts = rng.uniform(size=n_projections)
            projection_matrix = np.rint(
                _QUANTIZATION_SCALE * rng.standard_normal((dim, n_projections))
            )
            row_indices = np.flatnonzero(dims == dim)
            for chunk in split_by_weight(
                dims[row_indices] + n_projections, _VALUES_PER_BATCH
            ):
                quantized = np.rint(
                    _QUANTIZATION_SCALE
                    * l2_normalize(to_matrix(vectors.take(row_indices[chunk])))
                )
                bins = np.floor(
                    quantized
                    @ projection_matrix
                    / (_QUANTIZATION_SCALE**2 * self.width)
                    + shifts
                )
                yield row_indices[chunk], bins.astype(np.int64).reshape(
                    len(quantized), self.n_tables, -1
                )
