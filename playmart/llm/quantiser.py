"""An inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into
subvectors, each stored as the index of its nearest codeword (Jégou et al., "Product Quantization
for Nearest Neighbor Search", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SUBSPACE_DIM = 4
_NUM_CODEWORDS = 256
_POINTS_PER_CODEWORD = 32
_CALIBRATION_PAIRS = 4000
# K-means stops when an iteration reduces the error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids, one codebook per subspace, and the number of lists to probe per vector."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (its own first), PQ codes and quantisation error."""
        probe_lists = _find_nearest_centroids(vectors, self.centroids, self.probes)
        subspaces = _split_into_subspaces(vectors - self.centroids[probe_lists[:, 0]])
        codes = np.array(
            [
                _find_nearest_centroids(*pair)[:, 0]
                for pair in zip(subspaces, self.codebooks)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[..., None], axis=1
        )
        return (
            probe_lists,
            codes.T.astype(np.uint8),
            np.sqrt((errors**2).sum(axis=(0, 2))),
        )

    def distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's encoded vectors to unquantised queries.

        Uses one lookup table per subspace.
        """
        residuals = queries - self.centroids[list_id]
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        for codebook, subvectors, subspace_codes in zip(
            self.codebooks, _split_into_subspaces(residuals), codes.T
        ):
            lookup_table = -2 * codebook @ subvectors.T
            lookup_table += (codebook**2).sum(axis=1, keepdims=True)
            squared_distances += lookup_table[subspace_codes]
        return np.sqrt(
            np.maximum(
                squared_distances + (residuals**2).sum(axis=1, dtype=np.float32), 0
            )
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, avoiding overflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_quantiser(
    sample: np.ndarray, lists: int, cosine: float, recall: float
) -> Quantiser:
    """Fit on randomly ordered unit vectors, with enough probes for ``recall`` at ``cosine``."""
    centroids = _k_means(sample.astype(np.float32), lists)
    subsample = sample[: _NUM_CODEWORDS * _POINTS_PER_CODEWORD]
    subspaces = _split_into_subspaces(
        subsample - centroids[_find_nearest_centroids(subsample, centroids)[:, 0]]
    )
    codebooks = np.array(
        [_k_means(subvectors, _NUM_CODEWORDS) for subvectors in subspaces]
    )
    return Quantiser(
        centroids, codebooks, _estimate_num_probes(sample, centroids, cosine, recall)
    )


def _estimate_num_probes(
    sample: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the probes needed to reach ``recall`` on synthetic pairs at similarity ``cosine``.

    Each pair is built by rotating a sample vector towards another, up to the similarity threshold.
    A pair is found if either vector probes the other's list.
    """
    rng = np.random.default_rng(0)
    sources, targets = rng.choice(sample, (2, _CALIBRATION_PAIRS))
    targets = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = targets - sources * (targets * sources).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-12
    rotated = cosine * sources + np.sqrt(1 - cosine**2) * orthogonal

    def get_probe_rank(queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        distances = _partial_squared_distances(queries, centroids)
        return (
            distances
            <= np.take_along_axis(
                distances, _find_nearest_centroids(neighbours, centroids), 1
            )
        ).sum(axis=1)

    required_probes = np.minimum(
        get_probe_rank(sources, rotated), get_probe_rank(rotated, sources)
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subvectors grouped by subspace, zero-padding the last subspace."""
    padded = np.pad(
        vectors.astype(np.float32), [(0, 0), (0, -vectors.shape[1] % _SUBSPACE_DIM)]
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, _SUBSPACE_DIM).swapaxes(0, 1)
    )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances to the centroids, omitting each point's own squared norm."""
    return points.astype(np.float32) @ (-2 * centroids.T) + (centroids**2).sum(axis=1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    nearest = []
    for start in range(0, len(points), 1024):
        distances = _partial_squared_distances(points[start : start + 1024], centroids)
        nearest.append(
            distances.argsort(1)[:, :k] if k > 1 else distances.argmin(1, keepdims=True)
        )
    return np.concatenate(nearest)


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    error = np.inf
    while True:
        assignments = _find_nearest_centroids(points, centroids)[:, 0]
        prev_error = error
        error = ((points - centroids[assignments]) ** 2).sum()
        if error >= prev_error * (1 - _CONVERGENCE_TOLERANCE):
            return centroids
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
