"""An inverted index with product-quantised residuals, for unit vectors.

Each inverted list is identified by a pair of centroids, one per half of the vector, so a small
sample can train millions of lists. A vector's residual from its list's centroid is encoded as one
byte per subspace. See Jegou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search",
2011, and Babenko and Lempitsky, "The Inverted Multi-Index", 2012.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 64
_TRIAL_PAIRS = 2_000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64, copy=False)
    tiny = np.finfo(np.float64).smallest_subnormal
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(min=tiny)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(min=1)


def quantise_int8(vectors: np.ndarray) -> np.ndarray:
    """Quantise the direction of each unit vector to one signed byte per component."""
    return np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(
        np.int8
    )


def quantisation_error_bound(quantised: np.ndarray) -> np.ndarray:
    """Return an upper bound on the distance from ``l2_normalize(quantised)`` to the originals.

    Rounding changes a component by at most 0.5, and normalising to unit length at most doubles the
    relative error.
    """
    return math.sqrt(quantised.shape[1]) / np.linalg.norm(
        quantised.astype(np.float64), axis=1
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    points = points[: k * _POINTS_PER_CENTROID].astype(np.float32)
    centroids = rng.permutation(np.unique(points, axis=0))[:k]
    blocks = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_squared_distances(b, centroids).argmin(axis=1) for b in blocks]
        )
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(nearest, axis, len(centroids)) for axis in points.T], axis=1
        )
        centroids = np.where(sizes > 0, sums / sizes.clip(min=1), centroids).astype(
            np.float32
        )
    return centroids


def _split_subspaces(vectors: np.ndarray, num_subspaces: int) -> list[np.ndarray]:
    return np.array_split(
        vectors.astype(np.float32), min(num_subspaces, vectors.shape[1]), axis=1
    )


def _smallest_k(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's ``k`` smallest costs, ascending."""
    indices = np.argsort(costs, axis=1)[:, :k]
    return indices, np.take_along_axis(costs, indices, axis=1)


@dataclass(frozen=True)
class ProductIndex:
    """An inverted multi-index: coarse centroids per half, residual codebooks and a probe count."""

    coarse: Sequence[np.ndarray]
    codebooks: Sequence[np.ndarray] = ()
    probes: int = 1

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return sum(centroids.shape[1] for centroids in self.coarse)

    @property
    def shelf_lists(self) -> int:
        """The number of consecutive inverted lists that share the same first-half centroid."""
        return math.prod(map(len, self.coarse[1:]))

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's ``probes`` nearest lists; the first stores the vector."""
        list_ids = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for half, centroids in zip(
            _split_subspaces(vectors, 2), self.coarse, strict=True
        ):
            cells, distances = _smallest_k(
                _squared_distances(half, centroids), self.probes
            )
            # Prune by rank: i * j - 1 other pairs are at least as close as the pair ranked (i, j).
            ranks = np.outer(
                np.arange(list_ids.shape[1]) + 1, np.arange(cells.shape[1]) + 1
            )
            left, right = np.nonzero(ranks <= self.probes)
            best, costs = _smallest_k(costs[:, left] + distances[:, right], self.probes)
            candidate_ids = list_ids[:, left] * len(centroids) + cells[:, right]
            list_ids = np.take_along_axis(candidate_ids, best, axis=1)
        return list_ids

    def residuals(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Subtract list centroids from vectors, given one list id per vector or one shared id."""
        cells = np.unravel_index(
            list_ids, [len(centroids) for centroids in self.coarse]
        )
        return vectors - np.hstack(
            [c[cell] for c, cell in zip(self.coarse, cells, strict=True)]
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the product quantisation code and reconstruction error of each residual."""
        parts = zip(
            _split_subspaces(residuals, len(self.codebooks)),
            self.codebooks,
            strict=True,
        )
        codes = [
            _squared_distances(part, codebook).argmin(axis=1)
            for part, codebook in parts
        ]
        decoded = np.hstack(
            [
                codebook[code]
                for codebook, code in zip(self.codebooks, codes, strict=True)
            ]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def asymmetric_distances(
        self, codes: np.ndarray, residuals: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from codes (rows) to exact residuals (columns) via lookups."""
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        parts = _split_subspaces(residuals, len(self.codebooks))
        for code, codebook, part in zip(codes.T, self.codebooks, parts, strict=True):
            distances += _squared_distances(codebook, part).take(code, axis=0)
        return distances


def _tune_probe_count(
    index: ProductIndex,
    sample: np.ndarray,
    min_cosine: float,
    target_recall: float,
    rng: np.random.Generator,
) -> ProductIndex:
    """Increase the probe count until pairs exactly at ``min_cosine`` reach the target recall.

    These pairs are the hardest to find. Synthetic neighbours are generated along directions in
    which the sample itself varies.
    """
    queries, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _TRIAL_PAIRS))
    ]
    tangents = sample_a - sample_b + rng.normal(0, 1e-6, queries.shape)
    tangents = l2_normalize(
        tangents - queries * (tangents * queries).sum(axis=1, keepdims=True)
    )
    neighbours = min_cosine * queries + math.sqrt(1 - min_cosine**2) * tangents
    num_lists = math.prod(map(len, index.coarse))
    while index.probes < num_lists:
        query_lists = index.nearest_lists(queries)
        neighbour_lists = index.nearest_lists(neighbours)
        if (
            (query_lists == neighbour_lists[:, :1])
            | (neighbour_lists == query_lists[:, :1])
        ).any(axis=1).mean() >= target_recall:
            break
        index = replace(index, probes=min(num_lists, math.ceil(index.probes * 1.25)))
    return index


def train_index(
    sample: np.ndarray,
    num_lists: int,
    num_subspaces: int,
    min_cosine: float,
    target_recall: float,
    seed: int,
) -> ProductIndex:
    """Train an index of about ``num_lists`` lists, tuned to ``target_recall`` at ``min_cosine``."""
    rng = np.random.default_rng(seed)
    num_cells = max(2, math.ceil(math.sqrt(num_lists)))
    index = ProductIndex(
        [_k_means(half, num_cells, rng) for half in _split_subspaces(sample, 2)]
    )
    codebook_sample = sample[: _CODEBOOK_SIZE * _POINTS_PER_CENTROID // 4]
    residuals = index.residuals(
        codebook_sample, index.nearest_lists(codebook_sample)[:, 0]
    )
    codebooks = [
        _k_means(part, _CODEBOOK_SIZE, rng)
        for part in _split_subspaces(residuals, num_subspaces)
    ]
    return _tune_probe_count(
        replace(index, codebooks=codebooks), sample, min_cosine, target_recall, rng
    )
