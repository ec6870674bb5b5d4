"""Exact, multiplication-free inner products of integer vectors using the Method of Four Russians.

Each candidate is stored as two's complement bit planes, packed eight dimensions per byte. For each
group of eight dimensions, an anchor has a lookup table of all 256 subset sums of its components,
indexed by the candidate's byte. Summing the lookups over all groups gives the inner product with
one plane, and shifting and adding the per-plane results gives the full inner product.
"""

from dataclasses import dataclass

import numpy as np

GROUP_SIZE = 8

# Approximate number of scores accumulated per block, chosen to fit in the CPU cache.
_CACHED_SCORES = 1 << 15


@dataclass(frozen=True)
class PlaneLayout:
    """Layout for packing up to ``8 * groups`` components into ``planes`` bit planes, sign plane first."""

    groups: int
    planes: int

    @classmethod
    def holding(cls, dimensions: int, min_value: int, max_value: int) -> "PlaneLayout":
        """Return the smallest layout that fits the given dimensionality and value range."""
        magnitude = max(max_value, -min_value - 1, 0)
        return cls(max(-(-dimensions // GROUP_SIZE), 1), magnitude.bit_length() + 1)

    @property
    def dimensions(self) -> int:
        """The vector length after zero-padding."""
        return GROUP_SIZE * self.groups

    @property
    def vector_bytes(self) -> int:
        """The size of one packed vector in bytes."""
        return self.planes * self.groups

    @property
    def score_type(self) -> type:
        """The score dtype: int32 (twice as fast) if no inner product can overflow it, else int64."""
        return (
            np.int32 if self.dimensions * 4 ** (self.planes - 1) < 2**31 else np.int64
        )

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Pack vectors into a byte array of shape (vectors, planes, groups)."""
        bits = ((vectors >> shift) & 1 for shift in reversed(range(self.planes)))
        return np.stack(
            [np.packbits(plane, axis=1, bitorder="little") for plane in bits], axis=1
        )

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Reconstruct integer vectors from the output of :meth:`pack`."""
        bits = np.unpackbits(packed, axis=2, bitorder="little").astype(self.score_type)
        vectors = -bits[:, 0]
        for plane in range(1, self.planes):
            vectors = (vectors << 1) + bits[:, plane]
        return vectors


def compute_subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build lookup tables, indexed by (group, byte, anchor), summing the components each byte selects."""
    components = anchors.T.reshape(-1, GROUP_SIZE, 1, len(anchors))
    tables = np.zeros((len(components), 1 << GROUP_SIZE, len(anchors)), anchors.dtype)
    for bit in range(GROUP_SIZE):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + components[:, bit]
    return tables


def compute_inner_products(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Compute all anchor-candidate inner products using tables from :func:`compute_subset_sums`."""
    num_anchors = tables.shape[2]
    products = np.empty((num_anchors, len(packed)), tables.dtype)
    block_size = max(_CACHED_SCORES // num_anchors, 1)
    for start in range(0, len(packed), block_size):
        planes = (
            packed[start : start + block_size]
            .transpose(1, 2, 0)
            .astype(np.intp, order="C")
        )
        total, buffer = np.zeros((2, planes.shape[2], num_anchors), tables.dtype)
        for plane_idx, plane in enumerate(planes):
            total <<= 1
            combine = np.add if plane_idx else np.subtract
            for table, bitmasks in zip(tables, plane):
                combine(
                    total,
                    table.take(bitmasks, axis=0, out=buffer, mode="clip"),
                    out=total,
                )
        products[:, start : start + block_size] = total.T
    return products
