"""Shifted Hilbert curves over random projections of a vector space (Liao, Lopez and Leutenegger, 2001)."""

from dataclasses import dataclass

import numpy as np

from txlake.llm.vectors import pad_columns

MAX_BITS = 16
# On each axis, the cube's centre lies at a random quantile of the sample, at most this far from the median.
SHIFT = 0.15
_POWER_ITERATIONS = 3


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of `bits`-bit coordinates, using Skilling's method (2004).

    Each index is a row of big-endian bytes, so keys of any length sort in curve order.
    """
    axes = cells.T.astype(np.uint16, order="C")
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = ((axis >> bit) & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    # The interleaved bits form a Gray code, which a cumulative XOR decodes to binary.
    gray_code = np.vstack(
        [((axes >> bit) & 1).astype(np.uint8) for bit in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T


@dataclass(frozen=True)
class Curve:
    """A projection and the bounding cube that the curve fills. Vectors outside the cube are clipped to its surface."""

    projection: np.ndarray
    corner: np.ndarray
    edge: float

    @classmethod
    def draw(
        cls, sample: np.ndarray, dimensions: int, rng: np.random.Generator
    ) -> "Curve":
        """Fit a random projection biased towards the sample's high-variance directions, and a randomly shifted cube.

        The cube spans twice the sample's extent. The shift keeps the first splits near the middle of the data, since
        a split near its edge would separate few vectors.
        """
        centred = sample - np.median(sample, axis=0)
        directions = centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), np.finfo(float).tiny
        )
        projection = rng.standard_normal(
            (sample.shape[1], min(dimensions, sample.shape[1]))
        )
        for _ in range(_POWER_ITERATIONS):
            projection = np.linalg.qr(directions.T @ (directions @ projection)).Q
        projected = sample @ projection
        low, high = np.quantile(projected, [0.005, 0.995], axis=0)
        extent = float((high - low).max()) or 1.0
        centre = np.array(
            [
                np.quantile(axis, 0.5 + rng.uniform(-SHIFT, SHIFT))
                for axis in projected.T
            ]
        )
        return cls(projection, centre - extent, 2 * extent)

    def keys(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return each vector's Hilbert index, with each axis divided into 2 ** `bits` cells."""
        width = len(self.projection)
        unit_coords = np.nan_to_num(
            (pad_columns(vectors, width)[:, :width] @ self.projection - self.corner)
            / self.edge
        )
        return hilbert_keys(
            np.minimum(np.clip(unit_coords, 0, 1) * 2**bits, 2**bits - 1), bits
        )
