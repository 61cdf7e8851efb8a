"""Compute means and covariances of many columns in a single pass."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from almoner.operators.blocks import Blocks


@dataclass(frozen=True)
class Moments:
    """Row count, column means, centred cross products and column ranges. Add two instances to merge them."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> "Moments":
        mean = block.mean(axis=0)
        centred = block - mean
        return cls(
            len(block), mean, centred.T @ centred, block.min(axis=0), block.max(axis=0)
        )

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Uses the range because the variance has floating-point error."""
        return self.high > self.low

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix, exactly 0 for constant columns."""
        return self.scatter / self.count * np.outer(self.varies, self.varies)

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviations, with 1 for constant columns to avoid division by zero."""
        return np.where(self.varies, np.sqrt(np.diag(self.covariance)), 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, 0 for constant columns."""
        return np.clip(self.covariance / np.outer(self.scale, self.scale), -1.0, 1.0)


def split_by_group(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each group ID in the block's first column, with the remaining columns of that group's rows."""
    group_ids = np.unique(block[:, 0])
    for group_id in group_ids:
        yield int(group_id), (
            block[:, 1:] if len(group_ids) == 1 else block[block[:, 0] == group_id, 1:]
        )


def moments_by_group(blocks: Blocks) -> dict[int, Moments]:
    """Group by the first column, a low-cardinality group ID, and compute the moments of the remaining columns."""
    return blocks.aggregate(_block_moments, _merge_moments) or {}


def _block_moments(block: np.ndarray) -> dict[int, Moments]:
    return {group_id: Moments.of(rows) for group_id, rows in split_by_group(block)}


def _merge_moments(
    left: dict[int, Moments], right: dict[int, Moments]
) -> dict[int, Moments]:
    return (
        left
        | right
        | {
            group_id: left[group_id] + right[group_id]
            for group_id in left.keys() & right.keys()
        }
    )
