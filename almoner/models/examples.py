"""Distributed training data representation shared by all model fits."""

import operator
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from almoner.errors import InputError
from almoner.operators.blocks import Blocks
from almoner.operators.moments import Moments, moments_by_group


@dataclass(frozen=True)
class TrainingExamples:
    """Rows of fold, label and terms cached on the executors, with per-fold moments of the label and terms.

    A training subset is a union of folds, given as a boolean mask over the folds. Any number of subsets can
    therefore be fitted in the same passes over the data.
    """

    blocks: Blocks
    fold_moments: dict[int, Moments]

    @property
    def is_empty(self) -> bool:
        return not self.fold_moments

    @property
    def fold_sizes(self) -> np.ndarray:
        """Row count per fold, from fold 1 to the last non-empty fold."""
        if self.is_empty:
            raise InputError("there are no usable rows to train on")
        sizes = {fold: moments.count for fold, moments in self.fold_moments.items()}
        return np.array([sizes.get(fold + 1, 0) for fold in range(max(sizes))])

    @property
    def every_fold(self) -> np.ndarray:
        """A single subset mask that selects all folds."""
        return np.ones((1, len(self.fold_sizes)), dtype=bool)

    @cached_property
    def moments(self) -> Moments:
        """Moments of all rows. Column 0 is the label."""
        return self.moments_of(self.every_fold[0])

    def moments_of(self, subset: np.ndarray) -> Moments | None:
        """Return the moments of the rows in ``subset``, or None if it is empty."""
        selected_moments = [
            moments
            for fold, moments in sorted(self.fold_moments.items())
            if subset[fold - 1]
        ]
        return reduce(operator.add, selected_moments) if selected_moments else None


@contextmanager
def load_examples(
    design: DataFrame,
    key: Sequence[str],
    label: str,
    terms: Sequence[str],
    tasks: int | None = None,
) -> Iterator[TrainingExamples]:
    """Cache a design table on the executors. Without a ``fold`` column, all rows are assigned to one fold.

    ``design`` is read twice and must be unique on ``key``. If ``deal_folds`` has already split it into ``tasks``
    partitions, it is read once and not shuffled again.
    """
    if "fold" not in design.columns:
        design = design.withColumn("fold", lit(1))
    with Blocks(design, ["fold", *key], ["fold", label, *terms], tasks) as blocks:
        fold_moments = moments_by_group(blocks)
        if not all(
            np.isfinite(moments.scatter).all() for moments in fold_moments.values()
        ):
            raise InputError(
                "a label or term is not a number, or too large to compute with"
            )
        yield TrainingExamples(blocks, fold_moments)
