"""Model samples: labelled feature rows, split chronologically and imputed with training set means."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import ceil, sqrt
from threading import Lock
from typing import TypeVar

import numpy as np
from pyspark.sql import DataFrame

from weekahead.functions.aggregates import mean, has_multiple_values
from weekahead.functions.numeric import double, finite_or_default, is_finite, total
from weekahead.operators.frames import (
    aggregate,
    unpivot_columns,
    latest_per_key,
    with_columns,
)
from weekahead.operators.splits import split_by_time
from weekahead.sources.shared import materialize
from weekahead.study import FEATURES, LABEL_COLUMN, WEEK_KEY

Result = TypeVar("Result")

# Training data uses up to this many partitions of the minimum size. More are added once they reach the maximum size.
SMALL_SET_PARTITIONS = 8
MIN_PARTITION_ROWS = 4_000
MAX_PARTITION_ROWS = 250_000


def deduplicate_weeks(df: DataFrame) -> DataFrame:
    """Deduplicate by ticker and week, assuming that rows with the same key are identical.

    ``dropDuplicates`` would buffer and shuffle a flag for every value, doubling the width of a feature row.
    """
    return latest_per_key(df, WEEK_KEY, ["week_end"])


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return the finite labels, deduplicated by ticker and week."""
    return deduplicate_weeks(
        labels_df.filter(is_finite(LABEL_COLUMN)).selectExpr(*WEEK_KEY, LABEL_COLUMN)
    )


def join_labels(
    features_df: DataFrame, labels_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Inner join feature rows to their labels, replacing NaN and infinite features with null.

    Both sides are deduplicated on the join key, so the join needs no additional shuffle.
    """
    cleaned_df = features_df.selectExpr(
        *WEEK_KEY, *(f"{finite_or_default(name)} AS {name}" for name in features)
    )
    joined_df = deduplicate_weeks(cleaned_df).join(
        get_valid_labels(labels_df), list(WEEK_KEY)
    )
    return joined_df.selectExpr(*WEEK_KEY, LABEL_COLUMN, *features)


@dataclass(frozen=True)
class FeatureScale:
    """Each feature's mean and population standard deviation over ``row_count`` rows, after mean imputation.

    An all-null feature has mean 0, and a constant feature has a standard deviation of exactly 0.
    """

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    row_count: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "FeatureScale":
        """Compute the statistics in one pass. Feature values must be finite or null."""
        stats_df = aggregate(
            unpivot_columns(df, features),
            ["slot"],
            row_count="count(*)",
            mean=f"coalesce({mean('value')}, 0D)",
            variance=f"IF({has_multiple_values('value')}, var_pop(value) * count(value) / count(*), 0D)",
        )
        feature_stats = sorted(stats_df.collect())
        if not feature_stats:
            return cls(
                tuple(features), (0.0,) * len(features), (0.0,) * len(features), 0
            )
        means = tuple(row.mean for row in feature_stats)
        stddevs = tuple(sqrt(row.variance) for row in feature_stats)
        return cls(tuple(features), means, stddevs, feature_stats[0].row_count)

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute null feature values with the feature's mean."""
        impute_exprs = {
            name: f"coalesce({name}, {double(value)})"
            for name, value in zip(self.features, self.means)
        }
        return with_columns(df, **impute_exprs)

    def standard_scores(self) -> dict[str, str]:
        """Return a z-score SQL expression per feature. Constant features are centred but not scaled."""
        return {
            name: f"(({name} - {double(feature_mean)}) / {double(stddev or 1)})"
            for name, feature_mean, stddev in zip(
                self.features, self.means, self.deviations
            )
        }

    def standardizer(self, kept: int = 0) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that z-scores a feature matrix in a task, passing through the last ``kept`` columns."""
        offsets = np.array([*self.means, *[0.0] * kept])
        scales = np.array([*(stddev or 1 for stddev in self.deviations), *[1.0] * kept])
        return lambda block: (block - offsets) / scales

    def standardize(self, df: DataFrame) -> DataFrame:
        return with_columns(df, **self.standard_scores())


@dataclass(frozen=True)
class Samples:
    """Rows with key, ``split_name``, label and non-null features, plus the training set's scaling statistics."""

    rows: DataFrame
    scale: FeatureScale
    _laying_out: Lock = field(default_factory=Lock, repr=False, compare=False)
    _sharing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)
    _shared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def prepare(
        cls,
        features_df: DataFrame,
        labels_df: DataFrame,
        features: Sequence[str] = FEATURES,
    ) -> "Samples":
        """Join features to labels, split chronologically and impute missing values."""
        return cls.from_split(
            split_by_time(materialize(join_labels(features_df, labels_df, features))),
            features,
        )

    @classmethod
    def from_split(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Samples":
        """Impute rows that are already labelled and split. ``imputed_count`` is the number of nulls filled per row."""
        scale = FeatureScale.of(df.filter("split_name = 'train'"), features)
        null_count_expr = total([f"int({name} IS NULL)" for name in features])
        return cls(scale.fill(with_columns(df, imputed_count=null_count_expr)), scale)

    @classmethod
    def without_gaps(
        cls, df: DataFrame, features: Sequence[str] = FEATURES
    ) -> "Samples":
        """Build samples without imputation. Rows must be labelled and split, and all features must be finite."""
        return cls(df, FeatureScale.of(df.filter("split_name = 'train'"), features))

    @property
    def features(self) -> Sequence[str]:
        return self.scale.features

    @property
    def train_count(self) -> int:
        return self.scale.row_count

    @property
    def laid_out(self) -> DataFrame:
        """The train and validation rows with a ``row_hash``, hash-partitioned and materialized once for all fits.

        Seeded sampling depends on row position. Partitioning and sorting on the key alone makes a fit reproducible,
        regardless of input order or task retries.
        """
        with self._laying_out:
            return self._stored_layout

    @cached_property
    def _stored_layout(self) -> DataFrame:
        num_partitions = max(
            min(ceil(self.train_count / MIN_PARTITION_ROWS), SMALL_SET_PARTITIONS),
            ceil(self.train_count / MAX_PARTITION_ROWS),
        )
        df = self.hashed("train", "validation")
        return materialize(
            df.repartition(num_partitions, *WEEK_KEY).sortWithinPartitions(
                "row_hash", *WEEK_KEY
            )
        )

    def shared(self, key: Hashable, compute_fn: Callable[[], Result]) -> Result:
        """Memoize a small result shared by several fits. The first caller computes it while the others block."""
        with self._sharing:
            if key not in self._shared:
                self._shared[key] = compute_fn()
            return self._shared[key]

    def hashed(self, *splits: str) -> DataFrame:
        """Return the given splits with a ``row_hash`` of each row's key, which seeds all of its random draws."""
        row_hash = f"xxhash64({', '.join(WEEK_KEY)}) AS row_hash"
        return self.subset(*splits).selectExpr(
            *WEEK_KEY, row_hash, "split_name", LABEL_COLUMN, *self.features
        )

    def subset(self, *splits: str) -> DataFrame:
        return self.rows.filter(f"split_name IN ({', '.join(map(repr, splits))})")
