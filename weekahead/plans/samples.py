"""Jobs that prepare model inputs from separate feature and label tables."""

from pyspark.sql import DataFrame, SparkSession

from weekahead.functions.windows import WEEKLY_WINDOW
from weekahead.operators.frames import with_columns
from weekahead.operators.gaps import (
    align_features,
    drop_incomplete,
    fill_gaps,
    nullify_non_finite,
    zero_fill,
)
from weekahead.operators.profiles import summarize_splits
from weekahead.operators.samples import (
    Samples,
    deduplicate_weeks,
    get_valid_labels,
    join_labels,
)
from weekahead.operators.splits import WeekCounts
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import materialize
from weekahead.sources.tables import InputReader
from weekahead.study import (
    FEATURES,
    FEATURES_WITH_FINANCIALS,
    LABEL_COLUMN,
    SPLITS,
    WEEK_KEY,
)

IMPUTED_OUTPUT = "imputed_sets"


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join feature rows to their labels on ticker and week."""
    reader = InputReader(spark, data_dir)
    return join_labels(reader.read("feature_rows"), reader.read("outcomes"))


def fill_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill missing features per ticker, and drop rows that are still incomplete."""
    features_df = deduplicate_weeks(
        nullify_non_finite(InputReader(spark, data_dir).read("feature_rows"), FEATURES)
    )
    return drop_incomplete(fill_gaps(features_df, FEATURES, WEEKLY_WINDOW), FEATURES)


def align_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align features to the schema of a model trained with financials, filling missing values and columns with 0."""
    features_df = deduplicate_weeks(
        zero_fill(InputReader(spark, data_dir).read("feature_rows"), FEATURES)
    )
    return align_features(features_df, FEATURES_WITH_FINANCIALS, keep=WEEK_KEY)


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows, tickers and weeks in each time-based split, reporting unlabelled rows separately."""
    reader = InputReader(spark, data_dir)
    weeks_df = deduplicate_weeks(reader.read("feature_rows").select(*WEEK_KEY))
    joined_df = materialize(
        weeks_df.join(get_valid_labels(reader.read("outcomes")), list(WEEK_KEY), "left")
    )
    split_expr = WeekCounts.of(
        joined_df.filter(f"{LABEL_COLUMN} IS NOT NULL")
    ).split_name()
    splits_df = with_columns(
        joined_df, split_name=f"IF({LABEL_COLUMN} IS NULL, 'unlabelled', {split_expr})"
    )
    return summarize_splits(splits_df, (*SPLITS, "unlabelled"))


def impute_train_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing values in all three splits with training set means, and write the result partitioned by split."""
    return write_imputed_samples(
        Outputs(spark, out_dir), read_samples(InputReader(spark, data_dir))
    ).rows


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature to zero mean and unit variance using training set statistics."""
    samples = read_samples(InputReader(spark, data_dir))
    return samples.scale.standardize(samples.rows).selectExpr(
        *WEEK_KEY, "split_name", *FEATURES
    )


def read_samples(reader: InputReader) -> Samples:
    """Read the feature rows, join their labels, split them by time and impute missing values."""
    return Samples.prepare(reader.read("feature_rows"), reader.read("outcomes"))


def write_imputed_samples(out: Outputs, samples: Samples) -> Samples:
    """Write the imputed samples partitioned by split, and return them as read back from storage."""
    imputed_df = samples.rows.selectExpr(
        *WEEK_KEY, "split_name", LABEL_COLUMN, "imputed_count", *samples.features
    )
    return Samples(
        out.write(IMPUTED_OUTPUT, imputed_df, partition_by=["split_name"]),
        samples.scale,
    )
