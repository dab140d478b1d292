"""Weekly rows are deduplicated without increasing the shuffled row size."""

from weekahead.operators.samples import deduplicate_weeks
from weekahead.study import FEATURES


def test_deduplicates_before_shuffle_without_widening_rows(spark):
    feature_exprs = (
        f"nullif(double(id % 100), {i}D) AS {name}" for i, name in enumerate(FEATURES)
    )
    key_exprs = (
        "string(id % 10) AS ticker",
        "date_add(DATE'2020-01-03', int(id % 100) * 7) AS week_end",
    )
    df = spark.range(0, 1000, 1, 2).selectExpr(*key_exprs, *feature_exprs)
    deduplicated_df = deduplicate_weeks(df)
    rows = deduplicated_df.collect()
    assert len(rows) == 100 and set(rows) == set(df.collect())
    shuffle = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .finalPhysicalPlan()
        .collectLeaves()
        .head()
    )
    assert int(str(shuffle.getRuntimeStatistics().sizeInBytes())) <= 2 * 100 * 8 * (
        len(FEATURES) + 5
    )
