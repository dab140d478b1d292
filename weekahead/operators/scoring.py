"""Scoring feature rows with linear models that are stored as ``(model_name, feature_name, weight)`` rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, expr, inline, lit, struct

from weekahead.functions.numeric import double, finite_or_default, total
from weekahead.functions.text import string_array_literal
from weekahead.operators.frames import aggregate, unpivot_columns
from weekahead.operators.gaps import nullify_non_finite
from weekahead.operators.samples import deduplicate_weeks
from weekahead.study import FEATURES, PAIR_KEY, WEEK_KEY

INTERCEPT = "intercept"

# Up to this many terms are inlined into the query plan as expressions; above it, scoring uses a join.
INLINE_TERM_LIMIT = 500

# The join has only one key per feature, so each key is salted into this many buckets.
JOIN_SALTS = 256


class LinearTermScorer:
    """Computes a ``prediction`` for each feature row and linear model.

    A term whose feature is null, non-finite or not in ``features`` contributes 0 and is counted in
    ``zeroed_count``. Non-finite weights are treated as 0. Names must match exactly.
    """

    def __init__(
        self,
        terms: DataFrame,
        features: Sequence[str] = FEATURES,
        inline_limit: int = INLINE_TERM_LIMIT,
    ):
        self._features = features
        # A term's slot is the index of its value in this list; slot 0 is reserved for unknown features.
        self._values = ["double(NULL)", "1D", *features]
        self._terms = terms.dropDuplicates(["model_name", "feature_name"]).selectExpr(
            "model_name",
            f"int(array_position({string_array_literal([INTERCEPT, *features])}, feature_name)) AS slot",
            f"{finite_or_default('weight', '0D')} AS weight",
        )
        collected_terms = self._terms.take(inline_limit + 1)
        self._inline_terms = (
            sorted(collected_terms) if len(collected_terms) <= inline_limit else None
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Score each distinct ticker and week."""
        df = deduplicate_weeks(nullify_non_finite(features_df, self._features))
        scored_df = (
            self._by_formula(df, self._inline_terms)
            if self._inline_terms
            else self._by_join(df)
        )
        return scored_df.selectExpr(
            *PAIR_KEY, "prediction", "int(zeroed_count) AS zeroed_count"
        )

    def _by_formula(self, df: DataFrame, terms: Sequence[Row]) -> DataFrame:
        """Score with inlined expressions in a single projection, with no additional shuffle."""
        models = defaultdict(list)
        for term in terms:
            models[term.model_name].append(term)

        def score_model(name: str, model: Sequence[Row]) -> Column:
            prediction = total(
                [
                    f"coalesce({self._values[term.slot]}, 0D) * {double(term.weight)}"
                    for term in model
                ]
            )
            zeroed_count = total(
                [f"int({self._values[term.slot]} IS NULL)" for term in model]
            )
            return struct(
                lit(name).alias("model_name"),
                expr(f"{prediction} AS prediction"),
                expr(f"{zeroed_count} AS zeroed_count"),
            )

        return df.select(
            *WEEK_KEY,
            inline(
                array(*(score_model(name, model) for name, model in models.items()))
            ),
        )

    def _by_join(self, df: DataFrame) -> DataFrame:
        """Score as a sparse matrix product: join feature values to terms on a salted key and sum per model and row."""
        salt_expr = f"int(pmod(xxhash64({', '.join(WEEK_KEY)}), {JOIN_SALTS})) AS salt"
        salted_values = unpivot_columns(df, self._values, keep=(*WEEK_KEY, salt_expr))
        salted_terms = self._terms.selectExpr(
            "*", f"explode(sequence(0, {JOIN_SALTS - 1})) AS salt"
        )
        # Force a sort-merge join: Spark's size estimates ignore that both sides were exploded, so it may broadcast one.
        return aggregate(
            salted_values.join(salted_terms.hint("merge"), ["slot", "salt"]),
            PAIR_KEY,
            prediction="sum(coalesce(value, 0D) * weight)",
            zeroed_count="count_if(value IS NULL)",
        )
