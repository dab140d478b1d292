"""Streaming jobs that process feature rows, forecasts and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from weekahead.functions.dates import in_any_period
from weekahead.functions.numeric import sign
from weekahead.operators.accuracy import (
    get_latest_forecasts,
    compute_error_metrics,
    join_forecasts_to_labels,
)
from weekahead.operators.frames import aggregate, apply_recipes, with_columns
from weekahead.operators.samples import get_valid_labels
from weekahead.operators.scoring import LinearTermScorer
from weekahead.operators.strategy import DRAWDOWN_PCT, SERIES, backtest_long_short
from weekahead.sources.keyed import AppendTable, KeyedTable, get_yearly_periods
from weekahead.sources.outputs import Outputs
from weekahead.sources.shared import cached
from weekahead.sources.tables import SCHEMAS
from weekahead.streaming.runner import StreamJob
from weekahead.study import LABEL_COLUMN, PAIR_KEY, SERIES_KEY, WEEK_KEY

_PAIR_KEY_SCHEMA = "model_name string, ticker string, week_end date"

# Predictions that round to zero at this precision are treated as floating-point noise and open no position.
SIGNAL_DECIMALS = 12

# Number of ticker buckets for stored forecast/outcome pairs. Must not change once data has been written.
PAIR_BUCKETS = 16


class ModelScoringJob(StreamJob):
    """Scores incoming feature rows with each stored model and writes each prediction and position exactly once."""

    name = "signals"

    def __init__(self, out: Outputs, terms: DataFrame):
        super().__init__(out)
        self.scorer = LinearTermScorer(terms)
        schema = f"{_PAIR_KEY_SCHEMA}, prediction double, holding int"
        self.table = AppendTable(out, self.name, schema, PAIR_KEY, "week_end")

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        scored_df = self.scorer.score(batch_df)
        self.table.insert_new(
            with_columns(
                scored_df, holding=sign(f"round(prediction, {SIGNAL_DECIMALS})")
            ),
            batch_name,
        )


class ForecastAccuracyJob(StreamJob):
    """Maintains weekly error metrics per model. The input stream is the union of forecasts and outcomes.

    Both sides of the join are retained indefinitely in state tables. Metrics are fully recomputed for the weeks
    in each micro-batch, so replacing a forecast does not accumulate floating-point error.
    """

    name = "weekly_accuracy"

    def __init__(self, out: Outputs):
        super().__init__(out)
        self.forecasts = KeyedTable(
            out, "held_forecasts", SCHEMAS["forecasts"], PAIR_KEY, "week_end"
        )
        labels_schema = f"ticker string, week_end date, {LABEL_COLUMN} double"
        self.outcomes = AppendTable(
            out, "held_outcomes", labels_schema, WEEK_KEY, "week_end"
        )
        metrics_schema = "model_name string, week_end date, pair_count bigint, mse double, mae double, rmse double"
        self.table = KeyedTable(
            out, self.name, metrics_schema, ["model_name", "week_end"]
        )

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        periods = get_yearly_periods(batch_df, "week_end")
        forecasts_df = get_latest_forecasts(batch_df).selectExpr(
            *self.forecasts.columns
        )
        if self.forecasts.batches:
            forecasts_df = get_latest_forecasts(
                forecasts_df.unionByName(self.forecasts.lookup(forecasts_df, periods))
            )
        self.forecasts.upsert(forecasts_df, batch_name)
        self.outcomes.insert_new(get_valid_labels(batch_df), batch_name)

        # Safe to broadcast: one row per calendar week, regardless of batch size.
        weeks_df = broadcast(batch_df.select("week_end").distinct())
        pairs_df = join_forecasts_to_labels(
            self.forecasts.read(periods, weeks_df),
            self.outcomes.read(periods, weeks_df),
        )
        self.table.upsert(compute_error_metrics(pairs_df, self.table.key), batch_name)


class StrategyEquityJob(StreamJob):
    """Maintains the position, equity and maximum drawdown of each long/short series as outcomes arrive.

    A series is updated incrementally from its stored state if all its new weeks follow the stored ones. A late week
    changes subsequent trades and peaks, so only that series is recomputed from its bucket of stored pairs.
    """

    name = "live_equity"

    def __init__(self, out: Outputs, forecasts: DataFrame):
        super().__init__(out)
        self.forecasts = forecasts
        pairs_schema = f"{_PAIR_KEY_SCHEMA}, actual double, prediction double"
        self.pairs = AppendTable(
            out,
            "traded_pairs",
            pairs_schema,
            PAIR_KEY,
            "week_end",
            ticker_buckets=PAIR_BUCKETS,
        )
        state_schema = (
            "model_name string, ticker string, week_count bigint, last_week date, holding int, "
            "equity double, max_drawdown_pct double, peak double"
        )
        self.table = KeyedTable(out, self.name, state_schema, SERIES_KEY)

    def apply(self, batch_df: DataFrame, batch_name: str) -> None:
        forecasts_df = get_latest_forecasts(
            self.forecasts.filter(
                in_any_period(get_yearly_periods(batch_df, "week_end"), "week_end")
            )
        )
        pairs_df = self.pairs.insert_new(
            join_forecasts_to_labels(forecasts_df, get_valid_labels(batch_df)),
            batch_name,
        )

        join_keys = list(SERIES_KEY)
        first_new_weeks_df = aggregate(
            pairs_df, join_keys, first_new_week="min(week_end)"
        )
        with cached(
            self.table.lookup(first_new_weeks_df).join(first_new_weeks_df, join_keys)
        ) as state_df:
            late_series_df = state_df.filter("first_new_week < last_week").select(
                *join_keys
            )
            if not late_series_df.isEmpty():
                pairs_df = pairs_df.join(
                    late_series_df, join_keys, "left_anti"
                ).unionByName(self.pairs.read(matching=late_series_df))
            initial_state_df = state_df.filter("first_new_week > last_week").selectExpr(
                *join_keys, "struct(*) AS opening"
            )
            self.table.upsert(
                self._advance(pairs_df.join(initial_state_df, join_keys, "left")),
                batch_name,
            )

    @staticmethod
    def _advance(pairs_df: DataFrame) -> DataFrame:
        """Compute each series' state after its pairs, resuming from ``opening`` or from scratch if it is null."""
        trades_df = backtest_long_short(
            pairs_df, opening="coalesce(opening.holding, 0)"
        )
        steps = [
            {"equity": "coalesce(opening.equity, 1D) * growth"},
            {"peak": f"greatest(opening.peak, {SERIES.so_far('max(equity)')})"},
        ]
        return aggregate(
            apply_recipes(
                with_columns(trades_df, growth=SERIES.compound("net_return")), steps
            ),
            SERIES_KEY,
            week_count="coalesce(max(opening.week_count), 0) + count(*)",
            last_week="max(week_end)",
            max_drawdown_pct=f"min(least(opening.max_drawdown_pct, {DRAWDOWN_PCT}))",
            **{
                name: f"max_by({name}, week_end)"
                for name in ("holding", "equity", "peak")
            },
        )
