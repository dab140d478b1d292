"""DuckDB SQL equivalents of :mod:`weekahead.plans.forecasts`."""

from weekahead.plans.common_sql import (
    FINITE_FEATURE_ROWS,
    FORECAST_PAIRS,
    expand_template,
    with_ctes,
)
from weekahead.study import FEATURES

_MSE = "avg((actual - prediction) ** 2)"
_R2 = (
    f"if(min(actual) = max(actual), ({_MSE} = 0)::DOUBLE, 1 - {_MSE} / var_pop(actual))"
)

ERROR_METRICS = f"count(*) AS pair_count, {_MSE} AS mse, avg(abs(actual - prediction)) AS mae, sqrt({_MSE}) AS rmse"

STORED_MODEL_SCORES = with_ctes(
    """
    SELECT model_name, ticker, week_end, sum(if(isfinite(weight), weight, 0) * coalesce(amount, 0)) AS prediction,
           (count(*) - count(amount))::INT AS zeroed_count
    FROM terms GROUP BY model_name, ticker, week_end
    """,
    terms=f"""
        SELECT model_name, ticker, week_end, weight,
               CASE feature_name WHEN 'intercept' THEN 1 {expand_template("WHEN '$' THEN $", FEATURES, " ")} END AS amount
        FROM ({FINITE_FEATURE_ROWS}), (SELECT DISTINCT * FROM model_terms)
    """,
)

MODEL_ERRORS = f"""
    SELECT *, (row_number() OVER (ORDER BY round(r2, 9) DESC, model_name))::INT AS model_rank
    FROM (SELECT model_name, {ERROR_METRICS}, {_R2} AS r2 FROM ({FORECAST_PAIRS}) GROUP BY model_name)
"""

BEST_MODELS = f"""
    SELECT ticker, count(*) OVER (PARTITION BY ticker) AS model_count, model_name AS best_model, pair_count,
           r2 AS best_r2, lead(model_name) OVER best_first AS runner_up, lead(r2) OVER best_first AS runner_up_r2
    FROM (SELECT model_name, ticker, count(*) AS pair_count, {_R2} AS r2 FROM ({FORECAST_PAIRS}) GROUP BY ALL)
    WINDOW best_first AS (PARTITION BY ticker ORDER BY round(r2, 9) DESC, model_name)
    QUALIFY row_number() OVER best_first = 1
"""

RESIDUAL_HISTOGRAM = with_ctes(
    """
    SELECT model_name, bin_number::INT AS bin_number, lo + bin_number * (hi - lo) / 50 AS bin_low,
           lo + (bin_number + 1) * (hi - lo) / 50 AS bin_high,
           count(*) FILTER (least(floor((r - lo) / (hi - lo) * 50), 49) = bin_number) AS pair_count
    FROM residuals JOIN ranges USING (model_name), range(50) AS bins (bin_number)
    GROUP BY model_name, bin_number, lo, hi
    """,
    residuals=f"SELECT model_name, actual - prediction AS r FROM ({FORECAST_PAIRS})",
    ranges="""
        SELECT model_name, min(r) - if(min(r) = max(r), 0.5, 0) AS lo, max(r) + if(min(r) = max(r), 0.5, 0) AS hi
        FROM residuals GROUP BY model_name
    """,
)

PREDICTION_DIAGNOSTICS = with_ctes(
    "SELECT * FROM pairs JOIN models USING (model_name)",
    pairs=f"SELECT *, actual - prediction AS residual FROM ({FORECAST_PAIRS})",
    models=f"""
        SELECT model_name, least(min(actual), min(prediction)) AS range_low,
               greatest(max(actual), max(prediction)) AS range_high, {_R2} AS r2
        FROM pairs GROUP BY model_name
    """,
)

RESIDUAL_QUANTILES = f"""
    SELECT model_name, count(*) AS pair_count,
           {expand_template("quantile_cont(actual - prediction, 0.$) AS p$", ("01", "05", "50", "95", "99"))}
    FROM ({FORECAST_PAIRS}) GROUP BY model_name
"""
