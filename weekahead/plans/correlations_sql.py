"""DuckDB SQL equivalents of :mod:`weekahead.plans.correlations`."""

from collections.abc import Iterable

from weekahead.plans.common_sql import (
    FINITE_FEATURE_ROWS,
    IMPUTED_SAMPLES,
    LABELLED_ROWS,
    LABELS,
    expand_template,
    with_ctes,
)
from weekahead.plans.panel_sql import WEEKLY_PANEL
from weekahead.study import FEATURES, LABEL_COLUMN, PANEL_COLUMNS


def _correlations(
    source_query: str,
    target: str,
    features: Iterable[str],
    group_by: str = "feature_name",
) -> str:
    return f"""
        SELECT {group_by}, count(*) AS pair_count, corr(amount, {target}) AS correlation
        FROM ({source_query}) UNPIVOT (amount FOR feature_name IN ({expand_template("$", features)}))
        WHERE {target} IS NOT NULL
        GROUP BY {group_by} HAVING min(amount) < max(amount) AND min({target}) < max({target})
    """


def _ranked(correlations_query: str) -> str:
    return f"""
        SELECT *, (row_number() OVER (ORDER BY round(correlation, 9) DESC, feature_name))::INT AS corr_rank
        FROM ({correlations_query})
    """


LABEL_CORRELATIONS = _ranked(_correlations(LABELLED_ROWS, LABEL_COLUMN, FEATURES))

SAME_WEEK_CORRELATIONS = _ranked(
    _correlations(
        WEEKLY_PANEL,
        "mean_return",
        (name for name in PANEL_COLUMNS if name != "mean_return"),
    )
)

EXTREME_CORRELATIONS = with_ctes(
    """
    SELECT ticker, 'top' AS side, from_top::INT AS side_rank, feature_name, pair_count, correlation
    FROM placed WHERE from_top <= 10
    UNION ALL
    SELECT ticker, 'bottom', from_bottom::INT, feature_name, pair_count, correlation
    FROM placed WHERE from_bottom <= 10
    """,
    placed=f"""
        SELECT *,
            row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 6) DESC, feature_name) AS from_top,
            row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 6), feature_name DESC) AS from_bottom
        FROM ({_correlations(LABELLED_ROWS, LABEL_COLUMN, FEATURES, "ticker, feature_name")})
    """,
)

CORRELATION_MATRIX = with_ctes(
    """
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, corr(a.amount, b.amount) AS correlation
    FROM amounts AS a JOIN amounts AS b USING (ticker, week_end)
    GROUP BY feature_a, feature_b HAVING min(a.amount) < max(a.amount)
    """,
    train=f"SELECT * FROM ({IMPUTED_SAMPLES}) WHERE split_name = 'train'",
    strongest=f"""
        SELECT feature_name FROM ({_correlations("FROM train", LABEL_COLUMN, FEATURES)})
        ORDER BY round(abs(correlation), 9) DESC, feature_name LIMIT 20
    """,
    amounts=f"""
        SELECT * FROM train UNPIVOT (amount FOR feature_name IN ({LABEL_COLUMN}, {expand_template("$", FEATURES)}))
        WHERE feature_name = '{LABEL_COLUMN}' OR feature_name IN (FROM strongest)
    """,
)

PAIRWISE_CORRELATIONS = with_ctes(
    """
    SELECT a.name AS feature_a, b.name AS feature_b, coalesce(pair_count, 0) AS pair_count, correlation
    FROM variables a CROSS JOIN variables b LEFT JOIN measured ON (name_a, name_b) = (a.name, b.name)
    """,
    variables=f"SELECT unnest([{expand_template("'$'", (*FEATURES, LABEL_COLUMN))}]) AS name",
    cells=f"""
        SELECT * FROM (SELECT * FROM ({FINITE_FEATURE_ROWS}) LEFT JOIN ({LABELS}) USING (ticker, week_end))
        UNPIVOT (amount FOR name IN ({expand_template("$", (*FEATURES, LABEL_COLUMN))}))
    """,
    measured="""
        SELECT a.name AS name_a, b.name AS name_b, count(*) AS pair_count,
               if(min(a.amount) < max(a.amount) AND min(b.amount) < max(b.amount), corr(a.amount, b.amount), NULL)
                   AS correlation
        FROM cells a JOIN cells b USING (ticker, week_end) GROUP BY a.name, b.name
    """,
)
