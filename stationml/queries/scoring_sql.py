"""DuckDB SQL equivalents of the queries in `stationml.queries.scoring`.

These queries assume that every saved model is valid.
"""

from stationml.queries.cleaning_sql import clean_reports_sql
from stationml.queries.features_sql import (
    FEATURE_NAMES,
    FEATURE_VECTOR,
    TEST_ROWS,
    SPLIT_ROWS,
)

ACTIVE_MODEL_FILTER = "model_name = 'boosted_final'"

ACCURACY_METRICS = """
    count(residual) AS n,
    sqrt(avg(residual ** 2)) AS rmse,
    if(min(temperature) < max(temperature), 1 - rmse ** 2 / var_pop(temperature), NULL) AS r2
"""

_NODES = f"""(
    SELECT *, list_position({FEATURE_NAMES}, input_cols[feature + 1]) AS feature_at
    FROM (
        SELECT * EXCLUDE (nodes),
            unnest(nodes, recursive := true), generate_subscripts(nodes, 1) - 1 AS node
        FROM (
            SELECT model_name, model_family, input_cols,
                unnest(trees, max_depth := 2), generate_subscripts(trees, 1) AS tree
            FROM saved_models
        )
    )
)"""


def _build_leaves_cte(source_sql: str, model_filter: str) -> str:
    """Build a WITH clause defining ``numbered`` rows and the ``leaves`` they reach in each tree."""
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id, {FEATURE_VECTOR} AS x FROM {source_sql}
        ), nodes AS MATERIALIZED (
            SELECT * EXCLUDE (input_cols) FROM {_NODES} WHERE {model_filter}
        ), walk AS (
            SELECT row_id, model_name, tree, node FROM numbered, nodes WHERE node = 0
            UNION ALL
            SELECT row_id, model_name, tree, if(x[feature_at] <= threshold, left_child, right_child)
            FROM walk JOIN nodes USING (model_name, tree, node) JOIN numbered USING (row_id)
            WHERE feature <> -1
        ), leaves AS (
            SELECT row_id, model_name, model_family, tree, weight, prediction AS leaf
            FROM walk JOIN nodes USING (model_name, tree, node) WHERE feature = -1
        )
    """


def score_rows_sql(source_sql: str, model_filter: str = "true") -> str:
    """Build a subquery that scores clean rows with each model matching ``model_filter``.

    Adds the ``model_name``, ``prediction`` and ``residual`` columns.
    """
    return f"""(
        {_build_leaves_cte(source_sql, model_filter)}, terms AS (
            SELECT model_name, intercept, unnest(scales) AS scale,
                unnest(coefficients) AS coefficient,
                list_position({FEATURE_NAMES}, unnest(input_cols)) AS feature_at
            FROM saved_models WHERE model_family = 'linear' AND {model_filter}
        ), predictions AS (
            SELECT row_id, model_name,
                if(model_family = 'forest', avg(leaf), sum(weight * leaf)) AS prediction
            FROM leaves GROUP BY row_id, model_name, model_family
            UNION ALL
            SELECT row_id, model_name,
                intercept + sum(if(scale = 0, 0, coefficient * x[feature_at] / scale))
            FROM numbered, terms GROUP BY row_id, model_name, intercept
        )
        SELECT *, temperature - prediction AS residual FROM numbered JOIN predictions USING (row_id)
    )"""


_LINEAR_TEST_ROWS = score_rows_sql(TEST_ROWS, "model_name = 'linear_ridge'")
_UNLABELLED_ROWS = f"""(
    SELECT * FROM {clean_reports_sql("observations", "tmp, tmp_fault AS reason,", require_label=False)}
    WHERE reason IS NOT NULL
)"""

BATCH_SCORE = f"""
    SELECT model_name, station, observed_at, temperature, prediction FROM {score_rows_sql(SPLIT_ROWS)}
"""

MLLIB_EXPORT = f"""
    SELECT station, observed_at, temperature, prediction FROM {score_rows_sql(SPLIT_ROWS, ACTIVE_MODEL_FILTER)}
"""

ESTIMATE_MISSING_TEMPERATURE = f"""
    SELECT station, observed_at, tmp, reason, prediction FROM {score_rows_sql(_UNLABELLED_ROWS, ACTIVE_MODEL_FILTER)}
"""

REEVALUATE_SAVED_MODEL = f"""
    SELECT model_name, {ACCURACY_METRICS}
    FROM saved_models LEFT JOIN {score_rows_sql(TEST_ROWS, ACTIVE_MODEL_FILTER)} USING (model_name)
    WHERE {ACTIVE_MODEL_FILTER} GROUP BY model_name
"""

MODEL_LEADERBOARD = f"""
    SELECT *, (row_number() OVER (ORDER BY rmse, model_name))::INT AS model_rank,
        row_number() OVER (PARTITION BY family ORDER BY rmse, model_name) = 1 AS best_in_family
    FROM (
        SELECT model_name, model_family AS family, {ACCURACY_METRICS}
        FROM saved_models LEFT JOIN {score_rows_sql(TEST_ROWS)} USING (model_name)
        GROUP BY model_name, model_family
    )
"""

METRICS_JSON_SINK = f"""
    SELECT model_name AS model, unnest(map_keys(settings)) AS param_name,
        unnest(map_values(settings)) AS param_value, '2-fold CV' AS selection,
        round(rmse, 4) AS rmse_test, round(r2, 4) AS r2_test, '70/30' AS data_split
    FROM ({MODEL_LEADERBOARD})
    JOIN (SELECT model_name, params::JSON::MAP(VARCHAR, DOUBLE) AS settings FROM saved_models)
        USING (model_name)
"""

RESIDUALS = f"""
    SELECT station, observed_at, temperature, prediction, residual FROM {_LINEAR_TEST_ROWS}
"""

RESIDUAL_PROFILE = f"""
    SELECT floor(prediction)::BIGINT AS bin_start, count(*) AS n, avg(residual) AS mean_residual,
        stddev_samp(residual) AS stddev_residual,
        min(residual) AS min_residual, max(residual) AS max_residual
    FROM {_LINEAR_TEST_ROWS} GROUP BY bin_start
"""

RESIDUAL_DENSITY = f"""
    SELECT floor(prediction)::BIGINT AS prediction_start, floor(residual)::BIGINT AS residual_start,
        count(*) AS n
    FROM {_LINEAR_TEST_ROWS} GROUP BY prediction_start, residual_start
"""

BOOSTING_CURVE = f"""
    {_build_leaves_cte(SPLIT_ROWS, "model_family = 'boosted'")}, errors AS (
        SELECT model_name, tree, split,
            temperature - sum(weight * leaf) OVER (PARTITION BY row_id, model_name ORDER BY tree)
                AS residual
        FROM leaves JOIN numbered USING (row_id)
    )
    SELECT model_name, tree::INT AS iteration,
        sqrt(avg(residual ** 2) FILTER (split = 'train')) AS rmse_train,
        sqrt(avg(residual ** 2) FILTER (split = 'test')) AS rmse_test
    FROM nodes LEFT JOIN errors USING (model_name, tree)
    WHERE node = 0 GROUP BY model_name, tree
"""

ERROR_BY_SEGMENT = f"""
    SELECT model_name, dimension, segment, {ACCURACY_METRICS}, avg(residual) AS mean_residual
    FROM (
        SELECT *, unnest(['month', 'hour', 'latitude', 'all']) AS dimension,
            unnest([month, hour, floor(latitude::DOUBLE / 10)::BIGINT * 10, 0]) AS segment
        FROM {score_rows_sql(TEST_ROWS)}
    )
    GROUP BY model_name, dimension, segment
"""

WORST_STATIONS = f"""
    SELECT station, (row_number() OVER (ORDER BY rmse DESC, station))::INT AS station_rank,
        n, rmse, mean_residual, max_abs_residual
    FROM (
        SELECT station, {ACCURACY_METRICS},
            avg(residual) AS mean_residual, max(abs(residual)) AS max_abs_residual
        FROM {score_rows_sql(SPLIT_ROWS, ACTIVE_MODEL_FILTER)} GROUP BY station
    )
    WHERE n >= 30 QUALIFY station_rank <= 20
"""

RANK_FEATURES = f"""
    WITH splits AS (
        SELECT model_name, input_cols[feature + 1] AS feature, gain * row_count AS credit,
            if(model_family = 'forest', sum(credit) OVER (PARTITION BY model_name, tree), 1) AS unit
        FROM {_NODES} AS nodes WHERE nodes.feature <> -1
    ), totals AS (
        SELECT model_name, feature, sum(credit / nullif(unit, 0)) AS total
        FROM (
            SELECT model_name, unnest(input_cols) AS feature FROM saved_models
            WHERE model_family IN ('forest', 'boosted')
        ) LEFT JOIN splits USING (model_name, feature)
        GROUP BY model_name, feature
    ), shares AS (
        SELECT model_name, feature,
            coalesce(total / nullif(sum(total) OVER (PARTITION BY model_name), 0), 0) AS importance
        FROM totals
    )
    SELECT *, (row_number() OVER ranked)::INT AS importance_rank FROM shares
    WINDOW ranked AS (PARTITION BY model_name ORDER BY importance DESC, feature)
"""
