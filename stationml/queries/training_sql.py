"""DuckDB SQL equivalents of the ridge regression queries in `stationml.queries.training`."""

from stationml.queries.features_sql import FEATURE_NAMES, FEATURE_VECTOR, SPLIT_ROWS

_TRAINING_SAMPLES = "SELECT 0 AS fit, y, x FROM reports WHERE split = 'train'"
_PREDICTION = "(intercept + list_dot_product(slopes, x))"
_RMSE = f"sqrt(avg((y - {_PREDICTION}) ** 2))"


def build_ridge_cte(samples_sql: str = _TRAINING_SAMPLES) -> str:
    """Build a WITH clause defining clean ``reports`` and ``ridge``, with one model per ``fit``.

    ``samples_sql`` selects the model key ``fit``, the label ``y`` and the features ``x`` from
    ``reports``. The normal equations of the standardised features are solved by Gauss-Jordan
    elimination.
    """
    return f"""
        WITH RECURSIVE reports AS MATERIALIZED (
            SELECT *, temperature AS y, {FEATURE_VECTOR} AS x FROM {SPLIT_ROWS}
        ), samples AS MATERIALIZED (
            SELECT fit, x || [y] AS v FROM ({samples_sql})
        ), spreads AS MATERIALIZED (
            SELECT fit, any_value(n) AS n_train,
                list(mean ORDER BY i) AS means, list(sd ORDER BY i) AS sds
            FROM (
                SELECT fit, i, count(*) AS n, avg(v[i]) AS mean,
                    if(min(v[i]) < max(v[i]), stddev_pop(v[i]), NULL) AS sd
                FROM samples, range(1, 14) AS positions(i) GROUP BY fit, i
            ) GROUP BY fit
        ), equations AS (
            SELECT fit, 0 AS solved, list(cell ORDER BY i, j) AS cells
            FROM (
                SELECT fit, i, j,
                    coalesce(covariance / sds[i] / if(j = 13, 1, sds[j]), 0)
                        + if(i = j, 0.01 / coalesce(sds[13], 1), 0) AS cell
                FROM (
                    SELECT fit, i, j, covar_pop(v[i], v[j]) AS covariance
                    FROM samples, range(1, 13) AS down(i), range(1, 14) AS across(j)
                    GROUP BY fit, i, j
                ) JOIN spreads USING (fit)
            ) GROUP BY fit
            UNION ALL
            SELECT fit, solved + 1, [
                if(k // 13 = solved, 0, cells[k + 1])
                    + if(k // 13 = solved, 1, -cells[k // 13 * 13 + solved + 1])
                    * cells[solved * 13 + k % 13 + 1] / cells[solved * 14 + 1]
                FOR k IN range(12 * 13)
            ]
            FROM equations WHERE solved < 12
        ), solutions AS (
            SELECT *, [coalesce(cells[i * 13] / sds[i], 0) FOR i IN range(1, 13)] AS slopes
            FROM equations JOIN spreads USING (fit) WHERE solved = 12
        ), ridge AS MATERIALIZED (
            SELECT fit, n_train, slopes,
                means[13] - list_dot_product(slopes, means[:12]) AS intercept,
                [
                    coalesce(slopes[i] * sds[i] * sqrt(n_train / greatest(n_train - 1, 1)), 0)
                    FOR i IN range(1, 13)
                ] AS coefficients
            FROM solutions
        )
    """


LINEAR_REGRESSION = f"""
    {build_ridge_cte()}
    SELECT station, observed_at, temperature, {_PREDICTION} AS prediction
    FROM reports, ridge WHERE split = 'test'
"""

MLLIB_SAVE_LOAD = LINEAR_REGRESSION

COEFFICIENT_TABLE = f"""
    {build_ridge_cte()}
    SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range(12))::INT AS feature_index,
        unnest(coefficients) AS coefficient
    FROM ridge
"""

_STATION_AND_GLOBAL_SAMPLES = """
    SELECT unnest(['station ' || station, 'all']) AS fit, y, x FROM reports WHERE split = 'train'
"""
STATION_MODELS = f"""
    {build_ridge_cte(_STATION_AND_GLOBAL_SAMPLES)}, errors AS (
        SELECT 'station ' || station AS fit, count(*) FILTER (ridge.fit = 'all') AS n_test,
            sqrt(avg((y - {_PREDICTION}) ** 2) FILTER (ridge.fit <> 'all')) AS rmse_local,
            sqrt(avg((y - {_PREDICTION}) ** 2) FILTER (ridge.fit = 'all')) AS rmse_global
        FROM (
            SELECT *, unnest(['station ' || station, 'all']) AS model FROM reports
            WHERE split = 'test'
        ) JOIN ridge ON ridge.fit = model
        GROUP BY station
    )
    SELECT fit[9:] AS station, n_train, coalesce(n_test, 0) AS n_test, rmse_local, rmse_global
    FROM ridge LEFT JOIN errors USING (fit) WHERE fit <> 'all' AND n_train >= 50
"""

_BACKTEST_SAMPLES = """
    SELECT fit, y, x
    FROM (SELECT DISTINCT date_trunc('month', observed_at) AS fit FROM reports)
    JOIN reports ON observed_at < fit
"""
MONTHLY_BACKTEST = f"""
    {build_ridge_cte(_BACKTEST_SAMPLES)}
    SELECT strftime(fit, '%Y-%m') AS test_month, n_train, count(*) AS n_test, {_RMSE} AS rmse,
        if(min(y) < max(y), 1 - rmse ** 2 / var_pop(y), NULL) AS r2
    FROM ridge JOIN reports ON date_trunc('month', observed_at) = fit
    GROUP BY fit, n_train
"""

# Fit 0 uses all features. Fit i sets feature i to a constant, which removes it from the model.
_ABLATION_SAMPLES = """
    SELECT fit, y, [if(i = fit, 0, x[i]) FOR i IN range(1, 13)] AS x
    FROM reports, range(13) AS fits(fit) WHERE split = 'train'
"""
FEATURE_ABLATION = f"""
    {build_ridge_cte(_ABLATION_SAMPLES)}, errors AS (
        SELECT fit, count(*) AS n_test, {_RMSE} AS rmse
        FROM ridge, reports WHERE split = 'test' GROUP BY fit
    )
    SELECT {FEATURE_NAMES}[fit] AS dropped_feature, n_test,
        (SELECT rmse FROM errors WHERE fit = 0) AS rmse_full, rmse AS rmse_without
    FROM errors WHERE fit > 0
"""

_PERCENTS = "(SELECT unnest([5, 10, 25, 50, 100]) AS fit)"
_NESTED_SAMPLES = f"SELECT fit, y, x FROM {_PERCENTS} JOIN reports ON bucket < 70 * fit"
LEARNING_CURVE = f"""
    {build_ridge_cte(_NESTED_SAMPLES)}, errors AS (
        SELECT fit, n_train,
            sqrt(avg((y - {_PREDICTION}) ** 2) FILTER (bucket < 70 * fit)) AS rmse_train,
            sqrt(avg((y - {_PREDICTION}) ** 2) FILTER (split = 'test')) AS rmse_test
        FROM ridge, reports GROUP BY fit, n_train
    )
    SELECT fit AS train_percent, coalesce(n_train, 0) AS n_train, rmse_train, rmse_test
    FROM {_PERCENTS} LEFT JOIN errors USING (fit)
"""
