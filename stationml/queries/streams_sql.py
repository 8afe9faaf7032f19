"""DuckDB SQL equivalents of the final output tables of `stationml.queries.streams`."""

from stationml.queries.cleaning_sql import clean_reports_sql, validate_reports_sql
from stationml.queries.features_sql import FEATURE_NAMES
from stationml.queries.scoring_sql import (
    ACCURACY_METRICS,
    ACTIVE_MODEL_FILTER,
    score_rows_sql,
)
from stationml.queries.training_sql import build_ridge_cte

_MESSAGE_METADATA_COLUMNS = "message_id, received_at,"
_CLEAN_MESSAGES = clean_reports_sql(
    "(SELECT DISTINCT * FROM report_feed)", _MESSAGE_METADATA_COLUMNS
)
_SCORED_DELIVERIES = score_rows_sql(
    clean_reports_sql("report_feed", _MESSAGE_METADATA_COLUMNS, require_label=False),
    ACTIVE_MODEL_FILTER,
)

STREAM_CLEAN = f"SELECT * FROM {_CLEAN_MESSAGES}"

STREAM_SCORE = f"""
    SELECT message_id, station, observed_at, temperature, prediction, residual
    FROM {_SCORED_DELIVERIES}
"""

STREAM_LATEST_ESTIMATE = f"""
    SELECT station, message_id, observed_at, temperature, prediction FROM {_SCORED_DELIVERIES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station ORDER BY observed_at DESC, received_at DESC, message_id DESC
    )
"""

STREAM_DAILY_ERROR = f"""
    SELECT observed_at::DATE AS obs_day, {ACCURACY_METRICS}, avg(residual) AS mean_residual
    FROM {score_rows_sql(_CLEAN_MESSAGES, ACTIVE_MODEL_FILTER)} GROUP BY obs_day
"""

STREAM_QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, field_name, count(*) AS n,
        count(*) FILTER (fault = 'malformed') AS n_malformed,
        count(*) FILTER (fault = 'bad_quality') AS n_bad_quality,
        count(*) FILTER (fault = 'missing') AS n_missing,
        count(*) FILTER (fault = 'not_number') AS n_not_number,
        count(*) FILTER (fault IS NULL) AS n_good
    FROM (
        SELECT received_at, unnest(['tmp', 'dew', 'slp', 'wnd', 'vis', 'cig']) AS field_name,
            unnest(faults[:6]) AS fault
        FROM {validate_reports_sql("report_feed")}
    )
    GROUP BY hour_start, field_name
"""

STREAM_LINEAR_REFIT = f"""
    {build_ridge_cte()}
    SELECT unnest({FEATURE_NAMES} || ['intercept']) AS term,
        unnest(coefficients || [intercept]) AS coefficient, n_train
    FROM ridge
"""
