"""DuckDB SQL reference queries for the `stationml.queries.ingest` jobs that need no raw files."""

from stationml.queries.cleaning_sql import clean_reports_sql, validate_reports_sql

PARQUET_SCAN = f"""
    SELECT coalesce(strftime(observed_at, '%Y-%m'), 'unknown') AS obs_month,
        station, obs_date, source_code, latitude, longitude, elevation, station_name, report_type,
        call_sign, quality_control, wnd, cig, vis, tmp, dew, slp, remarks
    FROM {validate_reports_sql("observations")}
"""

UPSERT_CORRECTIONS = f"""
    WITH latest AS (
        SELECT station, observed_at, message_id FROM {validate_reports_sql("report_feed")}
        WHERE observed_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY station, observed_at ORDER BY received_at DESC, message_id DESC
        )
    )
    SELECT *, NULL::BIGINT AS message_id
    FROM {clean_reports_sql("observations")} ANTI JOIN latest USING (station, observed_at)
    UNION ALL BY NAME
    SELECT DISTINCT * FROM {clean_reports_sql("report_feed", "message_id,")}
    SEMI JOIN latest USING (message_id)
"""
