"""DuckDB SQL reference queries for `stationml.queries.cleaning`.

The SQL shares no code or constants with the Spark jobs, so it serves as an independent check.
"""

_FIELDS = """
    (VALUES
        ('tmp', 1, 2, '+9999', 10),
        ('dew', 1, 2, '+9999', 10),
        ('slp', 1, 2, '99999', 10),
        ('wnd', 4, 5, '9999', 10),
        ('vis', 1, 2, '999999', 1),
        ('cig', 1, 2, '99999', 1)
    ) AS fields(field_name, value_at, quality_at, marker, divisor)
"""
_CHECKED_COLUMNS = "['tmp', 'dew', 'slp', 'wnd', 'vis', 'cig', 'latitude', 'longitude', 'elevation', 'obs_date']"
_RAW_COLUMNS = (
    "station, obs_date, latitude, longitude, elevation, tmp, dew, slp, wnd, vis, cig"
)
_READINGS = "temperature, dew_point, sea_level_pressure, wind_speed, visibility, sky_condition_height"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2})?"
_CALENDAR_COLUMNS = """
    year(observed_at)::INT AS year, month(observed_at)::INT AS month,
    dayofyear(observed_at)::INT AS day_of_year, hour(observed_at)::INT AS hour
"""


def _parse_number_sql(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, ' *[+-]?\d+(\.\d+)? *'), trim({expr}), NULL)::DOUBLE"


def _decode_field_sql(
    field: str, reading_name: str, value_index: int, missing_marker: str, divisor: int
) -> str:
    value_expr, quality_expr = (
        f"string_split({field}, ',')[{index}]"
        for index in (value_index, value_index + 1)
    )
    return f"""
        CASE WHEN {quality_expr} IS NULL THEN 'malformed'
             WHEN {quality_expr} IN ('3', '7') THEN 'bad_quality'
             WHEN {value_expr} = '{missing_marker}' THEN 'missing'
             WHEN {_parse_number_sql(value_expr)} IS NULL THEN 'not_number' END AS {field}_fault,
        if({field}_fault IS NULL, {_parse_number_sql(value_expr)} / {divisor}, NULL) AS {reading_name}
    """


def validate_reports_sql(reports_table: str) -> str:
    """Build a subquery that adds the timestamp, readings and ``faults`` from the ten checks."""
    return f"""(
        SELECT *,
            if(
                regexp_full_match(obs_date, '{_TIMESTAMP_PATTERN}') AND obs_date NOT LIKE '0000%',
                TRY_CAST(obs_date AS TIMESTAMP), NULL
            ) AS observed_at,
            {_decode_field_sql("tmp", "temperature", 1, "+9999", 10)},
            {_decode_field_sql("dew", "dew_point", 1, "+9999", 10)},
            {_decode_field_sql("slp", "sea_level_pressure", 1, "99999", 10)},
            {_decode_field_sql("wnd", "wind_speed", 4, "9999", 10)},
            {_decode_field_sql("vis", "visibility", 1, "999999", 1)},
            {_decode_field_sql("cig", "sky_condition_height", 1, "99999", 1)},
            [
                tmp_fault, dew_fault, slp_fault, wnd_fault, vis_fault, cig_fault,
                if(NOT isnan(latitude), NULL, 'missing'),
                if(NOT isnan(longitude), NULL, 'missing'),
                if(NOT isnan(elevation), NULL, 'missing'),
                if(observed_at IS NULL, 'bad_time', NULL)
            ] AS faults,
            list_count(faults) AS n_failed,
            list_position([fault IS NOT NULL FOR fault IN faults], true) AS first_failed
        FROM {reports_table}
    )"""


def clean_reports_sql(
    reports_table: str, extra_columns: str = "", require_label: bool = True
) -> str:
    """Build a subquery of clean rows. Each column in ``extra_columns`` needs a trailing comma."""
    return f"""(
        SELECT {extra_columns} station, observed_at, {_READINGS}, latitude::FLOAT AS latitude,
            longitude::FLOAT AS longitude, elevation::FLOAT AS elevation, {_CALENDAR_COLUMNS}
        FROM {validate_reports_sql(reports_table)}
        WHERE list_count(faults[{1 if require_label else 2}:]) = 0
    )"""


_VALIDATED_REPORTS = validate_reports_sql("observations")

_EXPLODED_FIELDS = f"""(
    SELECT *, elements[value_at] AS value_text, elements[quality_at] AS quality_code
    FROM (
        SELECT station, obs_date, field_name, string_split(packed, ',') AS elements
        FROM observations
        UNPIVOT INCLUDE NULLS (packed FOR field_name IN (tmp, dew, slp, wnd, vis, cig))
    ) JOIN {_FIELDS} USING (field_name)
)"""

CLEAN_OBSERVATIONS = f"SELECT * FROM {clean_reports_sql('observations')}"

CALENDAR_FEATURES = f"SELECT station, obs_date, observed_at, {_CALENDAR_COLUMNS} FROM {_VALIDATED_REPORTS}"

DECODE_MEASUREMENTS = f"SELECT station, obs_date, {_READINGS} FROM {_VALIDATED_REPORTS}"

PACKED_PARTS = f"""
    SELECT station, obs_date, field_name, elements, value_text, quality_code,
        quality_code NOT IN ('3', '7') AND value_text <> marker AS is_valid
    FROM {_EXPLODED_FIELDS}
"""

QUALITY_FILTER = f"""
    SELECT {_RAW_COLUMNS} FROM {_VALIDATED_REPORTS}
    WHERE NOT list_has_any(faults, ['malformed', 'bad_quality'])
"""

MISSING_MARKER_FILTER = f"""
    SELECT {_RAW_COLUMNS} FROM observations
    WHERE string_split(tmp, ',')[1] <> '+9999' AND string_split(dew, ',')[1] <> '+9999'
        AND string_split(slp, ',')[1] <> '99999' AND string_split(wnd, ',')[4] <> '9999'
        AND string_split(vis, ',')[1] <> '999999' AND string_split(cig, ',')[1] <> '99999'
"""

QUARANTINE_REJECTED = f"""
    SELECT {_RAW_COLUMNS}, {_CHECKED_COLUMNS}[first_failed] AS failed_column,
        faults[first_failed] AS reason, n_failed::INT AS n_failed
    FROM {_VALIDATED_REPORTS} WHERE n_failed > 0
"""

CLEANING_FUNNEL = f"""
    WITH failures AS (
        SELECT first_failed, n_failed, unnest(faults) AS fault, unnest(range(1, 11)) AS step
        FROM {_VALIDATED_REPORTS}
    ), steps AS (
        SELECT step,
            count(fault) FILTER (first_failed = step) AS n_dropped,
            count(fault) AS n_failing,
            count(fault) FILTER (n_failed = 1) AS n_failing_alone
        FROM range(1, 11) AS steps(step) LEFT JOIN failures USING (step)
        GROUP BY step
    ), running AS (
        SELECT *,
            (SELECT count(*) FROM observations) - sum(n_dropped) OVER (ORDER BY step) AS n_left
        FROM steps
    )
    SELECT step::INT AS step, {_CHECKED_COLUMNS}[step] AS checked_column,
        (n_left + n_dropped)::BIGINT AS n_in, n_dropped, n_left::BIGINT AS n_out,
        n_failing, n_failing_alone
    FROM running
"""

QUALITY_CODE_COUNTS = f"""
    SELECT field_name, coalesce(quality_code, '(absent)') AS quality_code, count(*) AS n,
        count(*) FILTER (value_text = marker) AS n_marker, count(reading) AS n_numbers,
        min(reading) AS min_reading, max(reading) AS max_reading
    FROM (SELECT *, {_parse_number_sql("nullif(value_text, marker)")} / divisor AS reading FROM {_EXPLODED_FIELDS})
    GROUP BY 1, 2
"""

STATION_YIELD = f"""
    WITH reports AS {_VALIDATED_REPORTS}, main_faults AS (
        SELECT station, {_CHECKED_COLUMNS}[first_failed] AS main_fault
        FROM reports WHERE n_failed > 0
        GROUP BY station, first_failed
        QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(*) DESC, first_failed) = 1
    )
    SELECT station, count(*) AS n_raw, count(*) FILTER (n_failed = 0) AS n_clean,
        n_clean / n_raw AS clean_share,
        min(observed_at) FILTER (n_failed = 0) AS first_clean,
        max(observed_at) FILTER (n_failed = 0) AS last_clean,
        main_fault
    FROM reports LEFT JOIN main_faults USING (station)
    GROUP BY station, main_fault
"""
