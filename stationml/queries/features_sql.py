"""DuckDB SQL reference queries for `stationml.queries.features`."""

from stationml.queries.cleaning_sql import clean_reports_sql

FEATURE_NAMES = """[
    'dew_point', 'sea_level_pressure', 'wind_speed', 'visibility', 'sky_condition_height',
    'latitude', 'longitude', 'elevation', 'year', 'month', 'day_of_year', 'hour'
]"""
FEATURE_VECTOR = FEATURE_NAMES.replace("'", '"')


def _hash_sql(salt: str) -> str:
    key = f"concat('{salt}:', station, ':', strftime(observed_at, '%Y-%m-%dT%H:%M:%S'))"
    return f"('0x' || left(md5({key}), 8))::BIGINT"


SPLIT_ROWS = f"""(
    SELECT *, ({_hash_sql("42")} % 10000)::INT AS bucket, if(bucket < 7000, 'train', 'test') AS split
    FROM {clean_reports_sql("observations")}
)"""
TRAINING_ROWS = f"(SELECT * FROM {SPLIT_ROWS} WHERE split = 'train')"
TEST_ROWS = f"(SELECT * FROM {SPLIT_ROWS} WHERE split = 'test')"

TRAIN_TEST_SPLIT = f"SELECT * FROM {SPLIT_ROWS}"

ASSIGN_FOLDS = f"""
    SELECT * EXCLUDE (bucket, split), ({_hash_sql("fold:42")} % 2)::INT AS fold FROM {TRAINING_ROWS}
"""

SPLIT_COUNTS = f"""
    SELECT split, count(bucket) AS n, n / nullif(sum(n) OVER (), 0) AS share,
        count(DISTINCT station) AS n_stations,
        avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature
    FROM (VALUES ('train'), ('test')) AS sides(split) LEFT JOIN {SPLIT_ROWS} USING (split)
    GROUP BY split
"""

ASSEMBLE_FEATURES = f"""
    SELECT station, observed_at, temperature, {FEATURE_VECTOR} AS features FROM {SPLIT_ROWS}
"""

FEATURE_STDDEV = f"""
    SELECT feature, feature_index::INT AS feature_index, count(x) AS n, avg(x) AS mean_value,
        if(min(x) < max(x), stddev_samp(x), 0) AS std_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT unnest({FEATURE_NAMES}) AS feature, unnest(range(12)) AS feature_index)
    LEFT JOIN (
        SELECT unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VECTOR}) AS x
        FROM {TRAINING_ROWS}
    ) USING (feature)
    GROUP BY feature, feature_index
"""

SCALE_FEATURES = f"""
    SELECT station, observed_at, split, temperature,
        [if(deviations[i] = 0, 0, x[i] / deviations[i]) FOR i IN range(1, 13)] AS scaled_features
    FROM (
        SELECT *, {FEATURE_VECTOR} AS x,
            (SELECT list(std_value ORDER BY feature_index) FROM ({FEATURE_STDDEV})) AS deviations
        FROM {SPLIT_ROWS}
    )
"""

FEATURE_CORRELATIONS = f"""
    WITH pairs AS (
        SELECT a, unnest(range(a + 1, 14)) AS b, ['temperature'] || {FEATURE_NAMES} AS titles
        FROM range(1, 14) AS firsts(a)
    )
    SELECT titles[a] AS column_a, titles[b] AS column_b, count(x) AS n,
        if(min(x[a]) < max(x[a]) AND min(x[b]) < max(x[b]), corr(x[a], x[b]), NULL) AS correlation
    FROM pairs
    LEFT JOIN (SELECT [temperature] || {FEATURE_VECTOR} AS x FROM {TRAINING_ROWS}) ON true
    GROUP BY 1, 2
"""
