"""Data quality profiles showing which raw reports are dropped during cleaning and why.

Each profile is one scan and one aggregation with a map-side combine, so a skewed station or day
shuffles one partial aggregate per task rather than all of its reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stationml.functions.packed import FAULTS, PACKED_FIELDS
from stationml.functions.rows import stack_rows
from stationml.functions.text import to_number
from stationml.functions.times import truncate_to_hour, parse_timestamp
from stationml.operators.cleaning import (
    CHECKED_COLUMNS,
    all_of,
    column_checks,
    failure_count,
    first_failure,
    explode_packed_fields,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB per sketch.
_SKETCH_LOG_SIZE = 14


def compute_cleaning_funnel(reports_df: DataFrame) -> DataFrame:
    """Count the rows that fail each cleaning check: first, in total, and as their only failure."""
    checked_df = reports_df.select(
        *(passed.alias(name) for name, passed in column_checks().items())
    )
    checks = {name: col(name) for name in CHECKED_COLUMNS}
    flagged_df = checked_df.withColumns(
        {"first": first_failure(checks), "alone": failure_count(checks) == 1}
    )
    totals_df = flagged_df.agg(
        count("*").alias("n"),
        array(
            *(
                struct(
                    lit(name).alias("checked_column"),
                    count_if(col("first") == name).alias("n_dropped"),
                    count_if(~passed).alias("n_failing"),
                    count_if(~passed & col("alone")).alias("n_failing_alone"),
                )
                for name, passed in checks.items()
            )
        ).alias("steps"),
    )
    prior_drop_counts = F.slice("steps.n_dropped", 1, col("pos"))
    n_in = aggregate(
        prior_drop_counts, col("n"), lambda acc, n_dropped: acc - n_dropped
    )
    return totals_df.select("*", posexplode("steps")).select(
        (col("pos") + 1).alias("step"),
        "col.checked_column",
        n_in.alias("n_in"),
        "col.n_dropped",
        (n_in - col("col.n_dropped")).alias("n_out"),
        "col.n_failing",
        "col.n_failing_alone",
    )


def profile_quality_codes(reports_df: DataFrame) -> DataFrame:
    """Return row, missing-marker and numeric counts and value ranges per field and quality code."""
    is_missing_marker = col("value_text") == col("missing_marker")
    readings_df = explode_packed_fields(reports_df).select(
        "field_name",
        coalesce("quality_code", lit("(absent)")).alias("quality_code"),
        is_missing_marker.alias("is_marker"),
        when(~is_missing_marker, to_number(col("value_text")) / col("divisor")).alias(
            "reading"
        ),
    )
    return readings_df.groupBy("field_name", "quality_code").agg(
        count("*").alias("n"),
        count_if("is_marker").alias("n_marker"),
        count("reading").alias("n_numbers"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )


def yield_by_station(reports_df: DataFrame) -> DataFrame:
    """Return each station's cleaning pass rate, clean data time range and most common fault."""
    fault = col("fault")
    flagged_df = reports_df.withColumn(
        "fault", first_failure(column_checks())
    ).withColumn("clean_at", when(fault.isNull(), parse_timestamp(col("obs_date"))))
    station_stats_df = flagged_df.groupBy("station").agg(
        count("*").alias("n_raw"),
        count("clean_at").alias("n_clean"),
        F.min("clean_at").alias("first_clean"),
        F.max("clean_at").alias("last_clean"),
        array(*(count_if(fault == name) for name in CHECKED_COLUMNS)).alias("drops"),
    )
    main_fault_index = array_position("drops", array_max("drops")).cast("int")
    main_fault = element_at(lit(list(CHECKED_COLUMNS)), main_fault_index)
    return station_stats_df.select(
        "station",
        "n_raw",
        "n_clean",
        (col("n_clean") / col("n_raw")).alias("clean_share"),
        "first_clean",
        "last_clean",
        when(col("n_clean") < col("n_raw"), main_fault).alias("main_fault"),
    )


def coverage_by_day(reports_df: DataFrame) -> DataFrame:
    """Return daily report counts and approximate distinct stations before and after cleaning."""
    # HLL sketches ignore empty strings, so hash first to count a station with an empty code.
    station_hash = xxhash64("station")
    checks = column_checks()
    dated_df = reports_df.filter(checks.pop("obs_date")).select(
        col("obs_date").try_cast("date").alias("obs_day"),
        station_hash.alias("stations_reporting"),
        when(all_of(checks.values()), station_hash).alias("stations_clean"),
    )
    return dated_df.groupBy("obs_day").agg(
        count("*").alias("n_reports"),
        *(
            hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_LOG_SIZE)).alias(name)
            for name in ("stations_reporting", "stations_clean")
        ),
    )


def faults_by_hour(messages_df: DataFrame) -> DataFrame:
    """Count valid messages and each fault type per ``received_at`` hour and packed field."""
    flagged_df = messages_df.withColumn(
        "hour_start", truncate_to_hour(col("received_at"))
    ).select(
        "hour_start",
        stack_rows(
            {"field_name": field.column, "fault": field.fault()}
            for field in PACKED_FIELDS
        ),
    )
    return flagged_df.groupBy("hour_start", "field_name").agg(
        count("*").alias("n"),
        *(count_if(col("fault") == fault).alias(f"n_{fault}") for fault in FAULTS),
        count_if(isnull("fault")).alias("n_good"),
    )
