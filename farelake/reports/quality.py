"""Data quality reports on validation failures, cleaning impact, late-arriving records and duplicates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    month,
    posexplode,
    shiftleft,
    struct,
    when,
    xxhash64,
    year,
)

from farelake.functions.calendar import duration_seconds
from farelake.functions.columns import explode_rows, or_zero, quoted, sum_where
from farelake.functions.decimals import percent, to_decimal
from farelake.operators import duplicates, validation
from farelake.operators.cleaning import with_pickup_date
from farelake.operators.validation import DEFAULT_RULES, Rules
from farelake.operators.zones import ZONE_ID_COLUMNS
from farelake.sources.literals import create_literal_df
from farelake.sources.schemas import (
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    MONTH,
    ROUTE,
    TRIP_FILE,
)

# Trips have no ID, so these columns form the natural key.
TRIP_KEY_COLUMNS = (
    "hvfhs_license_num",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE,
)
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8% and are exact at low cardinality.
SKETCH_BITS = 14


def validation_summary(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return a single row with the initial, valid and rejected record counts and the rejection rate."""
    return _with_rejection_metrics(
        validation.count_valid(raw, rules=rules)
    ).withColumnRenamed("records", "initial_records")


def monthly_quality_gate(
    raw: DataFrame, threshold_pct: float = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each monthly file's rejection rate and flag whether the unrounded rate is below the threshold."""
    passed = 100 * col("rejected_records") < col("records") * Decimal(
        str(threshold_pct)
    )
    counts = validation.count_valid(raw, *MONTH, rules=rules)
    return (
        _with_rejection_metrics(counts)
        .drop("valid_records")
        .withColumn("passed", passed)
    )


def rejection_reasons(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each rule, count the rows that fail it, fail it first, and fail only that rule.

    Rows are first grouped by a bitmask of their failed rules, so each rule is evaluated once per row.
    """
    rule_names = list(rules.conditions())
    failure_mask = sum(
        shiftleft(validation.fails_rule(rule, rules).cast("int"), bit)
        for bit, rule in enumerate(rule_names)
    )
    mask_counts = raw.groupBy(failure_mask.alias("failures")).count()
    # A zero-count placeholder ensures that every rule gets an output row, even if the input is empty.
    placeholder = create_literal_df(
        raw.sparkSession, [(0, 0)], dict(mask_counts.dtypes)
    )
    rule_bit = expr("shiftleft(1, bit)")
    mask = col("failures")
    return (
        mask_counts.unionByName(placeholder)
        .select("*", posexplode(lit(rule_names)).alias("bit", "rule_name"))
        .groupBy("rule_name", (col("bit") + 1).alias("position"))
        .agg(
            or_zero(sum_where("count", mask.bitwiseAND(rule_bit) > 0)).alias("failed"),
            or_zero(sum_where("count", mask % (2 * rule_bit) == rule_bit)).alias(
                "failed_first"
            ),
            or_zero(sum_where("count", mask == rule_bit)).alias("failed_only"),
        )
    )


def rule_change_impact(raw: DataFrame, old_rules: Rules, new_rules: Rules) -> DataFrame:
    """Count the trips newly accepted and newly rejected by a rule change, per pickup month (including null)."""
    was_valid = validation.is_valid(old_rules)
    is_valid = validation.is_valid(new_rules)
    return (
        with_pickup_date(raw)
        .groupBy(*MONTH)
        .agg(
            count_if(is_valid & ~was_valid).alias("admitted"),
            count_if(was_valid & ~is_valid).alias("expelled"),
        )
    )


def late_trips(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each monthly file's rows by lateness, measured in months from the pickup month to the file's month."""
    months_late = (
        12 * (col("year") - year("pickup_datetime"))
        + col("month")
        - month("pickup_datetime")
    )
    return validation.count_valid(
        raw, *MONTH, months_late.alias("months_late"), rules=rules
    )


def cleaning_impact(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the values that cleaning modifies in valid trips, per numeric and flag column.

    ``defaulted`` counts nulls, which become 0 or false. ``rounded`` counts numbers with more than two decimal places.
    ``unreadable`` counts numbers that become null, and flags other than 'Y' and 'N', which become false.
    """
    numeric_cols = ("trip_miles", *MONEY_COLUMNS)

    def build_change_exprs(column: str) -> dict[str, Column]:
        value = col(column)
        if column in numeric_cols:
            cleaned = col(f"cleaned_{column}")
            is_rounded = value != cleaned
            is_unparseable = value.isNotNull() & cleaned.isNull()
        else:
            is_rounded = lit(False)
            is_unparseable = ~value.isin("Y", "N")
        return {
            "column_name": lit(column),
            "trips": count("*"),
            "defaulted": count_if(value.isNull()),
            "rounded": count_if(is_rounded),
            "unreadable": count_if(is_unparseable),
        }

    cleaned_cols = {
        f"cleaned_{column}": to_decimal(col(column)) for column in numeric_cols
    }
    comparison_df = validation.filter_valid_raw(raw, rules).withColumns(cleaned_cols)
    return comparison_df.agg(
        explode_rows(*map(build_change_exprs, (*numeric_cols, *FLAG_COLUMNS)))
    )


def duration_consistency(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count valid trips with a missing, non-positive or conflicting reported duration, per company and pickup month.

    No validation rule checks the reported duration, yet the marts average it. A duration is ``conflicting`` if it is
    positive but differs from the time between pickup and dropoff by more than ``tolerance_seconds``.
    """
    reported = col("trip_time_seconds")
    elapsed = duration_seconds("pickup_datetime", "dropoff_datetime")
    counts = trips.groupBy("hvfhs_license_num", *MONTH).agg(
        count("*").alias("trips"),
        count_if(reported.isNull()).alias("missing"),
        count_if(reported <= 0).alias("not_positive"),
        count_if(
            (reported > 0) & (F.abs(reported - elapsed) > tolerance_seconds)
        ).alias("conflicting"),
    )
    suspect_count = col("missing") + col("not_positive") + col("conflicting")
    return counts.withColumn(
        "doubtful_pct", percent(suspect_count, "trips", precision=5)
    )


def unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find zone IDs used by valid trips but missing from the zone lookup table, separately for pickup and dropoff."""
    sides = [
        {"side": lit(side), "LocationID": column}
        for side, column in ZONE_ID_COLUMNS.items()
    ]
    zone_usage = (
        trips.select("trip_date", explode_rows(*sides))
        .groupBy("side", "LocationID")
        .agg(
            count("*").alias("trips"),
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
        )
    )
    return zone_usage.join(
        zones.select("LocationID"), "LocationID", "left_anti"
    ).select(zone_usage.columns)


def duplicate_trips(raw: DataFrame) -> DataFrame:
    """Find duplicate trips and count the copies, distinct versions and source files of each."""
    non_key_struct = struct(
        *(column for column in TRIP_FILE if column not in TRIP_KEY_COLUMNS)
    )
    return (
        duplicates.find_duplicate_candidates(
            duplicates.with_fingerprint(raw, TRIP_KEY_COLUMNS)
        )
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            count_distinct(non_key_struct).alias("versions"),
            count_distinct(*MONTH).alias("files"),
        )
        .filter("copies > 1")
    )


def source_profile(raw: DataFrame) -> DataFrame:
    """Compute the row count, null count and approximate distinct count of every column in a single pass."""

    def build_profile_exprs(name: str) -> dict[str, Column]:
        column = quoted(name)
        sketch = hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)
        return {
            "column_name": lit(name),
            "records": count("*"),
            "nulls": count_if(isnull(column)),
            "distinct_values": hll_sketch_estimate(sketch),
        }

    return raw.agg(explode_rows(*map(build_profile_exprs, raw.columns)))


def _with_rejection_metrics(counts: DataFrame) -> DataFrame:
    rejected = col("records") - col("valid_records")
    rate = percent(rejected, "records", precision=5)
    return counts.withColumns(
        {"rejected_records": rejected, "rejection_rate_pct": rate}
    )
