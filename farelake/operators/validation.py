"""Validation rules that a trip must pass to be loaded into the silver table."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, count, count_if, expr, lit, when

from farelake.functions.columns import all_of
from farelake.operators.cleaning import clean

# License numbers of the high-volume ride-hail companies.
KNOWN_LICENSES = ("HV0002", "HV0003", "HV0004", "HV0005")


@dataclass(frozen=True)
class Rules:
    """Validation settings: upper bounds for distance and base fare, and the names of any disabled rules."""

    max_miles: float = 500
    max_base_fare: float = 10000
    switched_off: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Downstream layers are partitioned by pickup date, so pickup_present cannot be disabled.
        if invalid_names := set(self.switched_off) - (
            self._all_conditions().keys() - {"pickup_present"}
        ):
            raise ValueError(
                f"There is no rule {', '.join(sorted(invalid_names))} that could be switched off."
            )

    def conditions(self) -> dict[str, str]:
        """Return the SQL predicates of the enabled rules, keyed by name. A null result counts as a failure."""
        return {
            name: sql
            for name, sql in self._all_conditions().items()
            if name not in self.switched_off
        }

    def _all_conditions(self) -> dict[str, str]:
        """Return all predicates. They validate the cleaned values but use raw columns to allow Parquet pushdown."""
        return {
            "pickup_present": "pickup_datetime IS NOT NULL",
            "dropoff_present": "dropoff_datetime IS NOT NULL",
            "pickup_zone_present": "PULocationID IS NOT NULL",
            "dropoff_zone_present": "DOLocationID IS NOT NULL",
            "miles_range": _range_check_sql("trip_miles", self.max_miles),
            "fare_range": _range_check_sql("base_passenger_fare", self.max_base_fare),
            "dropoff_after_pickup": "dropoff_datetime > pickup_datetime",
            "pickup_after_request": "pickup_datetime >= request_datetime",
            "license_known": f"hvfhs_license_num IN {KNOWN_LICENSES}",
        }


def _range_check_sql(column: str, max_value: float) -> str:
    """Build a predicate that checks the raw value, with null as 0 and rounded to two places, is in [0, max_value]."""
    upper_bound = Decimal(str(max_value)).quantize(
        Decimal("0.01"), ROUND_FLOOR
    ) + Decimal("0.005")
    return f"{column} IS NULL OR ({column} > -0.005D AND {column} < {upper_bound}D)"


DEFAULT_RULES = Rules()


def fails_rule(rule_name: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a non-null boolean column that is true when a raw trip fails the named rule."""
    return ~coalesce(expr(rules.conditions()[rule_name]), lit(False))


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a non-null boolean column that is true when a raw trip passes every rule."""
    return coalesce(_passes_all_rules(rules), lit(False))


def filter_valid_raw(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the raw trips that pass every rule, without cleaning or deduplicating them."""
    return raw_df.filter(_passes_all_rules(rules))


def get_valid_trips(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cleaned trips that pass every rule."""
    return clean(filter_valid_raw(raw_df, rules))


def rejected_trips(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid raw trips, with a ``failed_rules`` column listing every rule each one fails."""
    failed_rules = concat_ws(
        ",", *(when(fails_rule(rule, rules), rule) for rule in rules.conditions())
    )
    return raw_df.filter(~is_valid(rules)).withColumn("failed_rules", failed_rules)


def count_valid(
    raw_df: DataFrame, *keys: Column | str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count ``records`` and ``valid_records`` per group."""
    return raw_df.groupBy(*keys).agg(
        count("*").alias("records"), count_if(is_valid(rules)).alias("valid_records")
    )


def _passes_all_rules(rules: Rules) -> Column:
    return all_of(map(expr, rules.conditions().values()))
