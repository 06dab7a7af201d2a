"""Test that scaled-integer arithmetic exactly matches decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import array, col, explode, rand

from farelake.functions import decimals
from tests.odd_rows import EDGE_CASE_NUMBERS
from tests.support import create_dataframe


def round_half_up(value, scale):
    return value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.ansi.enabled", request.param)
    return isolated_session


def test_to_decimal_matches_try_cast(session):
    offset = col("id") - 100_000
    noise = rand(1) - 0.5
    thousandths = offset / 1000
    candidates = array(
        thousandths,
        thousandths * (1 + 2e-16),
        thousandths * (1 - 2e-16),
        99_999_990 + thousandths,
        offset / 60,
        noise * 3e8,
    )
    values_df = session.range(200_000).select(explode(candidates).alias("value"))
    values_df = values_df.union(
        create_dataframe(
            session, [(number,) for number in EDGE_CASE_NUMBERS], {"value": "double"}
        )
    )
    value = col("value")
    assert (
        values_df.filter(
            ~decimals.to_decimal(value).eqNullSafe(value.try_cast("decimal(10,2)"))
        ).take(3)
        == []
    )


def test_hundredths_round_trip(session):
    amounts_df = session.range(100_000).select(
        ((rand(2) - 0.5) * 2e10).cast("decimal(12,2)").alias("amount")
    )
    for precision in (12, 22):
        round_tripped = decimals.from_hundredths(
            decimals.to_hundredths("amount"), precision
        )
        assert amounts_df.filter(~round_tripped.eqNullSafe(col("amount"))).take(3) == []


def test_from_hundredths_returns_null_on_overflow(session):
    totals_df = create_dataframe(
        session, [(10**12 - 1,), (10**12,), (2**63 - 1,)], {"total": "bigint"}
    )
    rows = totals_df.select(decimals.from_hundredths("total", precision=12)).collect()
    assert [row[0] for row in rows] == [Decimal("9999999999.99"), None, None]


def test_mean_is_rounded_to_six_places_and_then_to_two(session):
    rng = random.Random(3)
    cases = [(9999, 20000), (-9999, 20000), (9998, 20000), (1, 2), (-1, 2), (0, 5)]
    cases += [
        (rng.randrange(-(10**9), 10**9), rng.choice([2, 3, 20000, 40001]))
        for _ in range(2000)
    ]
    df = create_dataframe(
        session, [*cases, (None, 0)], {"total": "bigint", "count": "bigint"}
    )
    means = [
        row[0]
        for row in df.select(
            decimals.rounded_mean(col("total"), col("count"))
        ).collect()
    ]
    assert means == [
        *(
            round_half_up(round_half_up(Decimal(total) / 100 / count, 6), 2)
            for total, count in cases
        ),
        None,
    ]


def test_percent_is_rounded_once(session):
    rng = random.Random(4)
    cases = [(1, 800), (-1, 800), (10**13 - 1, 2 * 10**17), (1, -3)]
    cases += [
        (rng.randrange(-(10**9), 10**9), rng.randrange(1, 10**6)) for _ in range(2000)
    ]
    df = create_dataframe(
        session, [*cases, (1, 0), (None, 1)], {"part": "bigint", "whole": "bigint"}
    )
    with localcontext(prec=60):
        expected = [
            round_half_up(Decimal(100 * numerator) / denominator, 2)
            for numerator, denominator in cases
        ]
    assert [
        row[0] for row in df.select(decimals.percent("part", "whole")).collect()
    ] == [*expected, None, None]
