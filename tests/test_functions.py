"""Check column expressions against plain Python reference implementations."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import md5
from itertools import product
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.chance import uniform
from tallyhouse.functions.keys import hash_key, is_uuid
from tallyhouse.functions.money import AMOUNT_TYPE, deviation_percent
from tallyhouse.functions.times import (
    epoch_micros,
    timestamp_literal,
    format_iso_timestamp,
    period_start,
)
from tests.support import configured

# Synthetic test value.
SAMPLE_UUID = "0123abcd-4567-89ef-0123-456789abcdef"


def evaluate(spark, rows, schema, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("separator", ["", "|"])
def test_hash_key_formats_md5_of_concatenated_columns_as_uuid(spark, separator):
    rows = [("", ""), ("a", "B "), ("Île", "😀")]
    actual = evaluate(
        spark, rows, "a string, b string", hash_key("a", "b", separator=separator)
    )
    assert actual == [
        str(UUID(md5(separator.join(row).encode()).hexdigest())) for row in rows
    ]


def test_is_uuid_requires_exact_format(spark):
    cases = {
        SAMPLE_UUID: True,
        SAMPLE_UUID.upper(): True,
        SAMPLE_UUID + "\n": False,
        " " + SAMPLE_UUID: False,
        SAMPLE_UUID.replace("-", ""): False,
        SAMPLE_UUID.replace("0", "０"): False,
        SAMPLE_UUID[:-1]: False,
        "": False,
        None: None,
    }
    actual = evaluate(
        spark, [(text,) for text in cases], "a string", is_uuid(F.col("a"))
    )
    assert actual == list(cases.values())


def exact_deviation(left, right):
    amounts = [Fraction(amount) for amount in (left, right) if amount is not None]
    if not amounts or (max(amounts) == 0 and min(amounts) != 0):
        return None
    if min(amounts) == max(amounts):
        return 0
    scaled_deviation = (100 - 100 * min(amounts) / max(amounts)) * 10_000
    rounded = int(abs(scaled_deviation) + Fraction(1, 2))
    return Decimal(rounded if scaled_deviation > 0 else -rounded).scaleb(-4)


def test_deviation_is_exact_and_rounded_once(spark):
    edge_cases = "0 0.000001 -0.000001 1 -5 -10 996 1000 999999999999.999999 -999999999999.999999"
    pairs = list(product([None, *map(Decimal, edge_cases.split())], repeat=2))
    rng = random.Random(1)
    for _ in range(500):
        # Put the deviation on a rounding tie, or as close to one as the amounts' precision allows.
        unit = rng.randrange(1, 10 ** rng.randrange(1, 12))
        tie = 2 * rng.randrange(10**6) + 1
        larger = 2_000_000 * unit + rng.choice([-1, 0, 1])
        pairs.append(
            (Decimal(larger - tie * unit).scaleb(-6), Decimal(larger).scaleb(-6))
        )
    deviation = deviation_percent(F.col("a"), F.col("b"))
    actual = evaluate(spark, pairs, f"a {AMOUNT_TYPE}, b {AMOUNT_TYPE}", deviation)
    assert actual == [exact_deviation(*pair) for pair in pairs]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_time_functions_ignore_session_time_zone(spark, zone):
    new_york_dst_gap_ts = timestamp_literal(datetime(2021, 3, 14, 2, 30, 0, 120000))
    expected_starts = {
        "DAY": date(2021, 3, 14),
        "WEEK": date(2021, 3, 8),
        "MONTH": date(2021, 3, 1),
        "QUARTER": date(2021, 1, 1),
        "YEAR": date(2021, 1, 1),
    }
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        actual = spark.range(1).select(
            format_iso_timestamp(new_york_dst_gap_ts),
            epoch_micros(new_york_dst_gap_ts),
            *[
                period_start(period_type, new_york_dst_gap_ts)
                for period_type in expected_starts
            ],
        )
        assert actual.first() == (
            "2021-03-14T02:30:00.120000",
            1615689000120000,
            *expected_starts.values(),
        )


def test_rejects_unknown_period_type():
    with pytest.raises(ValueError, match="FORTNIGHT"):
        period_start("FORTNIGHT", "time")


def test_random_values_are_uniform_and_uncorrelated_across_seeds(spark):
    samples = spark.range(100_000).select(
        uniform(1, "id").alias("a"), uniform(2, "id").alias("b")
    )
    min_value, max_value, mean, correlation = samples.agg(
        F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(correlation) < 0.02
