"""Conversion to target types: blanks, rounding, failures on bad values, required columns."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cadenza.operators.conform import conform, rename_by_position, to_snake_case
from cadenza.specs import TableSpec

SPEC = TableSpec("t", "user_id int, length decimal(18,0), ts bigint, name string",
                 required=("name",))


def test_blank_to_null_and_half_away_rounding(spark):
    df = spark.createDataFrame([("", 246.5, "1764556278836", "a"),
                                ("7", -90.5, "1", "b"),
                                ("12", 200.4, None, "c")],
                               "user_id string, length double, ts string, name string")
    rows = conform(df, SPEC).collect()
    assert [tuple(r) for r in rows] == [(None, Decimal("247"), 1764556278836, "a"),
                                        (7, Decimal("-91"), 1, "b"),
                                        (12, Decimal("200"), None, "c")]


def test_non_digit_id_fails_the_job(spark):
    df = spark.createDataFrame([("abc", 1.0, "1", "a")],
                               "user_id string, length double, ts string, name string")
    with pytest.raises(Exception):
        conform(df, SPEC).collect()


def test_required_null_fails(spark):
    df = spark.createDataFrame([("1", 1.0, "1", None)],
                               "user_id string, length double, ts string, name string")
    with pytest.raises(Exception, match="required"):
        conform(df, SPEC).collect()


def test_exponent_text_reads_as_value(spark):
    df = spark.createDataFrame([("1", "1.76507E+12", "1.76507E+12", "x")],
                               "user_id string, length string, ts string, name string")
    row = conform(df, SPEC, exponent_text=True).first()
    assert row["ts"] == 1765070000000 and row["length"] == Decimal("1765070000000")


def test_position_matching_and_renames(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_by_position(df, ["x", "y"]).columns == ["x", "y"]
    log = spark.createDataFrame([("f", "x", 1, 2, "ua", "7")],
                                "log_file string, firstName string, itemInSession int, "
                                "sessionId int, userAgent string, userId string")
    assert to_snake_case(log).columns == ["first_name", "item_in_session", "session_id",
                                          "user_agent", "user_id"]
