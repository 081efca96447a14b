"""Hand-worked cases for the rules that are easy to get subtly wrong."""

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.functions.bins import DEFAULT_BINS, bin_columns
from civicspark.functions.columns import safe_ratio, ward_from_text
from civicspark.functions.timeparse import parse_local_datetime
from civicspark.operators import context as ctx
from civicspark.operators.cleaning import column_modes, fill_with_modes, prune_columns
from civicspark.operators.modes import text_modes
from civicspark.operators.segments import filter_options, select_segment, with_bins


def test_crash_time_layouts(spark):
    rows = [("2019-07-04 12:00:00", "2019-07-04 12:00:00"), ("2019-07-04T12:00:00", "2019-07-04 12:00:00"),
            ("2019-07-04 12:00", "2019-07-04 12:00:00"), ("2019-12-31 23:30:00-05:00", "2019-12-31 23:30:00"),
            ("2019-07-04", "2019-07-04 00:00:00"), ("7/4/2019 9:30", "2019-07-04 09:30:00"),
            ("07/04/2019 12:05:06 PM", "2019-07-04 12:05:06"), ("07/04/2019 12:05:06 AM", "2019-07-04 00:05:06"),
            ("01/02/2019 03:04:05 PM", "2019-01-02 15:04:05"), ("00/00/0000 00:00", None), ("UNKNOWN", None),
            ("", None), (None, None), ("2019-02-30 10:00:00", None), ("see narrative", None)]
    df = spark.createDataFrame(rows, "t string, want string")
    got = df.select("want", parse_local_datetime("t").cast("string").alias("got")).collect()
    for r in got:
        assert r["got"] == r["want"]


def test_strict_times_and_chosen_layouts(spark):
    df = spark.createDataFrame([("7/4/2019 9:30",), (None,)], "t string")
    assert [r[0] is None for r in df.select(parse_local_datetime("t", strict=True)).collect()] == [False, True]
    assert df.select(parse_local_datetime("t", layouts=["iso_date", "us_12h"])).first()[0] is None
    for text in ("UNKNOWN", "2019-02-30"):
        with pytest.raises(Exception, match="no date and time"):
            spark.createDataFrame([(text,)], "t string").select(parse_local_datetime("t", strict=True)).collect()


def test_ward_text(spark):
    df = spark.createDataFrame([("3 ",), ("3  ",), ("CAM",), ("UNK",), ("",), (None,), (" 3",)], "w string")
    assert [r[0] for r in df.select(ward_from_text("w")).collect()] == [3.0, 3.0, None, None, None, None, None]


def test_wards_of_two_digits_by_pattern(spark):
    df = spark.createDataFrame([("10 ",), ("3",), ("CAM",), ("",), (None,)], "w string")
    assert [r[0] for r in df.select(ward_from_text("w", "^ *([0-9]+) *$")).collect()] == [10.0, 3.0, None, None, None]


def test_bins_closed_on_the_left(spark):
    age = replace(DEFAULT_BINS[0], closed="left")
    df = spark.createDataFrame([(-1.0,), (0.0,), (19.0,), (20.0,), (70.0,), (None,)], "age_mid double")
    assert [r[0] for r in df.withColumns(bin_columns(age)).select(age.label_col).collect()] == [None, "0–19", "0–19", "20–29", "70+", None]
    with pytest.raises(ValueError):
        replace(age, closed="both")


def test_bins_are_left_open(spark):
    df = spark.createDataFrame([(0.0,), (20.0,), (21.0,), (70.0,), (71.0,), (None,)], "age_mid double")
    age = DEFAULT_BINS[0]
    got = df.withColumns(bin_columns(age)).select(age.label_col, age.ordinal_col).collect()
    assert [tuple(r) for r in got] == [(None, None), ("0–19", 1), ("20–29", 2), ("60–69", 6), ("70+", 7), (None, None)]


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(10.0, 20.0), (10.0, 0.0), (None, 1.0)], "p double, b double")
    assert [r[0] for r in df.select(safe_ratio("p", "b")).collect()] == [0.5, None, None]


def test_prune_rule():
    fields = [T.StructField("Age.mid", T.DoubleType()), T.StructField("Age", T.StringType()),
              T.StructField("Mood.label", T.StringType()), T.StructField("Gender", T.StringType())]
    assert prune_columns(fields) == [("Age.mid", True), ("Gender", False)]


def test_modes_break_ties_to_smallest(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (2.0, "b"), (1.0, "a"), (None, None)], "x double, s string")
    modes = {r["column_name"]: (r["slot_0"], r["slot_1"]) for r in column_modes(df, ["x", "s"]).collect()}
    assert modes["x"][0] == 1.0 and modes["s"][1] == "a"
    filled = fill_with_modes(df).collect()
    assert filled[-1]["x"] == 1.0 and filled[-1]["s"] == "a"
    again = fill_with_modes(fill_with_modes(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, fill_with_modes(df).collect()))


def test_text_modes_with_and_without_a_clear_winner(spark):
    long = "x" * 500
    rows = [(k, "often" if k % 3 else f"v{k}", f"comment {k % 1500} {long}", f"only {k}", None, long if k % 2 else "short") for k in range(3000)]
    df = spark.createDataFrame(rows, "id int, clear string, twice string, once string, none string, tied string")
    columns = df.columns[1:]
    expected = {c: min(Counter(v for r in rows if (v := r[k]) is not None).items(), key=lambda x: (-x[1], x[0]))[0]
                for k, c in enumerate(columns, start=1) if c != "none"}
    assert text_modes(df, columns) == expected
    assert text_modes(df.limit(0), columns) == {}


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(1.0, None), (None, None)], "x double, y double")
    assert [tuple(r) for r in fill_with_modes(df).collect()] == [(1.0, None), (1.0, None)]


def test_yearly_alignment_keeps_either_side(spark):
    crash = spark.createDataFrame([(1, "2017-03-01 08:00:00", 1.0), (2, "01/02/2019 03:04:05 PM", 1.0),
                                   (3, "2019-07-04T12:00:00", 1.0), (4, "6/5/2019 9:30", 3.0), (5, None, 2.0)],
                                  "crash_id long, crash_time string, ward double")
    crime = spark.createDataFrame([(1, 1, 2019, "1 "), (2, 1, 2019, "1 "), (3, 1, 2019, "1  "), (4, 1, 2019, "2 "),
                                   (5, 1, 2019, "CAM"), (6, 1, 2021, "1 "), (7, 1, 2021, None), (8, 1, None, "2 ")],
                                  "incident_id long, offense_seq int, year_reported long, ward string")
    out = ctx.yearly_incident_counts(ctx.crash_count_by_year(crash), ctx.crime_count_by_year(crime))
    assert sorted(map(tuple, out.collect())) == [(2017, 1, None), (2019, 3, 5), (2021, None, 2)]
    wy = ctx.ward_year_incident_counts(ctx.ward_year_crash_counts(crash), ctx.ward_year_crime_counts(crime))
    assert sorted(map(tuple, wy.collect())) == [(1.0, 2019, 2, 3), (1.0, 2021, None, 1), (2.0, 2019, None, 1)]


def test_traffic_context_needs_bike_rows(spark):
    t = spark.createDataFrame([(2017, "Ped", 40.0), (2019, "Bike", 10.0), (2019, "Bike", 30.0), (2019, "Ped", 50.0),
                               (2021, "Bike", 0.0), (2021, "Ped", 10.0)], "year long, mode string, count double")
    got = sorted(map(tuple, ctx.yearly_traffic_context(t).collect()))
    assert got == [(2019, 20.0, 50.0, 2.5), (2021, 0.0, 10.0, None)]


def test_segments_and_options(spark):
    df = spark.createDataFrame([(1, 35.0, 1.0, "Female"), (2, 36.0, 2.0, "female"), (3, 10.0, 1.0, None)],
                               "response_id long, age_mid double, ward double, gender string") \
        .withColumns({"rent_mid": F.lit(1600.0), "income_mid": F.lit(50000.0), "race_ethnicity": F.lit("X"),
                      "housing_status": F.lit("Rent")})
    binned = with_bins(df)
    assert select_segment(binned, {"gender": "Female"}).count() == 1
    assert select_segment(binned, {"gender": "All", "ward": "1.0"}).count() == 2
    assert select_segment(binned, {"gender": "nobody"}).count() == 0
    opts = filter_options(binned, {"age_group": "30–39", "ward": 2})
    got = {(r["filter_name"], r["option"]) for r in opts.collect()}
    assert ("ward", "1.0") in got and ("gender", "female") in got and ("gender", "Female") not in got
    assert len([1 for n, _ in got if n == "age_group"]) == 7
