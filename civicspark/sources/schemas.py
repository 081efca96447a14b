"""Declared schemas of the source tables.

Reading with a declared schema (never inference) keeps column types stable
across files and lets Parquet prune columns and push filters into the scan.
Each table also names the key on which stored rows are exact copies of each
other: deduplicating on the key plus the columns a job needs gives the same
rows as deduplicating on every column, while shuffling only those columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

ANSWER_QUESTIONS = (
    "life_satisfaction", "city_services", "neighborhood_beauty", "housing_cost",
    "public_schools", "police_trust", "safe_at_night", "community_events",
    "street_condition",
)

_survey_fields = [
    T.StructField("response_id", T.LongType(), False),
    T.StructField("year", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("ward", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("score_label", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("age_mid", T.DoubleType()),
    T.StructField("rent", T.StringType()),
    T.StructField("rent_mid", T.DoubleType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("rent_per_bedroom", T.DoubleType()),
    T.StructField("income", T.StringType()),
    T.StructField("income_mid", T.DoubleType()),
    T.StructField("household_size", T.DoubleType()),
    T.StructField("income_per_person", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race_ethnicity", T.StringType()),
    T.StructField("housing_status", T.StringType()),
]
for _q in ANSWER_QUESTIONS:
    _survey_fields.append(T.StructField(_q, T.StringType()))
    _survey_fields.append(T.StructField(f"{_q}_num", T.DoubleType()))
_survey_fields += [
    T.StructField("city_median_income", T.DoubleType()),
    T.StructField("acs_year", T.LongType()),
    T.StructField("comment", T.StringType()),
]

SURVEY_RESPONSES = T.StructType(_survey_fields)

CRIME_REPORTS = T.StructType([
    T.StructField("incident_id", T.LongType(), False),
    T.StructField("offense_seq", T.IntegerType(), False),
    T.StructField("incident_number", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("year_reported", T.LongType()),
    T.StructField("ward", T.StringType()),
    T.StructField("offense", T.StringType()),
    T.StructField("shift", T.StringType()),
])

CRASH_REPORTS = T.StructType([
    T.StructField("crash_id", T.LongType(), False),
    T.StructField("crash_time", T.StringType()),
    T.StructField("ward", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("injury_count", T.LongType()),
    T.StructField("pedestrian_involved", T.BooleanType()),
    T.StructField("bicycle_involved", T.BooleanType()),
    T.StructField("street", T.StringType()),
])

TRAFFIC_COUNTS = T.StructType([
    T.StructField("count_id", T.LongType(), False),
    T.StructField("location_id", T.LongType()),
    T.StructField("count_date", T.DateType()),
    T.StructField("interval_start", T.TimestampNTZType()),
    T.StructField("year", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("count_method", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

COUNT_LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType(), False),
    T.StructField("location_name", T.StringType()),
    T.StructField("ward", T.DoubleType()),
    T.StructField("counter_type", T.StringType()),
    T.StructField("installed_year", T.LongType()),
])

SCHEMAS = {
    "survey_responses": SURVEY_RESPONSES,
    "crime_reports": CRIME_REPORTS,
    "crash_reports": CRASH_REPORTS,
    "traffic_counts": TRAFFIC_COUNTS,
    "count_locations": COUNT_LOCATIONS,
}

# Columns on which stored rows that agree are exact copies of each other.
COPY_KEYS = {
    "survey_responses": ("response_id", "received_at"),
    "crime_reports": ("incident_id", "offense_seq"),
    "crash_reports": ("crash_id",),
    "traffic_counts": ("count_id",),
    "count_locations": ("location_id",),
}
