"""Reference SQL for the queries whose result can be stated exactly.

Each file in ``sql/`` is a standalone DuckDB query over views named after the
source tables (survey_responses, crime_reports, crash_reports,
traffic_counts, count_locations).  It restates, independently of the Spark
plan, what the job of the same name returns; the tests compare both.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
