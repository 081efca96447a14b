WITH firsts AS (
  SELECT response_id, min(received_at) AS first_received, arg_min(year, received_at) AS year
  FROM survey_responses GROUP BY response_id
), flagged AS (
  SELECT *, first_received >= make_timestamp(year + 1, 1, 1, 0, 0, 0) AS late FROM firsts
)
SELECT year, count(*) AS responses, count(CASE WHEN late THEN 1 END) AS late_responses,
       count(CASE WHEN late THEN 1 END) / count(*) AS late_share,
       CAST(max(CASE WHEN late THEN date_diff('day', make_date(CAST(year + 1 AS INTEGER), 1, 1), CAST(first_received AS DATE)) END) AS BIGINT) AS max_days_late
FROM flagged GROUP BY year
