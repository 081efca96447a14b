WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
),
crash_t AS (
  SELECT *, CASE
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}(:?\d{2})?)?')
      THEN try_strptime(substr(crash_time, 1, 10) || ' ' || substr(crash_time, 12, 5) || ':'
           || coalesce(nullif(regexp_extract(crash_time, '^.{16}:(\d{2})', 1), ''), '00'), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}') THEN try_strptime(crash_time, '%Y-%m-%d')
    WHEN regexp_full_match(crash_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(crash_time, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(crash_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') THEN try_strptime(crash_time, '%m/%d/%Y %I:%M:%S %p')
  END AS crash_at FROM (SELECT DISTINCT * FROM crash_reports)
),
crash_y AS (SELECT *, CAST(year(crash_at) AS BIGINT) AS crash_year FROM crash_t),
crime_d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ward, 1, 1), '[0-9]') THEN CAST(substr(ward, 1, 1) AS DOUBLE) END AS ward_num FROM (SELECT DISTINCT * FROM crime_reports)
),
wc AS (SELECT ward_num AS ward, year_reported AS year, count(*) AS ward_crime_count FROM crime_d
       WHERE ward_num IS NOT NULL AND year_reported IS NOT NULL GROUP BY 1, 2),
wk AS (SELECT ward, crash_year AS year, count(*) AS ward_crash_count FROM crash_y
       WHERE ward IS NOT NULL AND crash_year IS NOT NULL GROUP BY 1, 2),
wy AS (SELECT wc.ward, wc.year, wk.ward_crash_count, wc.ward_crime_count FROM wc LEFT JOIN wk USING (ward, year))
SELECT cur.response_id, cur.year, cur.ward, ward_crash_count, ward_crime_count
FROM cur LEFT JOIN wy ON wy.year = cur.year AND wy.ward = cur.ward
