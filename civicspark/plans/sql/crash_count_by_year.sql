WITH crash_t AS (
  SELECT *, CASE
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}(:?\d{2})?)?')
      THEN try_strptime(substr(crash_time, 1, 10) || ' ' || substr(crash_time, 12, 5) || ':'
           || coalesce(nullif(regexp_extract(crash_time, '^.{16}:(\d{2})', 1), ''), '00'), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}') THEN try_strptime(crash_time, '%Y-%m-%d')
    WHEN regexp_full_match(crash_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(crash_time, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(crash_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') THEN try_strptime(crash_time, '%m/%d/%Y %I:%M:%S %p')
  END AS crash_at FROM (SELECT DISTINCT * FROM crash_reports)
),
crash_y AS (SELECT *, CAST(year(crash_at) AS BIGINT) AS crash_year FROM crash_t)
SELECT crash_year AS year, count(*) AS crash_count FROM crash_y WHERE crash_year IS NOT NULL GROUP BY 1
