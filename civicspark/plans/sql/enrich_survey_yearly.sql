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
traffic_d AS (SELECT DISTINCT * FROM traffic_counts),
y_crash AS (SELECT crash_year AS year, count(*) AS crash_count FROM crash_y WHERE crash_year IS NOT NULL GROUP BY 1),
y_crime AS (SELECT year_reported AS year, count(*) AS crime_count FROM crime_d WHERE year_reported IS NOT NULL GROUP BY 1),
y_traffic AS (
  SELECT year, avg(CASE WHEN mode = 'Bike' THEN count END) AS bike_count,
         avg(CASE WHEN mode = 'Ped' THEN count END) AS ped_count
  FROM traffic_d WHERE mode IN ('Bike', 'Ped') AND year IS NOT NULL
  GROUP BY year HAVING count(CASE WHEN mode = 'Bike' THEN 1 END) > 0
),
y_traffic_r AS (SELECT *, CASE WHEN bike_count <> 0 THEN ped_count / bike_count END AS ped_bike_ratio FROM y_traffic)
SELECT cur.response_id, cur.year, crash_count, crime_count, bike_count, ped_count, ped_bike_ratio
FROM cur LEFT JOIN y_crash ON y_crash.year = cur.year LEFT JOIN y_crime ON y_crime.year = cur.year
LEFT JOIN y_traffic_r ON y_traffic_r.year = cur.year
