WITH crime_d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ward, 1, 1), '[0-9]') THEN CAST(substr(ward, 1, 1) AS DOUBLE) END AS ward_num FROM (SELECT DISTINCT * FROM crime_reports)
)
SELECT year_reported AS year, count(*) AS crime_count FROM crime_d WHERE year_reported IS NOT NULL GROUP BY 1
