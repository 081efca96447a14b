WITH crime_d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ward, 1, 1), '[0-9]') THEN CAST(substr(ward, 1, 1) AS DOUBLE) END AS ward_num FROM (SELECT DISTINCT * FROM crime_reports)
)
SELECT ward_num AS ward, CAST(date_trunc('month', reported_at) AS DATE) AS month, count(*) AS offenses, count(DISTINCT incident_id) AS incidents
FROM crime_d WHERE ward_num IS NOT NULL AND reported_at IS NOT NULL GROUP BY 1, 2
