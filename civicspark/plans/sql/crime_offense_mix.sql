WITH crime_d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ward, 1, 1), '[0-9]') THEN CAST(substr(ward, 1, 1) AS DOUBLE) END AS ward_num FROM (SELECT DISTINCT * FROM crime_reports)
),
per AS (SELECT ward_num AS ward, year_reported AS year, offense, count(*) AS offenses FROM crime_d
        WHERE ward_num IS NOT NULL AND year_reported IS NOT NULL GROUP BY 1, 2, 3)
SELECT ward, year, offense, offenses, offenses / sum(offenses) OVER (PARTITION BY ward, year) AS share,
       CAST(row_number() OVER (PARTITION BY ward, year ORDER BY offenses DESC, offense) AS INTEGER) AS offense_rank
FROM per
