WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
)
SELECT year, count(score) AS responses, avg(score) AS mean_score, median(score) AS median_score, stddev_samp(score) AS stddev_score FROM cur WHERE score IS NOT NULL AND age_mid > 30 AND age_mid <= 40 GROUP BY year
