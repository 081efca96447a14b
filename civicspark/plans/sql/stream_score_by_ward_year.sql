WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
)
SELECT year, coalesce(ward, 8.0) AS ward, count(*) AS responses, avg(score) AS mean_score FROM cur WHERE score IS NOT NULL GROUP BY 1, 2
