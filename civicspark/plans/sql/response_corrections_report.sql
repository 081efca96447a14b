WITH d AS (SELECT DISTINCT response_id, received_at, score FROM survey_responses),
per AS (
  SELECT response_id, count(*) AS versions, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         arg_min({'s': score}, received_at).s AS first_score, arg_max({'s': score}, received_at).s AS last_score
  FROM d GROUP BY response_id
)
SELECT response_id, versions, first_received_at, last_received_at, first_score, last_score,
       first_score IS DISTINCT FROM last_score AS score_changed
FROM per WHERE versions > 1
