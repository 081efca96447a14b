WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
),
base AS (SELECT year, CAST(score - 1 AS INTEGER) AS label, CAST(life_satisfaction_num - 1 AS INTEGER) AS prediction FROM cur
         WHERE score BETWEEN 1 AND 5 AND score = floor(score) AND life_satisfaction_num BETWEEN 1 AND 5 AND life_satisfaction_num = floor(life_satisfaction_num)),
pairs AS (SELECT year AS g, label, prediction FROM base UNION ALL SELECT NULL AS g, label, prediction FROM base),
conf AS (SELECT g, label, prediction, count(*) AS n FROM pairs GROUP BY 1, 2, 3),
sup AS (SELECT g, label AS c, sum(n) AS support, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp FROM conf GROUP BY 1, 2),
pre AS (SELECT g, prediction AS c, sum(n) AS predicted FROM conf GROUP BY 1, 2),
pc AS (SELECT sup.g, sup.c, support, tp, coalesce(predicted, 0) AS predicted FROM sup LEFT JOIN pre ON pre.g IS NOT DISTINCT FROM sup.g AND pre.c = sup.c)
SELECT g AS year, sum(support) AS rows, sum(tp) / sum(support) AS accuracy,
       sum(support * CASE WHEN tp > 0 THEN 2.0 * tp / (support + predicted) ELSE 0 END) / sum(support) AS weighted_f1
FROM pc GROUP BY g
