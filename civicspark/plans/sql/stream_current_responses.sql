WITH d AS (SELECT DISTINCT * FROM survey_responses),
agg AS (SELECT response_id, count(*) AS versions FROM d GROUP BY 1),
cur AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1)
SELECT response_id, year, received_at, score, ward, versions FROM cur JOIN agg USING (response_id)
