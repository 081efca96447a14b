WITH counts AS (
  SELECT DISTINCT count_id, location_id, mode, interval_start, "count" FROM traffic_counts WHERE "count" IS NOT NULL
), usual AS (
  SELECT location_id, mode, median("count") AS usual_count FROM counts GROUP BY ALL
), spread AS (
  SELECT location_id, mode, usual_count, greatest(median(abs("count" - usual_count)), 1) AS spread
  FROM counts JOIN usual USING (location_id, mode) GROUP BY ALL
)
SELECT count_id, location_id, mode, interval_start, "count", usual_count, spread
FROM counts JOIN spread USING (location_id, mode)
WHERE abs("count" - usual_count) > 20 * spread
