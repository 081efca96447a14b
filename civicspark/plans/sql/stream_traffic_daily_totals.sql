WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts)
SELECT location_id, count_date, mode, count(*) AS intervals, sum(count) AS total_count FROM traffic_d GROUP BY 1, 2, 3
