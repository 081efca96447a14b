WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts)
SELECT mode, count_method, CAST(hour(interval_start) AS INTEGER) AS hour, count(*) AS intervals, avg(count) AS mean_count
FROM traffic_d GROUP BY 1, 2, 3
