WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts)
SELECT year, mode, count(*) AS intervals, avg(count) AS mean_count FROM traffic_d GROUP BY 1, 2
