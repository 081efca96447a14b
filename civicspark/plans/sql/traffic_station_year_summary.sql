WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts),
per AS (SELECT location_id, year, mode, count(*) AS intervals, sum(count) AS total_count, avg(count) AS mean_count
        FROM traffic_d GROUP BY 1, 2, 3)
SELECT per.*, l.location_name, l.ward FROM per LEFT JOIN (SELECT DISTINCT location_id, location_name, ward FROM count_locations) l USING (location_id)
