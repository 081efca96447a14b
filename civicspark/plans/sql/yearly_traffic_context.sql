WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts),
y_traffic AS (
  SELECT year, avg(CASE WHEN mode = 'Bike' THEN count END) AS bike_count,
         avg(CASE WHEN mode = 'Ped' THEN count END) AS ped_count
  FROM traffic_d WHERE mode IN ('Bike', 'Ped') AND year IS NOT NULL
  GROUP BY year HAVING count(CASE WHEN mode = 'Bike' THEN 1 END) > 0
)
SELECT year, bike_count, ped_count, CASE WHEN bike_count <> 0 THEN ped_count / bike_count END AS ped_bike_ratio
FROM y_traffic
