WITH traffic_d AS (SELECT DISTINCT location_id, count_id, year, mode, count FROM traffic_counts),
st AS (SELECT DISTINCT location_id, ward FROM count_locations WHERE ward IS NOT NULL),
j AS (SELECT st.ward, t.* FROM traffic_d t JOIN st USING (location_id) WHERE t.mode IN ('Bike', 'Ped') AND t.year IS NOT NULL)
SELECT ward, year, count(DISTINCT location_id) AS stations,
       count(CASE WHEN mode = 'Bike' THEN 1 END) AS bike_intervals,
       avg(CASE WHEN mode = 'Bike' THEN count END) AS bike_count,
       count(CASE WHEN mode = 'Ped' THEN 1 END) AS ped_intervals,
       avg(CASE WHEN mode = 'Ped' THEN count END) AS ped_count
FROM j GROUP BY ward, year
