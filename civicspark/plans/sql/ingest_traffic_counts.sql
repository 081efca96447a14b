WITH traffic_d AS (SELECT DISTINCT * FROM traffic_counts)
SELECT t.count_id, t.location_id, t.year, t.mode, t.count, l.location_id IS NOT NULL AS location_known, l.ward AS location_ward
FROM traffic_d t LEFT JOIN (SELECT DISTINCT location_id, ward FROM count_locations) l USING (location_id)
