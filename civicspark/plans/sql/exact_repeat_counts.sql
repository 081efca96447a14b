SELECT 'survey_responses' AS table_name, (SELECT count(*) FROM survey_responses) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS distinct_rows,
       (SELECT count(*) FROM survey_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS repeated_rows,
       (SELECT count(DISTINCT response_id) FROM survey_responses) AS distinct_keys
UNION ALL
SELECT 'crime_reports' AS table_name, (SELECT count(*) FROM crime_reports) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crime_reports)) AS distinct_rows,
       (SELECT count(*) FROM crime_reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crime_reports)) AS repeated_rows,
       (SELECT count(DISTINCT incident_id) FROM crime_reports) AS distinct_keys
UNION ALL
SELECT 'crash_reports' AS table_name, (SELECT count(*) FROM crash_reports) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_reports)) AS distinct_rows,
       (SELECT count(*) FROM crash_reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM crash_reports)) AS repeated_rows,
       (SELECT count(DISTINCT crash_id) FROM crash_reports) AS distinct_keys
UNION ALL
SELECT 'traffic_counts' AS table_name, (SELECT count(*) FROM traffic_counts) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_counts)) AS distinct_rows,
       (SELECT count(*) FROM traffic_counts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM traffic_counts)) AS repeated_rows,
       (SELECT count(DISTINCT count_id) FROM traffic_counts) AS distinct_keys
UNION ALL
SELECT 'count_locations' AS table_name, (SELECT count(*) FROM count_locations) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM count_locations)) AS distinct_rows,
       (SELECT count(*) FROM count_locations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM count_locations)) AS repeated_rows,
       (SELECT count(DISTINCT location_id) FROM count_locations) AS distinct_keys
