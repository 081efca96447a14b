WITH d AS (SELECT DISTINCT * FROM survey_responses),
agg AS (SELECT response_id, min(received_at) AS first_received_at, count(*) AS versions FROM d GROUP BY 1),
cur AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1),
checked AS (SELECT cur.*, agg.first_received_at, agg.versions, CASE WHEN NOT (score IS NULL OR (score BETWEEN 1 AND 5 AND score = floor(score))) THEN 'score'
    WHEN NOT (ward IS NULL OR (ward BETWEEN 1 AND 7 AND ward = floor(ward))) THEN 'ward'
    WHEN NOT (life_satisfaction_num IS NULL OR (life_satisfaction_num BETWEEN 1 AND 5 AND life_satisfaction_num = floor(life_satisfaction_num))) THEN 'life_satisfaction_num'
    WHEN NOT (city_services_num IS NULL OR (city_services_num BETWEEN 1 AND 5 AND city_services_num = floor(city_services_num))) THEN 'city_services_num'
    WHEN NOT (neighborhood_beauty_num IS NULL OR (neighborhood_beauty_num BETWEEN 1 AND 5 AND neighborhood_beauty_num = floor(neighborhood_beauty_num))) THEN 'neighborhood_beauty_num'
    WHEN NOT (housing_cost_num IS NULL OR (housing_cost_num BETWEEN 1 AND 5 AND housing_cost_num = floor(housing_cost_num))) THEN 'housing_cost_num'
    WHEN NOT (public_schools_num IS NULL OR (public_schools_num BETWEEN 1 AND 5 AND public_schools_num = floor(public_schools_num))) THEN 'public_schools_num'
    WHEN NOT (police_trust_num IS NULL OR (police_trust_num BETWEEN 1 AND 5 AND police_trust_num = floor(police_trust_num))) THEN 'police_trust_num'
    WHEN NOT (safe_at_night_num IS NULL OR (safe_at_night_num BETWEEN 1 AND 5 AND safe_at_night_num = floor(safe_at_night_num))) THEN 'safe_at_night_num'
    WHEN NOT (community_events_num IS NULL OR (community_events_num BETWEEN 1 AND 5 AND community_events_num = floor(community_events_num))) THEN 'community_events_num'
    WHEN NOT (street_condition_num IS NULL OR (street_condition_num BETWEEN 1 AND 5 AND street_condition_num = floor(street_condition_num))) THEN 'street_condition_num'
    WHEN NOT coalesce(year BETWEEN 2011 AND 2023 AND year % 2 = 1, false) THEN 'year' END AS failed_check
  FROM cur JOIN agg USING (response_id))
SELECT response_id, year, received_at, score, ward, first_received_at, versions FROM checked WHERE failed_check IS NULL
