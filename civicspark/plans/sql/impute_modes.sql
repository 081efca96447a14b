WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
),
s AS (SELECT * FROM cur WHERE score IS NOT NULL)
SELECT 'year' AS column_name, count(*) - count(year) AS null_count, CAST((SELECT year FROM s WHERE year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'source' AS column_name, count(*) - count(source) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT source FROM s WHERE source IS NOT NULL GROUP BY source ORDER BY count(*) DESC, source LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'language' AS column_name, count(*) - count(language) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT language FROM s WHERE language IS NOT NULL GROUP BY language ORDER BY count(*) DESC, language LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'ward' AS column_name, count(*) - count(ward) AS null_count, CAST((SELECT ward FROM s WHERE ward IS NOT NULL GROUP BY ward ORDER BY count(*) DESC, ward LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'score' AS column_name, count(*) - count(score) AS null_count, CAST((SELECT score FROM s WHERE score IS NOT NULL GROUP BY score ORDER BY count(*) DESC, score LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'score_label' AS column_name, count(*) - count(score_label) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT score_label FROM s WHERE score_label IS NOT NULL GROUP BY score_label ORDER BY count(*) DESC, score_label LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'age' AS column_name, count(*) - count(age) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT age FROM s WHERE age IS NOT NULL GROUP BY age ORDER BY count(*) DESC, age LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'age_mid' AS column_name, count(*) - count(age_mid) AS null_count, CAST((SELECT age_mid FROM s WHERE age_mid IS NOT NULL GROUP BY age_mid ORDER BY count(*) DESC, age_mid LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'rent' AS column_name, count(*) - count(rent) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT rent FROM s WHERE rent IS NOT NULL GROUP BY rent ORDER BY count(*) DESC, rent LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'rent_mid' AS column_name, count(*) - count(rent_mid) AS null_count, CAST((SELECT rent_mid FROM s WHERE rent_mid IS NOT NULL GROUP BY rent_mid ORDER BY count(*) DESC, rent_mid LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'bedrooms' AS column_name, count(*) - count(bedrooms) AS null_count, CAST((SELECT bedrooms FROM s WHERE bedrooms IS NOT NULL GROUP BY bedrooms ORDER BY count(*) DESC, bedrooms LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'rent_per_bedroom' AS column_name, count(*) - count(rent_per_bedroom) AS null_count, CAST((SELECT rent_per_bedroom FROM s WHERE rent_per_bedroom IS NOT NULL GROUP BY rent_per_bedroom ORDER BY count(*) DESC, rent_per_bedroom LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'income' AS column_name, count(*) - count(income) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT income FROM s WHERE income IS NOT NULL GROUP BY income ORDER BY count(*) DESC, income LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'income_mid' AS column_name, count(*) - count(income_mid) AS null_count, CAST((SELECT income_mid FROM s WHERE income_mid IS NOT NULL GROUP BY income_mid ORDER BY count(*) DESC, income_mid LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'household_size' AS column_name, count(*) - count(household_size) AS null_count, CAST((SELECT household_size FROM s WHERE household_size IS NOT NULL GROUP BY household_size ORDER BY count(*) DESC, household_size LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'income_per_person' AS column_name, count(*) - count(income_per_person) AS null_count, CAST((SELECT income_per_person FROM s WHERE income_per_person IS NOT NULL GROUP BY income_per_person ORDER BY count(*) DESC, income_per_person LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'gender' AS column_name, count(*) - count(gender) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT gender FROM s WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'race_ethnicity' AS column_name, count(*) - count(race_ethnicity) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT race_ethnicity FROM s WHERE race_ethnicity IS NOT NULL GROUP BY race_ethnicity ORDER BY count(*) DESC, race_ethnicity LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'housing_status' AS column_name, count(*) - count(housing_status) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT housing_status FROM s WHERE housing_status IS NOT NULL GROUP BY housing_status ORDER BY count(*) DESC, housing_status LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'life_satisfaction' AS column_name, count(*) - count(life_satisfaction) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT life_satisfaction FROM s WHERE life_satisfaction IS NOT NULL GROUP BY life_satisfaction ORDER BY count(*) DESC, life_satisfaction LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'life_satisfaction_num' AS column_name, count(*) - count(life_satisfaction_num) AS null_count, CAST((SELECT life_satisfaction_num FROM s WHERE life_satisfaction_num IS NOT NULL GROUP BY life_satisfaction_num ORDER BY count(*) DESC, life_satisfaction_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'city_services' AS column_name, count(*) - count(city_services) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT city_services FROM s WHERE city_services IS NOT NULL GROUP BY city_services ORDER BY count(*) DESC, city_services LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'city_services_num' AS column_name, count(*) - count(city_services_num) AS null_count, CAST((SELECT city_services_num FROM s WHERE city_services_num IS NOT NULL GROUP BY city_services_num ORDER BY count(*) DESC, city_services_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'neighborhood_beauty' AS column_name, count(*) - count(neighborhood_beauty) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT neighborhood_beauty FROM s WHERE neighborhood_beauty IS NOT NULL GROUP BY neighborhood_beauty ORDER BY count(*) DESC, neighborhood_beauty LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'neighborhood_beauty_num' AS column_name, count(*) - count(neighborhood_beauty_num) AS null_count, CAST((SELECT neighborhood_beauty_num FROM s WHERE neighborhood_beauty_num IS NOT NULL GROUP BY neighborhood_beauty_num ORDER BY count(*) DESC, neighborhood_beauty_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'housing_cost' AS column_name, count(*) - count(housing_cost) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT housing_cost FROM s WHERE housing_cost IS NOT NULL GROUP BY housing_cost ORDER BY count(*) DESC, housing_cost LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'housing_cost_num' AS column_name, count(*) - count(housing_cost_num) AS null_count, CAST((SELECT housing_cost_num FROM s WHERE housing_cost_num IS NOT NULL GROUP BY housing_cost_num ORDER BY count(*) DESC, housing_cost_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'public_schools' AS column_name, count(*) - count(public_schools) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT public_schools FROM s WHERE public_schools IS NOT NULL GROUP BY public_schools ORDER BY count(*) DESC, public_schools LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'public_schools_num' AS column_name, count(*) - count(public_schools_num) AS null_count, CAST((SELECT public_schools_num FROM s WHERE public_schools_num IS NOT NULL GROUP BY public_schools_num ORDER BY count(*) DESC, public_schools_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'police_trust' AS column_name, count(*) - count(police_trust) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT police_trust FROM s WHERE police_trust IS NOT NULL GROUP BY police_trust ORDER BY count(*) DESC, police_trust LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'police_trust_num' AS column_name, count(*) - count(police_trust_num) AS null_count, CAST((SELECT police_trust_num FROM s WHERE police_trust_num IS NOT NULL GROUP BY police_trust_num ORDER BY count(*) DESC, police_trust_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'safe_at_night' AS column_name, count(*) - count(safe_at_night) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT safe_at_night FROM s WHERE safe_at_night IS NOT NULL GROUP BY safe_at_night ORDER BY count(*) DESC, safe_at_night LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'safe_at_night_num' AS column_name, count(*) - count(safe_at_night_num) AS null_count, CAST((SELECT safe_at_night_num FROM s WHERE safe_at_night_num IS NOT NULL GROUP BY safe_at_night_num ORDER BY count(*) DESC, safe_at_night_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'community_events' AS column_name, count(*) - count(community_events) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT community_events FROM s WHERE community_events IS NOT NULL GROUP BY community_events ORDER BY count(*) DESC, community_events LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'community_events_num' AS column_name, count(*) - count(community_events_num) AS null_count, CAST((SELECT community_events_num FROM s WHERE community_events_num IS NOT NULL GROUP BY community_events_num ORDER BY count(*) DESC, community_events_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'street_condition' AS column_name, count(*) - count(street_condition) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT street_condition FROM s WHERE street_condition IS NOT NULL GROUP BY street_condition ORDER BY count(*) DESC, street_condition LIMIT 1) AS fill_text FROM s
UNION ALL
SELECT 'street_condition_num' AS column_name, count(*) - count(street_condition_num) AS null_count, CAST((SELECT street_condition_num FROM s WHERE street_condition_num IS NOT NULL GROUP BY street_condition_num ORDER BY count(*) DESC, street_condition_num LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'city_median_income' AS column_name, count(*) - count(city_median_income) AS null_count, CAST((SELECT city_median_income FROM s WHERE city_median_income IS NOT NULL GROUP BY city_median_income ORDER BY count(*) DESC, city_median_income LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'acs_year' AS column_name, count(*) - count(acs_year) AS null_count, CAST((SELECT acs_year FROM s WHERE acs_year IS NOT NULL GROUP BY acs_year ORDER BY count(*) DESC, acs_year LIMIT 1) AS DOUBLE) AS fill_number, CAST(NULL AS VARCHAR) AS fill_text FROM s
UNION ALL
SELECT 'comment' AS column_name, count(*) - count(comment) AS null_count, CAST(NULL AS DOUBLE) AS fill_number, (SELECT comment FROM s WHERE comment IS NOT NULL GROUP BY comment ORDER BY count(*) DESC, comment LIMIT 1) AS fill_text FROM s
