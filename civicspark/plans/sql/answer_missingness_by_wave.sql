WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
)
SELECT year, 'submitted_at' AS column_name, count(*) AS responses, count(*) - count(submitted_at) AS nulls, (count(*) - count(submitted_at)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'received_at' AS column_name, count(*) AS responses, count(*) - count(received_at) AS nulls, (count(*) - count(received_at)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'source' AS column_name, count(*) AS responses, count(*) - count(source) AS nulls, (count(*) - count(source)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'language' AS column_name, count(*) AS responses, count(*) - count(language) AS nulls, (count(*) - count(language)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'ward' AS column_name, count(*) AS responses, count(*) - count(ward) AS nulls, (count(*) - count(ward)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'score' AS column_name, count(*) AS responses, count(*) - count(score) AS nulls, (count(*) - count(score)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'score_label' AS column_name, count(*) AS responses, count(*) - count(score_label) AS nulls, (count(*) - count(score_label)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'age' AS column_name, count(*) AS responses, count(*) - count(age) AS nulls, (count(*) - count(age)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'age_mid' AS column_name, count(*) AS responses, count(*) - count(age_mid) AS nulls, (count(*) - count(age_mid)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'rent' AS column_name, count(*) AS responses, count(*) - count(rent) AS nulls, (count(*) - count(rent)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'rent_mid' AS column_name, count(*) AS responses, count(*) - count(rent_mid) AS nulls, (count(*) - count(rent_mid)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'bedrooms' AS column_name, count(*) AS responses, count(*) - count(bedrooms) AS nulls, (count(*) - count(bedrooms)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'rent_per_bedroom' AS column_name, count(*) AS responses, count(*) - count(rent_per_bedroom) AS nulls, (count(*) - count(rent_per_bedroom)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'income' AS column_name, count(*) AS responses, count(*) - count(income) AS nulls, (count(*) - count(income)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'income_mid' AS column_name, count(*) AS responses, count(*) - count(income_mid) AS nulls, (count(*) - count(income_mid)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'household_size' AS column_name, count(*) AS responses, count(*) - count(household_size) AS nulls, (count(*) - count(household_size)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'income_per_person' AS column_name, count(*) AS responses, count(*) - count(income_per_person) AS nulls, (count(*) - count(income_per_person)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'gender' AS column_name, count(*) AS responses, count(*) - count(gender) AS nulls, (count(*) - count(gender)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'race_ethnicity' AS column_name, count(*) AS responses, count(*) - count(race_ethnicity) AS nulls, (count(*) - count(race_ethnicity)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'housing_status' AS column_name, count(*) AS responses, count(*) - count(housing_status) AS nulls, (count(*) - count(housing_status)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'life_satisfaction' AS column_name, count(*) AS responses, count(*) - count(life_satisfaction) AS nulls, (count(*) - count(life_satisfaction)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'life_satisfaction_num' AS column_name, count(*) AS responses, count(*) - count(life_satisfaction_num) AS nulls, (count(*) - count(life_satisfaction_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'city_services' AS column_name, count(*) AS responses, count(*) - count(city_services) AS nulls, (count(*) - count(city_services)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'city_services_num' AS column_name, count(*) AS responses, count(*) - count(city_services_num) AS nulls, (count(*) - count(city_services_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'neighborhood_beauty' AS column_name, count(*) AS responses, count(*) - count(neighborhood_beauty) AS nulls, (count(*) - count(neighborhood_beauty)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'neighborhood_beauty_num' AS column_name, count(*) AS responses, count(*) - count(neighborhood_beauty_num) AS nulls, (count(*) - count(neighborhood_beauty_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'housing_cost' AS column_name, count(*) AS responses, count(*) - count(housing_cost) AS nulls, (count(*) - count(housing_cost)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'housing_cost_num' AS column_name, count(*) AS responses, count(*) - count(housing_cost_num) AS nulls, (count(*) - count(housing_cost_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'public_schools' AS column_name, count(*) AS responses, count(*) - count(public_schools) AS nulls, (count(*) - count(public_schools)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'public_schools_num' AS column_name, count(*) AS responses, count(*) - count(public_schools_num) AS nulls, (count(*) - count(public_schools_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'police_trust' AS column_name, count(*) AS responses, count(*) - count(police_trust) AS nulls, (count(*) - count(police_trust)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'police_trust_num' AS column_name, count(*) AS responses, count(*) - count(police_trust_num) AS nulls, (count(*) - count(police_trust_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'safe_at_night' AS column_name, count(*) AS responses, count(*) - count(safe_at_night) AS nulls, (count(*) - count(safe_at_night)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'safe_at_night_num' AS column_name, count(*) AS responses, count(*) - count(safe_at_night_num) AS nulls, (count(*) - count(safe_at_night_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'community_events' AS column_name, count(*) AS responses, count(*) - count(community_events) AS nulls, (count(*) - count(community_events)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'community_events_num' AS column_name, count(*) AS responses, count(*) - count(community_events_num) AS nulls, (count(*) - count(community_events_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'street_condition' AS column_name, count(*) AS responses, count(*) - count(street_condition) AS nulls, (count(*) - count(street_condition)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'street_condition_num' AS column_name, count(*) AS responses, count(*) - count(street_condition_num) AS nulls, (count(*) - count(street_condition_num)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'city_median_income' AS column_name, count(*) AS responses, count(*) - count(city_median_income) AS nulls, (count(*) - count(city_median_income)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'acs_year' AS column_name, count(*) AS responses, count(*) - count(acs_year) AS nulls, (count(*) - count(acs_year)) / count(*) AS null_share FROM cur GROUP BY year
UNION ALL
SELECT year, 'comment' AS column_name, count(*) AS responses, count(*) - count(comment) AS nulls, (count(*) - count(comment)) / count(*) AS null_share FROM cur GROUP BY year
