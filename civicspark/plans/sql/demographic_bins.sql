WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM survey_responses)
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC) = 1
),
crash_t AS (
  SELECT *, CASE
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}(:?\d{2})?)?')
      THEN try_strptime(substr(crash_time, 1, 10) || ' ' || substr(crash_time, 12, 5) || ':'
           || coalesce(nullif(regexp_extract(crash_time, '^.{16}:(\d{2})', 1), ''), '00'), '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(crash_time, '\d{4}-\d{2}-\d{2}') THEN try_strptime(crash_time, '%Y-%m-%d')
    WHEN regexp_full_match(crash_time, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN try_strptime(crash_time, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(crash_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M') THEN try_strptime(crash_time, '%m/%d/%Y %I:%M:%S %p')
  END AS crash_at FROM (SELECT DISTINCT * FROM crash_reports)
),
crash_y AS (SELECT *, CAST(year(crash_at) AS BIGINT) AS crash_year FROM crash_t),
crime_d AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ward, 1, 1), '[0-9]') THEN CAST(substr(ward, 1, 1) AS DOUBLE) END AS ward_num FROM (SELECT DISTINCT * FROM crime_reports)
),
traffic_d AS (SELECT DISTINCT * FROM traffic_counts),
y_crash AS (SELECT crash_year AS year, count(*) AS crash_count FROM crash_y WHERE crash_year IS NOT NULL GROUP BY 1),
y_crime AS (SELECT year_reported AS year, count(*) AS crime_count FROM crime_d WHERE year_reported IS NOT NULL GROUP BY 1),
y_traffic AS (
  SELECT year, avg(CASE WHEN mode = 'Bike' THEN count END) AS bike_count,
         avg(CASE WHEN mode = 'Ped' THEN count END) AS ped_count
  FROM traffic_d WHERE mode IN ('Bike', 'Ped') AND year IS NOT NULL
  GROUP BY year HAVING count(CASE WHEN mode = 'Bike' THEN 1 END) > 0
),
y_traffic_r AS (SELECT *, CASE WHEN bike_count <> 0 THEN ped_count / bike_count END AS ped_bike_ratio FROM y_traffic),
wc AS (SELECT ward_num AS ward, year_reported AS year, count(*) AS ward_crime_count FROM crime_d
       WHERE ward_num IS NOT NULL AND year_reported IS NOT NULL GROUP BY 1, 2),
wk AS (SELECT ward, crash_year AS year, count(*) AS ward_crash_count FROM crash_y
       WHERE ward IS NOT NULL AND crash_year IS NOT NULL GROUP BY 1, 2),
wy AS (SELECT wc.ward, wc.year, wk.ward_crash_count, wc.ward_crime_count FROM wc LEFT JOIN wk USING (ward, year)),
enr AS (
  SELECT cur.response_id,
         cur.year,
         coalesce(cur.ward, 8.0) AS ward,
         cur.score,
         cur.age_mid,
         cur.rent_mid,
         cur.bedrooms,
         cur.rent_per_bedroom,
         cur.income_mid,
         cur.household_size,
         cur.income_per_person,
         cur.life_satisfaction_num,
         cur.city_services_num,
         cur.neighborhood_beauty_num,
         cur.housing_cost_num,
         cur.public_schools_num,
         cur.police_trust_num,
         cur.safe_at_night_num,
         cur.community_events_num,
         cur.street_condition_num,
         cur.city_median_income,
         y_crash.crash_count,
         y_crime.crime_count,
         wy.ward_crash_count,
         wy.ward_crime_count,
         y_traffic_r.bike_count,
         y_traffic_r.ped_count,
         y_traffic_r.ped_bike_ratio,
         cur.submitted_at,
         cur.received_at,
         cur.source,
         cur.language,
         cur.gender,
         cur.race_ethnicity,
         cur.housing_status,
         cur.comment
  FROM cur
  LEFT JOIN y_crash ON y_crash.year = cur.year
  LEFT JOIN y_crime ON y_crime.year = cur.year
  LEFT JOIN y_traffic_r ON y_traffic_r.year = cur.year
  LEFT JOIN wy ON wy.year = cur.year AND wy.ward = cur.ward
  WHERE cur.score IS NOT NULL
),
prepared AS (
  SELECT response_id, coalesce(year, (SELECT year FROM enr WHERE year IS NOT NULL GROUP BY year ORDER BY count(*) DESC, year LIMIT 1)) AS year, ward, coalesce(score, (SELECT score FROM enr WHERE score IS NOT NULL GROUP BY score ORDER BY count(*) DESC, score LIMIT 1)) AS score, coalesce(age_mid, (SELECT age_mid FROM enr WHERE age_mid IS NOT NULL GROUP BY age_mid ORDER BY count(*) DESC, age_mid LIMIT 1)) AS age_mid, coalesce(rent_mid, (SELECT rent_mid FROM enr WHERE rent_mid IS NOT NULL GROUP BY rent_mid ORDER BY count(*) DESC, rent_mid LIMIT 1)) AS rent_mid, coalesce(bedrooms, (SELECT bedrooms FROM enr WHERE bedrooms IS NOT NULL GROUP BY bedrooms ORDER BY count(*) DESC, bedrooms LIMIT 1)) AS bedrooms, coalesce(rent_per_bedroom, (SELECT rent_per_bedroom FROM enr WHERE rent_per_bedroom IS NOT NULL GROUP BY rent_per_bedroom ORDER BY count(*) DESC, rent_per_bedroom LIMIT 1)) AS rent_per_bedroom, coalesce(income_mid, (SELECT income_mid FROM enr WHERE income_mid IS NOT NULL GROUP BY income_mid ORDER BY count(*) DESC, income_mid LIMIT 1)) AS income_mid, coalesce(household_size, (SELECT household_size FROM enr WHERE household_size IS NOT NULL GROUP BY household_size ORDER BY count(*) DESC, household_size LIMIT 1)) AS household_size, coalesce(income_per_person, (SELECT income_per_person FROM enr WHERE income_per_person IS NOT NULL GROUP BY income_per_person ORDER BY count(*) DESC, income_per_person LIMIT 1)) AS income_per_person, coalesce(life_satisfaction_num, (SELECT life_satisfaction_num FROM enr WHERE life_satisfaction_num IS NOT NULL GROUP BY life_satisfaction_num ORDER BY count(*) DESC, life_satisfaction_num LIMIT 1)) AS life_satisfaction_num, coalesce(city_services_num, (SELECT city_services_num FROM enr WHERE city_services_num IS NOT NULL GROUP BY city_services_num ORDER BY count(*) DESC, city_services_num LIMIT 1)) AS city_services_num, coalesce(neighborhood_beauty_num, (SELECT neighborhood_beauty_num FROM enr WHERE neighborhood_beauty_num IS NOT NULL GROUP BY neighborhood_beauty_num ORDER BY count(*) DESC, neighborhood_beauty_num LIMIT 1)) AS neighborhood_beauty_num, coalesce(housing_cost_num, (SELECT housing_cost_num FROM enr WHERE housing_cost_num IS NOT NULL GROUP BY housing_cost_num ORDER BY count(*) DESC, housing_cost_num LIMIT 1)) AS housing_cost_num, coalesce(public_schools_num, (SELECT public_schools_num FROM enr WHERE public_schools_num IS NOT NULL GROUP BY public_schools_num ORDER BY count(*) DESC, public_schools_num LIMIT 1)) AS public_schools_num, coalesce(police_trust_num, (SELECT police_trust_num FROM enr WHERE police_trust_num IS NOT NULL GROUP BY police_trust_num ORDER BY count(*) DESC, police_trust_num LIMIT 1)) AS police_trust_num, coalesce(safe_at_night_num, (SELECT safe_at_night_num FROM enr WHERE safe_at_night_num IS NOT NULL GROUP BY safe_at_night_num ORDER BY count(*) DESC, safe_at_night_num LIMIT 1)) AS safe_at_night_num, coalesce(community_events_num, (SELECT community_events_num FROM enr WHERE community_events_num IS NOT NULL GROUP BY community_events_num ORDER BY count(*) DESC, community_events_num LIMIT 1)) AS community_events_num, coalesce(street_condition_num, (SELECT street_condition_num FROM enr WHERE street_condition_num IS NOT NULL GROUP BY street_condition_num ORDER BY count(*) DESC, street_condition_num LIMIT 1)) AS street_condition_num, coalesce(city_median_income, (SELECT city_median_income FROM enr WHERE city_median_income IS NOT NULL GROUP BY city_median_income ORDER BY count(*) DESC, city_median_income LIMIT 1)) AS city_median_income, coalesce(crash_count, (SELECT crash_count FROM enr WHERE crash_count IS NOT NULL GROUP BY crash_count ORDER BY count(*) DESC, crash_count LIMIT 1)) AS crash_count, coalesce(crime_count, (SELECT crime_count FROM enr WHERE crime_count IS NOT NULL GROUP BY crime_count ORDER BY count(*) DESC, crime_count LIMIT 1)) AS crime_count, coalesce(ward_crash_count, (SELECT ward_crash_count FROM enr WHERE ward_crash_count IS NOT NULL GROUP BY ward_crash_count ORDER BY count(*) DESC, ward_crash_count LIMIT 1)) AS ward_crash_count, coalesce(ward_crime_count, (SELECT ward_crime_count FROM enr WHERE ward_crime_count IS NOT NULL GROUP BY ward_crime_count ORDER BY count(*) DESC, ward_crime_count LIMIT 1)) AS ward_crime_count, coalesce(bike_count, (SELECT bike_count FROM enr WHERE bike_count IS NOT NULL GROUP BY bike_count ORDER BY count(*) DESC, bike_count LIMIT 1)) AS bike_count, coalesce(ped_count, (SELECT ped_count FROM enr WHERE ped_count IS NOT NULL GROUP BY ped_count ORDER BY count(*) DESC, ped_count LIMIT 1)) AS ped_count, coalesce(ped_bike_ratio, (SELECT ped_bike_ratio FROM enr WHERE ped_bike_ratio IS NOT NULL GROUP BY ped_bike_ratio ORDER BY count(*) DESC, ped_bike_ratio LIMIT 1)) AS ped_bike_ratio, coalesce(submitted_at, (SELECT submitted_at FROM enr WHERE submitted_at IS NOT NULL GROUP BY submitted_at ORDER BY count(*) DESC, submitted_at LIMIT 1)) AS submitted_at, coalesce(received_at, (SELECT received_at FROM enr WHERE received_at IS NOT NULL GROUP BY received_at ORDER BY count(*) DESC, received_at LIMIT 1)) AS received_at, coalesce(source, (SELECT source FROM enr WHERE source IS NOT NULL GROUP BY source ORDER BY count(*) DESC, source LIMIT 1)) AS source, coalesce(language, (SELECT language FROM enr WHERE language IS NOT NULL GROUP BY language ORDER BY count(*) DESC, language LIMIT 1)) AS language, coalesce(gender, (SELECT gender FROM enr WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)) AS gender, coalesce(race_ethnicity, (SELECT race_ethnicity FROM enr WHERE race_ethnicity IS NOT NULL GROUP BY race_ethnicity ORDER BY count(*) DESC, race_ethnicity LIMIT 1)) AS race_ethnicity, coalesce(housing_status, (SELECT housing_status FROM enr WHERE housing_status IS NOT NULL GROUP BY housing_status ORDER BY count(*) DESC, housing_status LIMIT 1)) AS housing_status, coalesce(comment, (SELECT comment FROM enr WHERE comment IS NOT NULL GROUP BY comment ORDER BY count(*) DESC, comment LIMIT 1)) AS comment
  FROM enr
),
binned AS (
  SELECT *,
    CASE WHEN age_mid > 0 AND age_mid <= 20 THEN '0–19' WHEN age_mid > 20 AND age_mid <= 30 THEN '20–29'
         WHEN age_mid > 30 AND age_mid <= 40 THEN '30–39' WHEN age_mid > 40 AND age_mid <= 50 THEN '40–49'
         WHEN age_mid > 50 AND age_mid <= 60 THEN '50–59' WHEN age_mid > 60 AND age_mid <= 70 THEN '60–69'
         WHEN age_mid > 70 THEN '70+' END AS age_group,
    CASE WHEN age_mid > 0 AND age_mid <= 20 THEN 1 WHEN age_mid > 20 AND age_mid <= 30 THEN 2
         WHEN age_mid > 30 AND age_mid <= 40 THEN 3 WHEN age_mid > 40 AND age_mid <= 50 THEN 4
         WHEN age_mid > 50 AND age_mid <= 60 THEN 5 WHEN age_mid > 60 AND age_mid <= 70 THEN 6
         WHEN age_mid > 70 THEN 7 END AS age_bin,
    CASE WHEN rent_mid > 0 AND rent_mid <= 1500 THEN '0–1499' WHEN rent_mid > 1500 AND rent_mid <= 2000 THEN '1500–1999'
         WHEN rent_mid > 2000 AND rent_mid <= 2500 THEN '2000–2499' WHEN rent_mid > 2500 AND rent_mid <= 3000 THEN '2500–2999'
         WHEN rent_mid > 3000 AND rent_mid <= 3500 THEN '3000–3499' WHEN rent_mid > 3500 AND rent_mid <= 4000 THEN '3500–3999'
         WHEN rent_mid > 4000 THEN '4000+' END AS rent_group,
    CASE WHEN rent_mid > 0 AND rent_mid <= 1500 THEN 1 WHEN rent_mid > 1500 AND rent_mid <= 2000 THEN 2
         WHEN rent_mid > 2000 AND rent_mid <= 2500 THEN 3 WHEN rent_mid > 2500 AND rent_mid <= 3000 THEN 4
         WHEN rent_mid > 3000 AND rent_mid <= 3500 THEN 5 WHEN rent_mid > 3500 AND rent_mid <= 4000 THEN 6
         WHEN rent_mid > 4000 THEN 7 END AS rent_bin,
    CASE WHEN income_mid > 0 AND income_mid <= 30000 THEN '0–29999' WHEN income_mid > 30000 AND income_mid <= 60000 THEN '30000–59999'
         WHEN income_mid > 60000 AND income_mid <= 90000 THEN '60000–89999' WHEN income_mid > 90000 AND income_mid <= 120000 THEN '90000–119999'
         WHEN income_mid > 120000 AND income_mid <= 150000 THEN '120000–149999' WHEN income_mid > 150000 AND income_mid <= 175000 THEN '150000–174999'
         WHEN income_mid > 175000 THEN '175000+' END AS income_group,
    CASE WHEN income_mid > 0 AND income_mid <= 30000 THEN 1 WHEN income_mid > 30000 AND income_mid <= 60000 THEN 2
         WHEN income_mid > 60000 AND income_mid <= 90000 THEN 3 WHEN income_mid > 90000 AND income_mid <= 120000 THEN 4
         WHEN income_mid > 120000 AND income_mid <= 150000 THEN 5 WHEN income_mid > 150000 AND income_mid <= 175000 THEN 6
         WHEN income_mid > 175000 THEN 7 END AS income_bin
  FROM prepared
)
SELECT response_id, age_group, age_bin, rent_group, rent_bin, income_group, income_bin FROM binned
