WITH st AS (
  SELECT province_state, country_region,
    CASE WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S') END AS last_update,
    round(lat * 2e7) / 2e7 AS latitude, round(long_ * 2e7) / 2e7 AS longitude,
    confirmed, deaths,
    coalesce(recovered, confirmed - deaths - coalesce(active, 0)) AS recovered,
    coalesce(active, 0) AS active,
    fips, incident_rate, people_tested, mortality_rate, uid, iso3, testing_rate
  FROM state_reports
  WHERE province_state IS NOT NULL AND province_state <> 'Recovered'
)
SELECT s.last_update, s.latitude, s.longitude, s.confirmed, s.deaths, s.recovered, s.active,
  s.incident_rate, s.people_tested, s.mortality_rate, s.testing_rate, p.population,
  CASE WHEN s.last_update < TIMESTAMP '2023-08-15 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM st s LEFT JOIN places p ON s.latitude = p.lat AND s.longitude = p.long_
WHERE s.last_update IS NOT NULL AND s.latitude IS NOT NULL AND s.longitude IS NOT NULL
  AND s.confirmed IS NOT NULL AND s.deaths IS NOT NULL AND s.recovered IS NOT NULL
  AND s.active IS NOT NULL AND s.incident_rate IS NOT NULL AND s.people_tested IS NOT NULL
  AND s.mortality_rate IS NOT NULL AND s.testing_rate IS NOT NULL AND p.population IS NOT NULL
  AND s.last_update <> TIMESTAMP '2023-08-15 00:00:00'
