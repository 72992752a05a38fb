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
SELECT * FROM st
