-- Harmonised report lines: update time parsed from exactly one of four
-- shapes, null counts made 0, active derived when missing.
WITH harmonised AS (
  SELECT report_file, province_state, country_region,
    CASE
      WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
      WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
        THEN try_strptime(last_update, '%m/%d/%y %H:%M')
      WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
        THEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S')
    END AS last_update,
    latitude, longitude,
    coalesce(confirmed, 0) AS confirmed,
    coalesce(deaths, 0) AS deaths,
    coalesce(recovered, 0) AS recovered,
    coalesce(active, coalesce(confirmed, 0) - coalesce(deaths, 0) - coalesce(recovered, 0)) AS active,
    incidence_rate, case_fatality_ratio, admin2, combined_key,
    CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS lat_lon
  FROM daily_reports
),
put AS (
  SELECT last_update, province_state, country_region, latitude, longitude,
    CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
    CAST(sum(confirmed) AS BIGINT) AS confirmed
  FROM harmonised GROUP BY 1, 2, 3, 4, 5
),
mins AS (
  SELECT province_state, country_region, min(latitude) AS mlat, min(longitude) AS mlon
  FROM put GROUP BY 1, 2
),
filled AS (
  SELECT p.last_update, p.province_state, p.country_region,
    coalesce(p.latitude, m.mlat) AS latitude, coalesce(p.longitude, m.mlon) AS longitude,
    p.deaths, p.recovered, p.confirmed
  FROM put p LEFT JOIN mins m
    ON p.province_state IS NOT DISTINCT FROM m.province_state
   AND p.country_region IS NOT DISTINCT FROM m.country_region
),
enriched AS (
  SELECT f.last_update, f.latitude, f.longitude, f.deaths, f.recovered, f.confirmed,
    p.uid, p.code3, p.population
  FROM filled f LEFT JOIN places p ON f.latitude = p.lat AND f.longitude = p.long_
)
SELECT * FROM enriched
