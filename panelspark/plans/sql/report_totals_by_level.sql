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
rows_of_day AS (SELECT *, CAST(last_update AS DATE) AS day, [country_region, province_state, admin2] AS place FROM harmonised)
SELECT 'world' AS level, CAST(NULL AS VARCHAR) AS country_region, CAST(NULL AS VARCHAR) AS province_state, day,
  CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered,
  CAST(sum(deaths) AS BIGINT) AS deaths, count(DISTINCT place) AS places
FROM rows_of_day GROUP BY day
UNION ALL
SELECT 'country', country_region, NULL, day, CAST(sum(confirmed) AS BIGINT), CAST(sum(recovered) AS BIGINT),
  CAST(sum(deaths) AS BIGINT), count(DISTINCT place)
FROM rows_of_day GROUP BY country_region, day
UNION ALL
SELECT 'province', country_region, province_state, day, CAST(sum(confirmed) AS BIGINT), CAST(sum(recovered) AS BIGINT),
  CAST(sum(deaths) AS BIGINT), count(DISTINCT place)
FROM rows_of_day GROUP BY country_region, province_state, day
