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
snap AS (
  SELECT * FROM harmonised
  WHERE last_update = (SELECT max(last_update) FROM harmonised)
),
per_country AS (
  SELECT country_region, CAST(sum(confirmed) AS BIGINT) AS sum_confirmed,
    CAST(sum(deaths) AS BIGINT) AS sum_deaths
  FROM snap GROUP BY country_region
),
cfr AS (
  SELECT *, 100.0 * sum_deaths / nullif(sum_confirmed, 0) AS cfr FROM per_country
)
SELECT country_region, sum_confirmed, sum_deaths, cfr
FROM cfr
WHERE country_region = 'Dozeveos'
