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
daily AS (
  SELECT country_region, CAST(last_update AS DATE) AS day,
    CAST(sum(confirmed) AS BIGINT) AS confirmed, CAST(sum(recovered) AS BIGINT) AS recovered,
    CAST(sum(deaths) AS BIGINT) AS deaths
  FROM harmonised GROUP BY 1, 2
),
one AS (SELECT * FROM daily WHERE country_region = 'Dozeveos'),
ranked AS (
  SELECT rank() OVER (ORDER BY confirmed) + (count(*) OVER (PARTITION BY confirmed) - 1) / 2.0 AS rc, rank() OVER (ORDER BY recovered) + (count(*) OVER (PARTITION BY recovered) - 1) / 2.0 AS rr, rank() OVER (ORDER BY deaths) + (count(*) OVER (PARTITION BY deaths) - 1) / 2.0 AS rd
  FROM one
),
agg AS (
  SELECT count(*) AS n,
    CASE WHEN count(*) < 2 OR stddev_pop(rc) = 0 OR stddev_pop(rr) = 0 THEN NULL ELSE corr(rc, rr) END AS confirmed_recovered,
    CASE WHEN count(*) < 2 OR stddev_pop(rc) = 0 OR stddev_pop(rd) = 0 THEN NULL ELSE corr(rc, rd) END AS confirmed_deaths,
    CASE WHEN count(*) < 2 OR stddev_pop(rd) = 0 OR stddev_pop(rr) = 0 THEN NULL ELSE corr(rd, rr) END AS deaths_recovered
  FROM ranked 
)
SELECT pair, rho, CAST(n AS BIGINT) AS n FROM (
  SELECT 'confirmed_recovered' AS pair, confirmed_recovered AS rho, n FROM agg
  UNION ALL SELECT 'confirmed_deaths', confirmed_deaths, n FROM agg
  UNION ALL SELECT 'deaths_recovered', deaths_recovered, n FROM agg
)
