WITH long AS (
  SELECT country_region, CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date, confirmed
  FROM (
    FROM series_confirmed
    UNPIVOT INCLUDE NULLS (confirmed FOR day_name IN (COLUMNS('^d_')))
  )
),
mob AS (
  SELECT country_region,
    CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{2}')
      THEN CAST(try_strptime(date, '%m/%d/%y') AS DATE) END AS date,
    sum(retail_and_recreation_percent_change_from_baseline) AS retail_and_recreation_pcfb,
    sum(grocery_and_pharmacy_percent_change_from_baseline) AS grocery_and_pharmacy_pcfb,
    sum(parks_percent_change_from_baseline) AS parks_pcfb,
    sum(transit_stations_percent_change_from_baseline) AS transit_stations_pcfb,
    sum(workplaces_percent_change_from_baseline) AS workplaces_pcfb,
    sum(residential_percent_change_from_baseline) AS residential_pcfb
  FROM mobility GROUP BY 1, 2
),
conf AS (
  SELECT country_region, date, CAST(sum(confirmed) AS BIGINT) AS confirmed
  FROM long GROUP BY 1, 2
),
joined AS (
  SELECT m.country_region, m.date, c.confirmed, m.retail_and_recreation_pcfb, m.grocery_and_pharmacy_pcfb, m.parks_pcfb, m.transit_stations_pcfb, m.workplaces_pcfb, m.residential_pcfb
  FROM mob m JOIN conf c ON m.country_region = c.country_region AND m.date = c.date
),
flagged AS (SELECT *, (confirmed IS NOT NULL AND retail_and_recreation_pcfb IS NOT NULL AND grocery_and_pharmacy_pcfb IS NOT NULL AND parks_pcfb IS NOT NULL AND transit_stations_pcfb IS NOT NULL AND workplaces_pcfb IS NOT NULL AND residential_pcfb IS NOT NULL) AS ok FROM joined WHERE country_region = 'Dozeveos'),
ranked AS (
  SELECT ok,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY confirmed) + (count(*) OVER (PARTITION BY ok, confirmed) - 1) / 2.0 END AS r_confirmed,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY retail_and_recreation_pcfb) + (count(*) OVER (PARTITION BY ok, retail_and_recreation_pcfb) - 1) / 2.0 END AS r_retail_and_recreation_pcfb,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY grocery_and_pharmacy_pcfb) + (count(*) OVER (PARTITION BY ok, grocery_and_pharmacy_pcfb) - 1) / 2.0 END AS r_grocery_and_pharmacy_pcfb,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY parks_pcfb) + (count(*) OVER (PARTITION BY ok, parks_pcfb) - 1) / 2.0 END AS r_parks_pcfb,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY transit_stations_pcfb) + (count(*) OVER (PARTITION BY ok, transit_stations_pcfb) - 1) / 2.0 END AS r_transit_stations_pcfb,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY workplaces_pcfb) + (count(*) OVER (PARTITION BY ok, workplaces_pcfb) - 1) / 2.0 END AS r_workplaces_pcfb,
    CASE WHEN ok THEN rank() OVER (PARTITION BY ok ORDER BY residential_pcfb) + (count(*) OVER (PARTITION BY ok, residential_pcfb) - 1) / 2.0 END AS r_residential_pcfb
  FROM flagged
),
agg AS (
  SELECT CAST(sum(CASE WHEN ok THEN 1 ELSE 0 END) AS BIGINT) AS n,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_retail_and_recreation_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_retail_and_recreation_pcfb) END AS retail_and_recreation,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_grocery_and_pharmacy_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_grocery_and_pharmacy_pcfb) END AS grocery_and_pharmacy,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_parks_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_parks_pcfb) END AS parks,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_transit_stations_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_transit_stations_pcfb) END AS transit_stations,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_workplaces_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_workplaces_pcfb) END AS workplaces,
    CASE WHEN sum(CASE WHEN ok THEN 1 ELSE 0 END) < 2 OR stddev_pop(r_confirmed) = 0 OR stddev_pop(r_residential_pcfb) = 0 THEN NULL ELSE corr(r_confirmed, r_residential_pcfb) END AS residential
  FROM ranked 
)
SELECT measure, rho, n FROM (
  SELECT 'retail_and_recreation' AS measure, retail_and_recreation AS rho, n FROM agg
  UNION ALL SELECT 'grocery_and_pharmacy' AS measure, grocery_and_pharmacy AS rho, n FROM agg
  UNION ALL SELECT 'parks' AS measure, parks AS rho, n FROM agg
  UNION ALL SELECT 'transit_stations' AS measure, transit_stations AS rho, n FROM agg
  UNION ALL SELECT 'workplaces' AS measure, workplaces AS rho, n FROM agg
  UNION ALL SELECT 'residential' AS measure, residential AS rho, n FROM agg
)
