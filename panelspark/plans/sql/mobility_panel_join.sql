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
)
SELECT * FROM joined
