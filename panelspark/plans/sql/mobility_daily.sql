WITH mob AS (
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
)
SELECT * FROM mob
