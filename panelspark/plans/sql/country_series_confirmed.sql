WITH long AS (
  SELECT country_region, CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date, confirmed
  FROM (
    FROM series_confirmed
    UNPIVOT INCLUDE NULLS (confirmed FOR day_name IN (COLUMNS('^d_')))
  )
)
SELECT country_region, date, CAST(sum(confirmed) AS BIGINT) AS confirmed
FROM long GROUP BY 1, 2
