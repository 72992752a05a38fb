WITH long AS (
  SELECT country_region, CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date, recovered
  FROM (
    FROM series_recovered
    UNPIVOT INCLUDE NULLS (recovered FOR day_name IN (COLUMNS('^d_')))
  )
)
SELECT country_region, date, CAST(sum(recovered) AS BIGINT) AS recovered
FROM long GROUP BY 1, 2
