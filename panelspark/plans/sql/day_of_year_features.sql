WITH long AS (
  SELECT country_region, CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date, confirmed
  FROM (
    FROM series_confirmed
    UNPIVOT INCLUDE NULLS (confirmed FOR day_name IN (COLUMNS('^d_')))
  )
),
conf AS (
  SELECT country_region, date, CAST(sum(confirmed) AS BIGINT) AS confirmed
  FROM long GROUP BY 1, 2
),
feats AS (
  SELECT country_region, date, confirmed,
    CAST(dayofyear(date) AS INTEGER) AS date_of_year,
    CAST(date_diff('day', (SELECT min(date) FROM conf WHERE date IS NOT NULL), date) AS INTEGER) AS day_index
  FROM conf WHERE date IS NOT NULL
)
SELECT * FROM feats
