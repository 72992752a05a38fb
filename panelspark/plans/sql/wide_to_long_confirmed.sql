-- One row per place and day column; the column name gives the date.
SELECT province_state, country_region, lat, lon,
  CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date,
  CAST(confirmed AS BIGINT) AS confirmed
FROM (
  FROM series_confirmed
  UNPIVOT INCLUDE NULLS (confirmed FOR day_name IN (COLUMNS('^d_')))
)
