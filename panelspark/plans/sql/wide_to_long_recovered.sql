-- One row per place and day column; the column name gives the date.
SELECT province_state, country_region, lat, lon,
  CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date,
  CAST(recovered AS BIGINT) AS recovered
FROM (
  FROM series_recovered
  UNPIVOT INCLUDE NULLS (recovered FOR day_name IN (COLUMNS('^d_')))
)
