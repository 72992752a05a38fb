-- Report files summed per country and day beside the wide series.
WITH reported AS (
  SELECT country_region, CAST(strptime(regexp_extract(report_file, '\d{2}-\d{2}-\d{4}'), '%m-%d-%Y') AS DATE) AS day,
    CAST(sum(confirmed) AS BIGINT) AS reported
  FROM (SELECT DISTINCT * FROM daily_reports) GROUP BY ALL
),
long AS (
  FROM series_confirmed
  UNPIVOT INCLUDE NULLS (confirmed FOR name IN (COLUMNS('^d_')))
),
series AS (
  SELECT country_region, CAST(strptime(name, 'd_%Y_%m_%d') AS DATE) AS day, CAST(sum(confirmed) AS BIGINT) AS series
  FROM long GROUP BY ALL
)
SELECT country_region, day, reported, series, reported - series AS difference
FROM reported FULL JOIN series USING (country_region, day)
