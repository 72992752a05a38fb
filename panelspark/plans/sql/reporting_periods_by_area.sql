-- Report days of every area, numbered anew after each gap of more than two days.
WITH lines AS (
  SELECT DISTINCT trim(country_region, ' ') AS c, trim(province_state, ' ') AS p, trim(admin2, ' ') AS a,
    CAST(strptime(regexp_extract(report_file, '\d{2}-\d{2}-\d{4}'), '%m-%d-%Y') AS DATE) AS day
  FROM daily_reports
),
days AS (
  SELECT c AS country_region, CAST(NULL AS VARCHAR) AS province_state, CAST(NULL AS VARCHAR) AS admin2, day FROM lines
  UNION SELECT c, p, NULL, day FROM lines WHERE p IS NOT NULL
  UNION SELECT c, p, a, day FROM lines WHERE a IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN day - lag(day) OVER w <= 2 THEN 0 ELSE 1 END AS begins
  FROM days WINDOW w AS (PARTITION BY country_region, province_state, admin2 ORDER BY day)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY country_region, province_state, admin2 ORDER BY day) AS period FROM gaps
),
periods AS (
  SELECT country_region, province_state, admin2, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS report_days
  FROM numbered GROUP BY country_region, province_state, admin2, period
)
SELECT *, CAST(coalesce(
    lead(first_day) OVER (PARTITION BY country_region, province_state, admin2 ORDER BY first_day) - last_day - 1,
    (SELECT max(day) FROM lines) - last_day) AS INTEGER) AS silent_days
FROM periods
