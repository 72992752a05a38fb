-- Mean ranks of both measures among the lines that have both, then their Pearson correlation.
WITH lines AS (
  SELECT row_number() OVER () AS line, coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
    coalesce(recovered, 0) AS recovered, incidence_rate, case_fatality_ratio,
    coalesce(active, coalesce(confirmed, 0) - coalesce(deaths, 0) - coalesce(recovered, 0)) AS active
  FROM daily_reports
),
measures AS (
  SELECT line, 0 AS place, 'confirmed' AS measure, CAST(confirmed AS DOUBLE) AS value FROM lines WHERE NOT isnan(confirmed)
  UNION ALL SELECT line, 1 AS place, 'deaths' AS measure, CAST(deaths AS DOUBLE) AS value FROM lines WHERE NOT isnan(deaths)
  UNION ALL SELECT line, 2 AS place, 'recovered' AS measure, CAST(recovered AS DOUBLE) AS value FROM lines WHERE NOT isnan(recovered)
  UNION ALL SELECT line, 3 AS place, 'active' AS measure, CAST(active AS DOUBLE) AS value FROM lines WHERE NOT isnan(active)
  UNION ALL SELECT line, 4 AS place, 'incidence_rate' AS measure, CAST(incidence_rate AS DOUBLE) AS value FROM lines WHERE NOT isnan(incidence_rate)
  UNION ALL SELECT line, 5 AS place, 'case_fatality_ratio' AS measure, CAST(case_fatality_ratio AS DOUBLE) AS value FROM lines WHERE NOT isnan(case_fatality_ratio)
),
pairs AS (
  SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS a, b.value AS b
  FROM measures a JOIN measures b ON a.line = b.line AND a.place < b.place
),
ranked AS (
  SELECT measure_a, measure_b,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY a) + (count(*) OVER (PARTITION BY measure_a, measure_b, a) - 1) / 2 AS ra,
    rank() OVER (PARTITION BY measure_a, measure_b ORDER BY b) + (count(*) OVER (PARTITION BY measure_a, measure_b, b) - 1) / 2 AS rb
  FROM pairs
)
SELECT measure_a, measure_b, count(*) AS n, corr(ra, rb) AS rho FROM ranked GROUP BY measure_a, measure_b
