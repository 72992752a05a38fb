WITH conf AS (
  SELECT country_region, CAST(strptime(day_name, 'd_%Y_%m_%d') AS DATE) AS date, CAST(sum(confirmed) AS DOUBLE) AS y
  FROM (FROM series_confirmed UNPIVOT INCLUDE NULLS (confirmed FOR day_name IN (COLUMNS('^d_'))))
  GROUP BY 1, 2 HAVING sum(confirmed) IS NOT NULL
),
feats AS (SELECT *, CAST(dayofyear(date) AS DOUBLE) AS x FROM conf),
moments AS (
  SELECT o.country_region, o.date, o.y, count(*) AS n, avg(h.x) AS mx, avg(h.y) AS my,
    stddev_samp(h.x) AS sx, CASE WHEN min(h.y) < max(h.y) THEN stddev_samp(h.y) END AS sy, covar_samp(h.x, h.y) AS cov
  FROM feats o JOIN feats h ON h.country_region = o.country_region AND h.date <= o.date
  GROUP BY 1, 2, 3
),
lines AS (
  SELECT country_region, date, y, mx, my,
    sign(cov) * greatest((n - 1.0) / n * abs(cov / sx / sy) - 0.5 * 0.3 / sy, 0.0)
      / ((n - 1.0) / n + 0.5 * 0.3 / sy) * sy / sx AS slope
  FROM moments WHERE n > 1 AND sy > 0
)
SELECT l.country_region, CAST(t.date - l.date AS INTEGER) AS lead, count(*) AS n,
  sqrt(avg((l.my + l.slope * (t.x - l.mx) - t.y) ** 2)) AS rmse_line, sqrt(avg((l.y - t.y) ** 2)) AS rmse_unchanged
FROM lines l JOIN feats t ON t.country_region = l.country_region AND t.date BETWEEN l.date + 1 AND l.date + 10
GROUP BY 1, 2
