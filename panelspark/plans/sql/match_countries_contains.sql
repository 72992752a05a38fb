WITH names AS (SELECT DISTINCT country_region AS n FROM daily_reports)
SELECT k.n AS key, m.n AS name
FROM names k JOIN names m ON contains(m.n, k.n)
