WITH written AS (
  SELECT country_region AS written, count(*) AS rows,
    trim(regexp_replace(lower(strip_accents(country_region)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS form
  FROM daily_reports GROUP BY 1
),
lookup AS (
  SELECT DISTINCT country_region AS country,
    trim(regexp_replace(lower(strip_accents(country_region)), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS form
  FROM places
),
found AS (
  SELECT w.written, w.rows, l.country, length(l.form) AS size,
    CASE WHEN l.country = w.written THEN 1 WHEN l.form = w.form THEN 2 ELSE 3 END AS rule
  FROM written w LEFT JOIN lookup l
    ON l.country = w.written OR (l.form <> '' AND contains(' ' || w.form || ' ', ' ' || l.form || ' '))
)
SELECT written, country, CASE WHEN country IS NOT NULL THEN ['exact', 'form', 'part'][rule] END AS match, rows
FROM found
QUALIFY row_number() OVER (PARTITION BY written ORDER BY rule, size DESC, country) = 1
