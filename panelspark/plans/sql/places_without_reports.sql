-- Places for which no line agrees in all the names that the place has.
SELECT uid, country_region, province_state, admin2, combined_key, population FROM places p
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT country_region, province_state, admin2 FROM daily_reports) d
  WHERE trim(d.country_region, ' ') = trim(p.country_region, ' ')
    AND (p.province_state IS NULL OR trim(d.province_state, ' ') = trim(p.province_state, ' '))
    AND (p.admin2 IS NULL OR trim(d.admin2, ' ') = trim(p.admin2, ' ')))
