SELECT last_update,
  CASE
    WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
      THEN try_strptime(last_update, '%m/%d/%Y %H:%M')
    WHEN regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}')
      THEN try_strptime(last_update, '%m/%d/%y %H:%M')
    WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
      THEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S')
    WHEN regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      THEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S')
  END AS parsed,
  CASE
    WHEN try_strptime(last_update, '%m/%d/%Y %H:%M') IS NOT NULL
      AND regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}') THEN 1
    WHEN try_strptime(last_update, '%m/%d/%y %H:%M') IS NOT NULL
      AND regexp_full_match(last_update, '\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}') THEN 2
    WHEN try_strptime(last_update, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
      AND regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN 3
    WHEN try_strptime(last_update, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_full_match(last_update, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 4
  END AS shape,
  count(*) AS rows
FROM daily_reports
GROUP BY last_update
