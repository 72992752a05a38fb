SELECT DISTINCT country_region FROM daily_reports
