SELECT province_state, uid, last_update,
  round(lat * 2e7) / 2e7 AS latitude, round(long_ * 2e7) / 2e7 AS longitude
FROM state_reports
