SELECT delivery_id, arrival_ts, fix_id, entered_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_ts DESC, fix_id DESC) AS rn
  FROM arrival_fixes WHERE arrival_ts IS NOT NULL
) WHERE rn = 1
