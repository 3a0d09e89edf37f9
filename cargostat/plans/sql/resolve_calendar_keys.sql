WITH fiscal AS (
  SELECT value_date, value_id, CASE WHEN week_id IN (SELECT week_id FROM planning_weeks) THEN week_id END AS known_week
  FROM reference_values WHERE value_type = 'CALENDAR_DAY' AND code_1 = 'FISCAL' AND code_2 = 'N'
  QUALIFY row_number() OVER (PARTITION BY value_date ORDER BY value_id) = 1
)
SELECT l.fulfilment_line_id,
       CASE WHEN l.created_ts IS NULL THEN -2 ELSE coalesce(created.value_id, -1) END AS created_day_key,
       CASE WHEN l.created_ts IS NULL THEN -2 ELSE coalesce(created.known_week, -1) END AS created_week_key,
       CASE WHEN h.ordered_ts IS NULL THEN -2 ELSE coalesce(ordered.value_id, -1) END AS ordered_day_key,
       CASE WHEN h.ordered_ts IS NULL THEN -2 ELSE coalesce(ordered.known_week, -1) END AS ordered_week_key,
       CASE WHEN l.request_ts IS NULL THEN -2 ELSE coalesce(request.value_id, -1) END AS request_day_key,
       CASE WHEN l.request_ts IS NULL THEN -2 ELSE coalesce(request.known_week, -1) END AS request_week_key,
       CASE WHEN l.promise_ts IS NULL THEN -2 ELSE coalesce(promise.value_id, -1) END AS promise_day_key,
       CASE WHEN l.promise_ts IS NULL THEN -2 ELSE coalesce(promise.known_week, -1) END AS promise_week_key,
       CASE WHEN l.ship_confirm_ts IS NULL THEN -2 ELSE coalesce(ship_confirm.value_id, -1) END AS ship_confirm_day_key,
       CASE WHEN l.ship_confirm_ts IS NULL THEN -2 ELSE coalesce(ship_confirm.known_week, -1) END AS ship_confirm_week_key
FROM order_lines l LEFT JOIN order_headers h ON h.header_id = l.header_id
LEFT JOIN fiscal created ON created.value_date = CAST(l.created_ts AS DATE)
LEFT JOIN fiscal ordered ON ordered.value_date = CAST(h.ordered_ts AS DATE)
LEFT JOIN fiscal request ON request.value_date = CAST(l.request_ts AS DATE)
LEFT JOIN fiscal promise ON promise.value_date = CAST(l.promise_ts AS DATE)
LEFT JOIN fiscal ship_confirm ON ship_confirm.value_date = CAST(l.ship_confirm_ts AS DATE)
