WITH h AS (
  SELECT DISTINCT history_id, source_id, event_ts, request_ts, promise_ts, ordered_qty,
         CASE WHEN source_id = 120 THEN line_key ELSE CAST(fulfilment_line_id AS VARCHAR) END AS line_id
  FROM order_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY event_ts DESC, history_id DESC) AS rn,
         count(*) OVER (PARTITION BY line_id) AS event_count
  FROM h WHERE line_id IS NOT NULL
)
SELECT line_id, source_id, event_ts AS last_event_ts, request_ts, promise_ts, ordered_qty, event_count
FROM r WHERE rn = 1
