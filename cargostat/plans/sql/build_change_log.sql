WITH lines AS (
  SELECT *, timezone('UTC', timezone('America/Los_Angeles', promise_ts)) AS promise_utc FROM order_lines
), hist AS (
  SELECT DISTINCT * FROM order_history
), log AS (
  SELECT fulfilment_line_id, CAST(NULL AS BIGINT) AS history_id, line_key, order_number, source_id,
         'CREATE' AS event_kind, created_ts AS event_ts, request_ts, promise_utc AS promise_ts, ordered_qty,
         CAST(NULL AS VARCHAR) AS reason_code, CAST(NULL AS VARCHAR) AS user_name, 0 AS change_counter,
         source_id AS line_source_id, request_ts AS cur_request, promise_utc AS cur_promise, 0 AS k
  FROM lines
  UNION ALL
  SELECT l.fulfilment_line_id, h.history_id, l.line_key, l.order_number, h.source_id, 'UPDATE', h.event_ts,
         h.request_ts, h.promise_ts, h.ordered_qty, h.reason_code, h.user_name, 1, l.source_id, l.request_ts,
         l.promise_utc, 1
  FROM lines l JOIN hist h
    ON (l.source_id = 120 AND h.line_key = l.line_key) OR (l.source_id <> 120 AND h.fulfilment_line_id = l.fulfilment_line_id)
), w AS (
  SELECT *,
    row_number() OVER lw AS event_seq,
    count(*) OVER (PARTITION BY fulfilment_line_id) AS n,
    lag(ordered_qty) OVER lw AS prev_qty,
    lag(request_ts) OVER lw AS prev_request, lag(promise_ts) OVER lw AS prev_promise, lag(event_kind) OVER lw AS prev_kind,
    lead(request_ts) OVER lw AS next_request, lead(promise_ts) OVER lw AS next_promise,
    lead(event_kind) OVER lw AS next_kind,
    nth_value(request_ts, 2) OVER (PARTITION BY fulfilment_line_id ORDER BY event_ts, k, history_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS second_request
  FROM log
  WINDOW lw AS (PARTITION BY fulfilment_line_id ORDER BY event_ts, k, history_id)
), nb AS (
  SELECT *,
    CASE WHEN event_seq = n THEN 'Y' ELSE 'N' END AS latest_flag,
    CASE WHEN event_seq = 1 THEN ordered_qty ELSE prev_qty END AS original_qty,
    CASE WHEN line_source_id = 120 THEN (CASE WHEN event_seq = n THEN request_ts ELSE next_request END)
         ELSE (CASE WHEN prev_kind IS NULL OR prev_kind = 'CREATE' THEN request_ts ELSE prev_request END) END AS n_request,
    CASE WHEN line_source_id = 120 THEN (CASE WHEN event_seq = n THEN promise_ts ELSE next_promise END)
         ELSE (CASE WHEN prev_kind IS NULL OR prev_kind = 'CREATE' THEN promise_ts ELSE prev_promise END) END AS n_promise,
    CASE WHEN n = 1 THEN request_ts ELSE second_request END AS original_request_ts
  FROM w
), ft AS (
  SELECT *,
    CASE WHEN line_source_id = 120 AND event_kind = 'UPDATE' THEN request_ts ELSE n_request END AS request_from_ts,
    CASE WHEN latest_flag = 'Y' THEN cur_request WHEN line_source_id = 120 THEN n_request ELSE request_ts END AS request_to_ts,
    CASE WHEN event_kind = 'CREATE' THEN n_request WHEN line_source_id = 120 THEN promise_ts ELSE n_promise END
      AS promise_from_ts,
    CASE WHEN event_kind = 'CREATE' THEN n_request WHEN latest_flag = 'Y' THEN cur_promise
         WHEN line_source_id = 120 THEN n_promise ELSE promise_ts END AS promise_to_ts
  FROM nb
)
SELECT fulfilment_line_id, history_id, line_key, order_number, source_id, event_kind, event_ts, request_ts, promise_ts,
       ordered_qty, reason_code, user_name, change_counter
FROM log
