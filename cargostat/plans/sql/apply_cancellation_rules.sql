WITH lines AS (
  SELECT *, timezone('UTC', timezone('America/Los_Angeles', promise_ts)) AS promise_utc FROM order_lines
), hist AS (
  SELECT DISTINCT * FROM order_history
), log AS (
  SELECT fulfilment_line_id, CAST(NULL AS BIGINT) AS history_id, order_number, 'CREATE' AS event_kind,
         created_ts AS event_ts, request_ts, promise_utc AS promise_ts, ordered_qty, CAST(NULL AS VARCHAR) AS reason_code,
         source_id AS line_source_id, request_ts AS cur_request, promise_utc AS cur_promise, 0 AS k
  FROM lines
  UNION ALL
  SELECT l.fulfilment_line_id, h.history_id, l.order_number, 'UPDATE', h.event_ts, h.request_ts, h.promise_ts,
         h.ordered_qty, h.reason_code, l.source_id, l.request_ts, l.promise_utc, 1
  FROM lines l JOIN hist h
    ON (l.source_id = 120 AND h.line_key = l.line_key) OR (l.source_id <> 120 AND h.fulfilment_line_id = l.fulfilment_line_id)
), w AS (
  SELECT *,
    row_number() OVER lw AS event_seq, count(*) OVER (PARTITION BY fulfilment_line_id) AS n,
    lag(ordered_qty) OVER lw AS prev_qty, lag(request_ts) OVER lw AS prev_request, lag(promise_ts) OVER lw AS prev_promise,
    lag(event_kind) OVER lw AS prev_kind, lead(request_ts) OVER lw AS next_request, lead(promise_ts) OVER lw AS next_promise,
    nth_value(request_ts, 2) OVER (PARTITION BY fulfilment_line_id ORDER BY event_ts, k, history_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS second_request
  FROM log WINDOW lw AS (PARTITION BY fulfilment_line_id ORDER BY event_ts, k, history_id)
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
), eff AS (
  SELECT *,
    CASE WHEN event_kind = 'UPDATE' AND (
           coalesce(CAST(timezone('America/Los_Angeles', timezone('UTC', n_request)) AS DATE) <> CAST(timezone('America/Los_Angeles', timezone('UTC', CASE WHEN latest_flag = 'Y' THEN cur_request ELSE request_ts END)) AS DATE), false)
        OR coalesce(CAST(timezone('America/Los_Angeles', timezone('UTC', n_promise)) AS DATE) <> CAST(timezone('America/Los_Angeles', timezone('UTC', CASE WHEN latest_flag = 'Y' THEN cur_promise ELSE promise_ts END)) AS DATE), false))
         THEN reason_code END AS effective_reason
  FROM ft
), firsts AS (
  SELECT order_number, effective_reason AS order_first_reason FROM (
    SELECT order_number, effective_reason,
           row_number() OVER (PARTITION BY order_number ORDER BY event_ts, fulfilment_line_id, k, history_id) AS rn
    FROM eff WHERE effective_reason IS NOT NULL) WHERE rn = 1
), lastreason AS (
  SELECT fulfilment_line_id, upper(trim(reason_code)) AS last_reason FROM (
    SELECT *, row_number() OVER (PARTITION BY fulfilment_line_id ORDER BY event_ts DESC, k DESC, history_id DESC) AS rn
    FROM log WHERE event_kind = 'UPDATE' AND reason_code IS NOT NULL) WHERE rn = 1
), perlog AS (
  SELECT fulfilment_line_id, original_request_ts, original_qty AS latest_original_qty FROM nb WHERE latest_flag = 'Y'
), sites AS (
  SELECT *,
    CASE WHEN buffer_minutes_text IS NULL OR buffer_minutes_text IN ('-', 'Unspecified') THEN 60
         WHEN regexp_matches(trim(buffer_minutes_text), '^[+-]?[0-9]+$') THEN CAST(trim(buffer_minutes_text) AS INTEGER)
    END AS buffer_minutes,
    CASE WHEN lead_days_text IS NULL THEN 60 WHEN lead_days_text IN ('-', 'Unspecified') THEN 7
         WHEN regexp_matches(trim(lead_days_text), '^[+-]?[0-9]+$') THEN CAST(trim(lead_days_text) AS INTEGER)
    END AS contract_lead_days
  FROM customer_sites
), corr AS (
  SELECT delivery_id, arrival_ts AS fix_arrival_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY entered_ts DESC, fix_id DESC) AS rn
    FROM arrival_fixes WHERE arrival_ts IS NOT NULL) WHERE rn = 1
), l1 AS (
  SELECT l.*, s.customer_name, s.country AS site_country, s.region AS site_region, s.time_zone AS site_zone,
         s.direct_store_flag, s.channel, s.buffer_minutes, s.contract_lead_days,
         p.time_zone AS plant_zone, p.plant_name,
         pr.to_bottle, pr.to_pack24, pr.to_pallet, pr.pack_factor_text, pr.item_code AS product_found,
         h.status AS header_status,
         coalesce(c.fix_arrival_ts, least(l.arrival_web_ts, l.arrival_edi_ts)) AS arrival_ts,
         pl.original_request_ts, pl.latest_original_qty, f.order_first_reason, lr.last_reason,
         coalesce(starts_with(upper(trim(s.customer_name)), 'KESTREL'), false) AS grace,
         coalesce(starts_with(upper(trim(s.customer_name)), 'BROOKFIELD'), false) AS override,
         (coalesce(upper(trim(l.load_type)) = 'CUSTOMER PICKUP', false)
          OR coalesce(upper(trim(l.carrier_name)) = 'REDTAIL EXPRESS', false)) AS pickup_simple,
         (coalesce(upper(trim(l.load_type)) = 'CUSTOMER PICKUP', false)
          OR coalesce(upper(trim(l.carrier_name)) = 'REDTAIL EXPRESS', false)
          OR coalesce(upper(trim(l.carrier_name)) = 'LAKESIDE CARRIERS'
                      AND starts_with(upper(trim(s.customer_name)), 'ALDER'), false)) AS pickup,
         CASE WHEN l.early_delivery_ts IS NOT NULL AND l.late_delivery_ts IS NOT NULL
                   AND l.early_delivery_ts <> l.late_delivery_ts THEN l.late_delivery_ts END AS window_end_ts
  FROM lines l
  LEFT JOIN sites s ON l.ship_to_site = s.site_code
  LEFT JOIN plants p ON l.plant_code = p.plant_code
  LEFT JOIN products pr ON l.item_code = pr.item_code
  LEFT JOIN order_headers h ON l.header_id = h.header_id
  LEFT JOIN corr c ON l.delivery_id = c.delivery_id
  JOIN perlog pl ON pl.fulfilment_line_id = l.fulfilment_line_id
  LEFT JOIN firsts f ON f.order_number = l.order_number
  LEFT JOIN lastreason lr ON lr.fulfilment_line_id = l.fulfilment_line_id
), l2 AS (
  SELECT *,
    CASE WHEN override THEN
           CASE WHEN upper(trim(order_first_reason)) IN ('CUST_REQUEST', 'CUST_APPT_CHANGE', 'CUST_PO_CHANGE')
                THEN request_ts ELSE original_request_ts END
         ELSE promise_utc END AS final_promise_ts,
    CASE WHEN site_country = 'US' AND (plant_zone IS NULL OR plant_zone NOT IN ('-', 'Unspecified', 'NA', 'UNKNOWN', 'NULL', ''))
           AND (site_zone IS NULL OR site_zone NOT IN ('-', 'Unspecified', 'NA', 'UNKNOWN', 'NULL', '')) AND coalesce(plant_zone, 'UTC') <> coalesce(site_zone, 'UTC')
         THEN timezone(coalesce(site_zone, 'UTC'), timezone(coalesce(plant_zone, 'UTC'), pickup_appt_ts))
         ELSE pickup_appt_ts END AS pickup_local_ts,
    CASE WHEN grace THEN coalesce(pickup_appt_ts, ship_confirm_ts, feed_ship_ts)
         WHEN pickup THEN least(pickup_appt_ts, ship_confirm_ts, feed_ship_ts)
         ELSE least(arrival_ts, ship_confirm_ts, feed_ship_ts) END AS delivered_ts,
    CASE WHEN pickup THEN request_ts
         WHEN window_end_ts IS NOT NULL AND (delivery_appt_ts IS NULL OR window_end_ts > delivery_appt_ts) THEN window_end_ts
         WHEN delivery_appt_ts IS NOT NULL THEN delivery_appt_ts + to_minutes(coalesce(buffer_minutes, 60)) END AS deadline_ts,
    CASE WHEN pack_factor_text IS NULL THEN NULL WHEN pack_factor_text IN ('-', 'Unspecified') THEN 0.0
         WHEN regexp_matches(trim(pack_factor_text), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
           THEN CAST(trim(pack_factor_text) AS DOUBLE) END AS pack_factor,
    CASE WHEN site_zone IS NOT NULL AND site_zone NOT IN ('-', 'Unspecified', 'NA', 'UNKNOWN', 'NULL', '') THEN timezone(site_zone, timezone('UTC', created_ts))
         ELSE created_ts END AS created_customer_ts,
    (coalesce(upper(trim(line_status)) IN ('CANCELLED', 'CANCELED'), false)) AS line_cancelled
  FROM l1
), l3 AS (
  SELECT *,
    CASE WHEN grace THEN CAST(CAST(final_promise_ts AS DATE) + CASE dayofweek(CAST(final_promise_ts AS DATE))
                                                              WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS TIMESTAMP)
         ELSE final_promise_ts END AS committed_ts,
    CASE
      WHEN pickup_simple THEN
        CASE WHEN CAST(request_ts AS DATE) > CAST(final_promise_ts AS DATE) THEN '2. Late'
             WHEN pickup_local_ts <= request_ts THEN '1. On-Time' ELSE '2. Late' END
      WHEN arrival_ts IS NULL THEN
        CASE WHEN delivery_appt_ts IS NULL OR CAST(delivery_appt_ts AS DATE) > CAST(final_promise_ts AS DATE) THEN '2. Late'
             ELSE '3. EDI 214 is missing' END
      ELSE
        CASE WHEN CAST(delivery_appt_ts AS DATE) > CAST(final_promise_ts AS DATE) THEN '2. Late'
             WHEN arrival_ts < deadline_ts THEN '1. On-Time' ELSE '2. Late' END
    END AS on_time_status
  FROM l2
), l4 AS (
  SELECT *,
    (coalesce(date_diff('day', CAST(timezone('America/Los_Angeles', timezone('UTC', committed_ts)) AS DATE), CAST(timezone('America/Los_Angeles', timezone('UTC', delivered_ts)) AS DATE)), 0)) AS days_after_commit
  FROM l3
), l5 AS (
  SELECT *,
    CASE WHEN delivered_ts IS NULL THEN '3. Late' WHEN days_after_commit <= 0 THEN '1. CWD'
         WHEN days_after_commit = 1 AND NOT grace THEN '2. CWD + 1' ELSE '3. Late' END AS want_date_status
  FROM l4
), l6 AS (
  SELECT *,
    CAST(CASE WHEN grace THEN
           CASE WHEN want_date_status = '1. CWD' THEN
                  CASE WHEN CAST(delivered_ts AS DATE) <= CAST(final_promise_ts AS DATE) THEN 0
                       WHEN CAST(delivered_ts AS DATE) > CAST(final_promise_ts AS DATE) THEN 1 END
                ELSE date_diff('day', CAST(final_promise_ts AS DATE), CAST(delivered_ts AS DATE)) END
         ELSE date_diff('day', CAST(committed_ts AS DATE), CAST(delivered_ts AS DATE)) END AS INTEGER) AS recovery_days,
    CASE WHEN ordered_qty IS NOT NULL AND shipped_qty IS NOT NULL AND ordered_qty = shipped_qty THEN 'Y' ELSE 'N' END
      AS in_full_flag,
    ordered_qty - shipped_qty AS short_cases,
    (ordered_qty - coalesce(shipped_qty, 0)) * to_pack24 AS short_pack24,
    CASE WHEN coalesce(upper(trim(header_status)) IN ('CANCELLED', 'CANCELED'), true)
           OR coalesce(upper(trim(line_status)) IN ('CANCELLED', 'CANCELED'), true) THEN NULL ELSE load_type END
      AS load_type_out,
    coalesce(upper(trim(line_status)) IN ('CANCELLED', 'CANCELED'), true) AS counts_cancelled
  FROM l5
), weeks AS (
  SELECT * FROM planning_weeks
), lw AS (
  SELECT l6.*, rw.planning_year AS request_year, rw.planning_week AS request_week,
         pw.planning_year AS promise_year, pw.planning_week AS promise_week, pw.week_label AS promise_week_label
  FROM l6
  LEFT JOIN weeks rw ON CAST(l6.original_request_ts AS DATE) BETWEEN rw.start_date AND rw.end_date
  LEFT JOIN weeks pw ON CAST(l6.final_promise_ts AS DATE) BETWEEN pw.start_date AND pw.end_date
), ocount AS (
  SELECT order_number, line_status, count(*) AS c FROM lines WHERE item_code IS NOT NULL GROUP BY 1, 2
), scount AS (
  SELECT shipment_id, line_status, count(*) AS c FROM lines WHERE item_code IS NOT NULL GROUP BY 1, 2
), ominp AS (
  SELECT order_number, min(final_promise_ts) AS order_min_promise_ts FROM l6 GROUP BY 1
), ev AS (
  SELECT e.fulfilment_line_id, e.history_id, e.event_kind, e.latest_flag, e.reason_code, e.effective_reason,
         e.event_ts, e.cur_request, e.original_request_ts AS ev_original_request_ts, e.change_dir, e.change_type,
         x.* EXCLUDE (fulfilment_line_id),
         CASE WHEN e.latest_flag = 'Y' AND x.item_code IS NOT NULL THEN 1.0 / oc.c END AS order_counter,
         CASE WHEN e.latest_flag = 'Y' AND x.item_code IS NOT NULL THEN 1.0 / sc.c END AS shipment_counter,
         om.order_min_promise_ts,
         CAST(greatest(coalesce(date_diff('day', CAST(x.created_customer_ts AS DATE),
              CAST(CASE WHEN e.event_kind = 'CREATE' AND e.latest_flag = 'Y' THEN e.cur_request
                        ELSE e.original_request_ts END AS DATE)), 0), 0) AS INTEGER) AS lead_time_days,
         CASE WHEN e.event_kind = 'UPDATE' AND x.line_cancelled THEN e.reason_code END AS ev_cancel_reason
  FROM (SELECT *,
          CASE WHEN event_kind = 'UPDATE' THEN
            CASE WHEN CAST(promise_to_ts AS DATE) > CAST(promise_from_ts AS DATE) THEN 'Push'
                 WHEN CAST(promise_to_ts AS DATE) < CAST(promise_from_ts AS DATE) THEN 'Pull' END END AS change_dir,
          CASE WHEN event_kind = 'UPDATE' THEN
            CASE WHEN coalesce(CAST(timezone('America/Los_Angeles', timezone('UTC', promise_from_ts)) AS DATE) <> CAST(timezone('America/Los_Angeles', timezone('UTC', promise_to_ts)) AS DATE), false) THEN 'Customer Change'
                 WHEN coalesce(CAST(timezone('America/Los_Angeles', timezone('UTC', request_from_ts)) AS DATE) <> CAST(timezone('America/Los_Angeles', timezone('UTC', request_to_ts)) AS DATE), false) THEN 'Supplier Change' ELSE 'Other' END END AS change_type
        FROM eff) e
  JOIN lw x ON x.fulfilment_line_id = e.fulfilment_line_id
  LEFT JOIN ocount oc ON oc.order_number = x.order_number AND oc.line_status IS NOT DISTINCT FROM x.line_status
  LEFT JOIN scount sc ON sc.shipment_id IS NOT DISTINCT FROM x.shipment_id AND sc.line_status IS NOT DISTINCT FROM x.line_status
  LEFT JOIN ominp om ON om.order_number = x.order_number
)
SELECT fulfilment_line_id, history_id, load_type_out, ev_cancel_reason AS cancel_reason FROM ev
