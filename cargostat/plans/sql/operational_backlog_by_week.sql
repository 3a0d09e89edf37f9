WITH x AS (
  SELECT l.*, h.open_flag,
         (upper(trim(l.line_status)) IN ('CANCELLED', 'CANCELED')
          OR h.cancelled_flag = 'Y') AS cancelled
  FROM order_lines l LEFT JOIN order_headers h ON l.header_id = h.header_id
), b AS (
  SELECT * FROM x WHERE open_flag = 'Y' AND NOT cancelled AND ordered_qty > 0 AND shippable_flag = 'Y'
)
SELECT b.plant_code, w.planning_year, w.planning_week, count(*) AS backlog_lines, sum(b.ordered_qty) AS backlog_qty,
       sum(coalesce(b.ordered_qty, 0) * CAST(b.selling_price AS DOUBLE)) AS backlog_net_amount
FROM b LEFT JOIN planning_weeks w ON CAST(b.request_ts AS DATE) BETWEEN w.start_date AND w.end_date
GROUP BY 1, 2, 3
