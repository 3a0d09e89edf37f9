WITH h AS (SELECT DISTINCT * FROM order_history)
SELECT date_trunc('hour', event_ts) AS hour, user_name, count(*) AS changes,
       count(DISTINCT fulfilment_line_id) AS lines,
       count(CASE WHEN loaded_ts > event_ts + INTERVAL 7 DAY THEN 1 END) AS late_rows
FROM h GROUP BY 1, 2
