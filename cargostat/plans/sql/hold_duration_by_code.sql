SELECT hold_code, count(*) AS holds, count(fulfilment_line_id) AS line_holds,
       count(CASE WHEN hold_start_ts IS NOT NULL AND hold_end_ts IS NOT NULL THEN 1 END) AS closed_holds,
       avg(epoch_us(hold_end_ts) - epoch_us(hold_start_ts)) / 3600000000.0 AS mean_hours,
       max(epoch_us(hold_end_ts) - epoch_us(hold_start_ts)) / 3600000000.0 AS max_hours
FROM order_holds GROUP BY hold_code
