SELECT fulfilment_line_id,
       coalesce(CAST(strftime(created_ts, '%Y%m%d') AS BIGINT), -2) AS created_date_key,
       coalesce(CAST(strftime(created_ts, '%H%M%S') AS INTEGER), -2) AS created_time_key,
       coalesce(CAST(strftime(request_ts, '%Y%m%d') AS BIGINT), -2) AS request_date_key,
       coalesce(CAST(strftime(request_ts, '%H%M%S') AS INTEGER), -2) AS request_time_key,
       coalesce(CAST(strftime(promise_ts, '%Y%m%d') AS BIGINT), -2) AS promise_date_key,
       coalesce(CAST(strftime(promise_ts, '%H%M%S') AS INTEGER), -2) AS promise_time_key,
       coalesce(CAST(strftime(ship_confirm_ts, '%Y%m%d') AS BIGINT), -2) AS ship_confirm_date_key,
       coalesce(CAST(strftime(ship_confirm_ts, '%H%M%S') AS INTEGER), -2) AS ship_confirm_time_key
FROM order_lines
