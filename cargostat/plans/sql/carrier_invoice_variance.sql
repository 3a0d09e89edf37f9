SELECT upper(trim(carrier_name)) AS carrier, date_trunc('month', ship_ts)::DATE AS month, count(*) AS shipments,
       CAST(sum(invoiced_total_spend) AS DECIMAL(38,4)) AS invoiced,
       CAST(sum(estimated_total_spend) AS DECIMAL(38,4)) AS estimated,
       CASE WHEN sum(estimated_total_spend) <> 0
            THEN CAST(sum(invoiced_total_spend) AS DOUBLE) / CAST(sum(estimated_total_spend) AS DOUBLE) - 1 END
         AS variance_ratio
FROM shipments
WHERE invoice_total > 0 AND invoiced_total_spend IS NOT NULL AND estimated_total_spend IS NOT NULL
GROUP BY 1, 2
