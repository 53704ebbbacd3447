-- Per UTC day of request time: rows, rows later than 10 minutes, largest delay in seconds.
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS request_date, count(*) AS rows,
       CAST(sum(CASE WHEN (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 > 600 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows, max((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS max_delay_seconds
FROM score_requests GROUP BY 1
