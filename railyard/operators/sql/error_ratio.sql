-- Share of server-error requests over five-minute windows.
WITH d AS ({counter_increase})
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, sum(delta) AS requests,
    coalesce(sum(delta) FILTER (WHERE regexp_full_match(status, '5..')), 0.0) AS errors,
    coalesce(sum(delta) FILTER (WHERE regexp_full_match(status, '5..')), 0.0) / greatest(sum(delta), 1e-9) AS error_ratio
FROM d WHERE metric = 'http_requests_total' GROUP BY ALL
