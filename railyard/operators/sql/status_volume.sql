-- Requests by status over five-minute windows.
WITH d AS ({counter_increase})
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, status, sum(delta) AS requests
FROM d WHERE metric = 'http_requests_total' GROUP BY ALL
