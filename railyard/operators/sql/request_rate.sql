-- Requests per second by handler over one-minute windows.
WITH d AS ({counter_increase})
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, handler, sum(delta) AS requests, sum(delta) / 60.0 AS rate_per_s
FROM d WHERE metric = 'http_requests_total' GROUP BY ALL
