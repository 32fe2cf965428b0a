-- Cumulative request counters and latency buckets per handler, sampled every 5 seconds.
WITH r AS (
    SELECT DISTINCT ON (request_id) * FROM api_requests ORDER BY request_id
), t AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND AS t FROM r
), inc AS (
    SELECT t, 'http_requests_total' AS metric, handler, status, NULL::DOUBLE AS le, count(*)::DOUBLE AS inc
    FROM t GROUP BY ALL
    UNION ALL
    SELECT t, 'http_request_duration_seconds_bucket', handler, NULL::VARCHAR, b.le,
        count(*) FILTER (WHERE duration_s <= b.le OR isinf(b.le))::DOUBLE
    FROM t, (VALUES (0.05), (0.1), (0.25), (0.5), (1.0), (2.5), ('inf'::DOUBLE)) AS b(le)
    GROUP BY ALL
)
SELECT t AS ts, metric, handler, status, le,
    sum(inc) OVER (PARTITION BY metric, handler, status, le ORDER BY t ROWS UNBOUNDED PRECEDING) AS value
FROM inc WHERE inc > 0
