-- 95th percentile latency by handler over five-minute windows from cumulative buckets.
WITH d AS ({counter_increase}), b AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, handler, le, sum(delta) AS c
    FROM d WHERE metric = 'http_request_duration_seconds_bucket' AND le IS NOT NULL GROUP BY ALL
), g AS (
    SELECT window_start, handler, list({'le': le, 'c': c} ORDER BY le) AS bs,
        sum(c) FILTER (WHERE isinf(le)) AS total, max(le) FILTER (WHERE NOT isinf(le)) AS top
    FROM b GROUP BY ALL
), r AS (
    SELECT *, 0.95 * total AS rnk,
        list_position(list_transform(bs, lambda x: x.c >= 0.95 * total), true) AS idx
    FROM g
), p AS (
    SELECT *, CASE WHEN idx > 1 THEN bs[idx - 1].le ELSE 0.0 END AS a,
        CASE WHEN idx > 1 THEN bs[idx - 1].c ELSE 0.0 END AS ca,
        bs[idx].le AS bb, bs[idx].c AS cb
    FROM r
)
SELECT window_start, handler, coalesce(total, 0.0) AS total,
    CASE WHEN total IS NULL OR total <= 0 THEN NULL
         WHEN idx IS NULL OR idx = 0 OR isinf(bb) THEN top
         ELSE a + (bb - a) * (rnk - ca) / (cb - ca) END AS p95_s
FROM p
