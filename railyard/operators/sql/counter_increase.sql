-- Restart-aware growth between consecutive samples of each counter series.
WITH s AS (
    SELECT DISTINCT * FROM metric_samples WHERE metric <> 'up'
), l AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, job, instance, handler, status, le ORDER BY ts, value) AS prev FROM s
)
SELECT ts, metric, job, instance, handler, status, le,
    CASE WHEN value < prev THEN value ELSE value - prev END AS delta
FROM l WHERE prev IS NOT NULL
