-- Weekly frequency of each service from its added, valid calendar dates.
WITH added AS (
    SELECT service_id, try_strptime(date, '%Y%m%d')::DATE AS d
    FROM feed_calendar_dates
    WHERE exception_type = 1 AND regexp_full_match(date, '[0-9]{8}')
), agg AS (
    SELECT service_id, count(*) AS n, date_diff('day', min(d), max(d)) AS span
    FROM added WHERE d IS NOT NULL GROUP BY service_id
)
SELECT service_id, least(7, round_even(n / greatest(1.0, span / 7.0), 0))::BIGINT AS frequency_per_week
FROM agg
