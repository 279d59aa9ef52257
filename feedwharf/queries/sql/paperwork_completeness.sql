WITH days AS (
    SELECT as_bigint(paperworkbatch_site_key) AS site_key, bus_date::DATE AS reported, count(*) AS batches
    FROM batch_rows WHERE in_newest AND wins AND bus_date BETWEEN '2024-01-01' AND '2024-08-01' GROUP BY ALL
)
SELECT site_key, min(reported) AS first_day, max(reported) AS last_day, count(*)::INTEGER AS reported_days,
    (max(reported) - min(reported) + 1 - count(*))::INTEGER AS missing_days,
    coalesce(max(step) - 1, 0)::INTEGER AS longest_gap, (count(*) FILTER (batches > 1))::INTEGER AS doubled_days
FROM (SELECT *, reported - lag(reported) OVER (PARTITION BY site_key ORDER BY reported) AS step FROM days)
WHERE site_key IS NOT NULL
GROUP BY site_key
