WITH stated AS (
    SELECT table_name, service_day, coalesce(rte_id, 0) AS rte_id, id, dt, max(measure)::DOUBLE AS amount
    FROM daily_rows JOIN valid_days USING (base_ymd) WHERE has_required GROUP BY ALL
)
SELECT table_name, (now.dt - service_day - 5)::INT AS delay_days,
       count(*) FILTER (was.dt ISNULL) AS new_keys,
       count(was.dt) FILTER (now.amount IS DISTINCT FROM was.amount) AS corrected_keys,
       count(was.dt) FILTER (now.amount IS NOT DISTINCT FROM was.amount) AS repeated_keys,
       sum(coalesce(now.amount, 0) - coalesce(was.amount, 0)) AS net_change
FROM stated now
ASOF LEFT JOIN (SELECT (table_name, service_day, rte_id, id) AS key, dt, amount FROM stated) was
    ON was.key = (table_name, service_day, rte_id, id) AND was.dt < now.dt
GROUP BY ALL
