WITH fetched AS (
    SELECT portal_id, dt, count(*) FILTER (complete) = 3 AS fetched FROM extract_states WHERE is_daily GROUP BY ALL
), checked AS (
    SELECT portal_id, dt,
           count(DISTINCT feed) = 3
           AND bool_and((record ->> if(feed = 'bus_stop_passenger', 'USE_YMD', 'CRTR_DD')) NOTNULL)
           AND bool_and(if(feed = 'bus_dong_passenger', dong_id NOTNULL, rte_id NOTNULL AND stop_id NOTNULL)) AS passed,
           count(*) FILTER (feed = 'bus_stop_passenger') AS passengers,
           count(*) FILTER (feed = 'bus_stop_trip_count') AS trips,
           count(*) FILTER (feed = 'bus_dong_passenger') AS areas,
           sum(TRY_CAST(record ->> 'GTON_TNOPE' AS FLOAT)::DOUBLE) FILTER (feed = 'bus_stop_passenger') AS boarded
    FROM extract_records WHERE is_daily AND wanted GROUP BY ALL
)
SELECT portal_id, dt,
       CASE WHEN NOT fetched THEN 'fetch_failed' WHEN passed THEN 'published' ELSE 'gate_failed' END AS status,
       if(status = 'published', passengers, 0) AS passenger_rows, if(status = 'published', trips, 0) AS trip_rows,
       if(status = 'published', areas, 0) AS dong_rows, if(status = 'published', boarded, NULL) AS boardings
FROM fetched LEFT JOIN checked USING (portal_id, dt)
