WITH by_stops AS (
    SELECT service_day, dong_id, count(DISTINCT stop_id) AS stops, sum(gton_tnope::DOUBLE) AS stop_boardings
    FROM settled_passengers JOIN stop_areas USING (stop_id) GROUP BY ALL
)
SELECT service_day, dong_id, coalesce(stops, 0) AS stop_count, stop_boardings, bus_psng::DOUBLE AS feed_boardings,
       stop_boardings / nullif(feed_boardings, 0) AS ratio,
       CASE WHEN stops ISNULL THEN 'feed_only' WHEN dt ISNULL THEN 'stops_only' ELSE 'both' END AS found_in
FROM by_stops FULL JOIN settled_area_boardings USING (service_day, dong_id)
