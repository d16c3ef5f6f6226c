-- One row per key: the latest delivery of each valid day, and the greatest row of each snapshot.

valid_days AS (
    SELECT base_ymd, try_strptime(base_ymd, '%Y%m%d')::DATE AS service_day
    FROM (
        SELECT use_ymd AS base_ymd FROM bus_stop_passenger
        UNION SELECT crtr_dd FROM bus_stop_trip_count
        UNION SELECT crtr_dd FROM bus_dong_passenger
    )
    WHERE regexp_full_match(base_ymd, '\d{8}') AND base_ymd >= '0001' AND service_day NOTNULL
)

keyed_passengers AS (
    FROM typed_passengers JOIN valid_days USING (base_ymd) WHERE rte_id NOTNULL AND stop_id NOTNULL
)

keyed_trips AS (
    SELECT *, list_value(*COLUMNS('^bus_opr_'))::DOUBLE[] AS hours
    FROM typed_trips JOIN valid_days USING (base_ymd) WHERE rte_id NOTNULL AND stop_id NOTNULL
)

settled_passengers AS (
    FROM keyed_passengers
    QUALIFY row_number() OVER (
        PARTITION BY service_day, rte_id, stop_id
        ORDER BY dt DESC, gton_tnope DESC NULLS LAST, gtoff_tnope DESC NULLS LAST) = 1
)

settled_trips AS (
    FROM keyed_trips
    QUALIFY row_number() OVER (
        PARTITION BY service_day, rte_id, stop_id
        ORDER BY dt DESC, bus_opr DESC NULLS LAST, [coalesce(h, '-inf'::DOUBLE) FOR h IN hours] DESC) = 1
)

settled_area_boardings AS (
    FROM (
        SELECT *, list_value(*COLUMNS('^bus_psng_'))::DOUBLE[] AS hours
        FROM typed_area_boardings JOIN valid_days USING (base_ymd) WHERE dong_id NOTNULL
    )
    QUALIFY row_number() OVER (
        PARTITION BY service_day, dong_id
        ORDER BY dt DESC, bus_psng DESC NULLS LAST, [coalesce(h, '-inf'::DOUBLE) FOR h IN hours] DESC) = 1
)

hourly_calls AS (
    SELECT service_day, rte_id, stop_id, unnest(range(24))::INT AS hour_of_day, unnest(hours) AS calls
    FROM settled_trips
)

hourly_area_boardings AS (
    SELECT service_day, dong_id, unnest(range(24))::INT AS hour_of_day, unnest(hours) AS boarded
    FROM settled_area_boardings
)

stop_day_boardings AS (
    SELECT stop_id, service_day, sum(gton_tnope::DOUBLE) AS boardings
    FROM settled_passengers WHERE gton_tnope NOTNULL GROUP BY ALL
)

settled_route_stops AS (
    FROM typed_route_stops WHERE rte_id NOTNULL AND stop_id NOTNULL AND stop_seq NOTNULL
    QUALIFY row_number() OVER (PARTITION BY dt, rte_id, stop_seq ORDER BY stop_id DESC, lnkg_len DESC NULLS LAST) = 1
)

settled_stops AS (
    FROM typed_stops WHERE stop_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, stop_id
        ORDER BY arr_info DESC NULLS LAST, stop_nm DESC NULLS LAST, stop_no DESC NULLS LAST,
                 stop_type DESC NULLS LAST, lat DESC NULLS LAST, lot DESC NULLS LAST) = 1
)

settled_routes AS (
    FROM typed_routes WHERE rte_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, rte_id ORDER BY dist DESC NULLS LAST, rte_nm DESC NULLS LAST, rte_type DESC NULLS LAST) = 1
)

current_route_stops AS (
    FROM settled_route_stops WHERE dt = (SELECT max(dt) FROM bus_route_stop)
)

current_stops AS (
    SELECT *, lat::DOUBLE AS y, lot::DOUBLE AS x,
           coalesce(abs(lat) <= 90 AND abs(lot) <= 180 AND lat <> 0 AND lot <> 0, false) AS located
    FROM settled_stops WHERE dt = (SELECT max(dt) FROM bus_stop)
)

current_routes AS (
    FROM settled_routes WHERE dt = (SELECT max(dt) FROM bus_route)
)

settled_boundaries AS (
    FROM typed_boundaries WHERE dong_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY dt, dong_id
        ORDER BY dong_nm_detail DESC NULLS LAST, dong_id10 DESC NULLS LAST, sgg DESC NULLS LAST, sido DESC NULLS LAST,
                 sido_nm DESC NULLS LAST, sgg_nm DESC NULLS LAST, geom_type DESC NULLS LAST,
                 coordinates DESC NULLS LAST) = 1
)

current_boundaries AS (
    FROM settled_boundaries WHERE dt = (SELECT max(dt) FROM dong_boundary)
)

current_links AS (
    SELECT rte_id, lag(stop_id) OVER (PARTITION BY rte_id ORDER BY stop_seq) AS from_stop_id,
           stop_id AS to_stop_id, lnkg_len
    FROM current_route_stops QUALIFY from_stop_id <> to_stop_id
)

main_hub AS (
    SELECT stop_id FROM current_route_stops GROUP BY ALL ORDER BY count(DISTINCT rte_id) DESC, stop_id LIMIT 1
)

stop_distances AS (
    SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
           2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.y - a.y) / 2), 2)
               + cos(radians(a.y)) * cos(radians(b.y)) * pow(sin(radians(b.x - a.x) / 2), 2)))) AS distance_m,
           coalesce(a.stop_nm = b.stop_nm, false) AS same_name
    FROM current_stops a JOIN current_stops b ON b.y BETWEEN a.y - 0.01 AND a.y + 0.01
    WHERE a.located AND b.located
)
