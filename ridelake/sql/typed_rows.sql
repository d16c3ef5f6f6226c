-- The feeds with their types. An int is the whole part of plain decimal text; other text is null.

typed_passengers AS (
    SELECT use_ymd AS base_ymd, rte_id, rte_nm AS rte_nm_detail, stops_id AS stop_id, stops_ars_no AS stop_no,
           sbwy_stns_nm AS stops_nm_detail, gton_tnope, gtoff_tnope, rte_no AS rte_nm, dt
    FROM (
        SELECT dt, use_ymd, rte_nm, rte_no, sbwy_stns_nm, TRY_CAST(COLUMNS('_tnope$') AS FLOAT),
               TRY_CAST(regexp_replace(regexp_extract(COLUMNS('^(rte_id|stops_id|stops_ars_no)$'),
                   '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
        FROM bus_stop_passenger
    )
)

typed_trips AS (
    SELECT crtr_dd AS base_ymd, rte_id, stops_id AS stop_id, COLUMNS('^bus_opr'), stops_seq AS stop_seq, dt
    FROM (
        SELECT dt, crtr_dd, TRY_CAST(COLUMNS('^(bus_opr|stops_seq)') AS FLOAT),
               TRY_CAST(regexp_replace(regexp_extract(COLUMNS('_id$'),
                   '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
        FROM bus_stop_trip_count
    )
)

typed_area_boardings AS (
    SELECT crtr_dd AS base_ymd, COLUMNS('^bus_psng'),
           coalesce(MAP {11060810: 11060920, 11160640: 11160751, 11160720: 11160761}[dong_id], dong_id) AS dong_id, dt
    FROM (
        SELECT dt, crtr_dd, TRY_CAST(COLUMNS('^bus_psng') AS FLOAT),
               TRY_CAST(regexp_replace(regexp_extract(COLUMNS('_id$'),
                   '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
        FROM bus_dong_passenger
    )
)

typed_route_stops AS (
    SELECT lnkg_len, rte_id, crtr_id AS stop_id, crtr_seq AS stop_seq, dt
    FROM (
        SELECT dt, TRY_CAST(regexp_replace(regexp_extract(COLUMNS(* EXCLUDE dt),
                   '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
        FROM bus_route_stop
    )
)

typed_stops AS (
    SELECT lat, lot, crtr_id AS stop_id, crtr_nm AS stop_nm, crtr_type AS stop_type, crtr_no AS stop_no, arr_info, dt
    FROM (
        SELECT dt, crtr_nm, crtr_type, trim(bus_arvl_info_guidem_instl, ' ') AS arr_info,
               TRY_CAST(COLUMNS('^(lat|lot)$') AS FLOAT),
               TRY_CAST(regexp_replace(regexp_extract(COLUMNS('^crtr_(id|no)$'),
                   '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
        FROM bus_stop
    )
)

typed_routes AS (
    SELECT TRY_CAST(dist AS FLOAT) AS dist,
           TRY_CAST(regexp_replace(regexp_extract(rte_id,
               '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT) AS rte_id,
           rte_nm, rte_type, dt
    FROM bus_route
)

typed_boundaries AS (
    SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_extract(dong_id,
               '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT) AS dong_id),
           dong_boundary.dong_id AS raw_dong_id
    FROM dong_boundary
)

daily_rows AS (
    SELECT 'bus_stop_passenger' AS table_name, dt, base_ymd, rte_id, stop_id AS id, gton_tnope AS measure,
           base_ymd NOTNULL AND rte_id NOTNULL AND stop_id NOTNULL AS has_required
    FROM typed_passengers
    UNION ALL
    SELECT 'bus_stop_trip_count', dt, base_ymd, rte_id, stop_id, bus_opr,
           base_ymd NOTNULL AND rte_id NOTNULL AND stop_id NOTNULL
    FROM typed_trips
    UNION ALL
    SELECT 'bus_dong_passenger', dt, base_ymd, NULL, dong_id, bus_psng, base_ymd NOTNULL AND dong_id NOTNULL
    FROM typed_area_boardings
)

master_rows AS (
    SELECT 'bus_route_stop' AS table_name, dt, rte_id, stop_id AS id, lnkg_len::DOUBLE AS measure FROM typed_route_stops
    UNION ALL
    SELECT 'bus_stop', dt, NULL, stop_id, lat FROM typed_stops
    UNION ALL
    SELECT 'bus_route', dt, rte_id, rte_id, dist FROM typed_routes
)

matched_routes AS (
    SELECT r.*, v.rte_id AS passenger_rte_id, v.rte_nm_detail
    FROM typed_routes r
    LEFT JOIN (SELECT dt, rte_nm, rte_id, rte_nm_detail FROM typed_passengers GROUP BY ALL) v USING (dt, rte_nm)
    WHERE r.dt IN (SELECT dt FROM bus_stop_passenger)
)
