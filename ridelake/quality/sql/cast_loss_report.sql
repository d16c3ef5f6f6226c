WITH texts AS (
    SELECT 'bus_stop_passenger' AS table_name, column_name, text FROM bus_stop_passenger
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (rte_id, stops_id, stops_ars_no, gton_tnope, gtoff_tnope))
    UNION ALL
    SELECT 'bus_stop_trip_count', column_name, text FROM bus_stop_trip_count
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (dt, crtr_dd))))
    UNION ALL
    SELECT 'bus_dong_passenger', column_name, text FROM bus_dong_passenger
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (dt, crtr_dd))))
    UNION ALL
    SELECT 'bus_route_stop', column_name, text FROM bus_route_stop
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (crtr_id, crtr_seq, lnkg_len, rte_id))
    UNION ALL
    SELECT 'bus_stop', column_name, text FROM bus_stop
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (crtr_id, crtr_no, lat, lot))
    UNION ALL
    SELECT 'bus_route', column_name, text FROM bus_route UNPIVOT INCLUDE NULLS (text FOR column_name IN (dist, rte_id))
), judged AS (
    SELECT table_name, column_name, text, count(*) AS n,
           regexp_matches(column_name, '_id$|_no$|^crtr_seq$|^lnkg_len$') AS is_int,
           text NOTNULL AND if(is_int,
               TRY_CAST(regexp_replace(regexp_extract(text, '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1),
                   '(\d*)\.\d*', '0\1') AS INT) ISNULL,
               TRY_CAST(text AS FLOAT) ISNULL) AS lost
    FROM texts GROUP BY table_name, column_name, text
), numeric_columns AS (
    SELECT feed AS table_name, lower(field) AS column_name FROM declared_fields, unnest(fields) listed(field)
    WHERE regexp_matches(field, '_(ID|SEQ|LEN|TNOPE)$|^(STOPS_ARS_NO|CRTR_NO|LAT|LOT|DIST)$|^BUS_(OPR|PSNG)')
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text ISNULL), 0)::BIGINT AS raw_nulls, sum(if(lost, n, 0))::BIGINT AS lost_values,
       sum(if(is_int AND NOT lost AND regexp_matches(text, '\.\d*[1-9]'), n, 0))::BIGINT AS cut_values,
       first(text ORDER BY n DESC, text) FILTER (lost) AS commonest_lost
FROM numeric_columns LEFT JOIN judged USING (table_name, column_name) GROUP BY ALL
