-- API responses, the ones that count, their records and the state of each extract.

feed_responses AS (
    SELECT * EXCLUDE envelope,
           coalesce(json_type(envelope -> 'list_total_count') IN ('BIGINT', 'UBIGINT')
               AND json_type(envelope -> 'row') = 'ARRAY'
               AND len([t FOR t IN json_type(envelope, '$.row[*]') IF t IS DISTINCT FROM 'OBJECT']) = 0, false) AS good,
           if(good, TRY_CAST(envelope ->> 'list_total_count' AS BIGINT), NULL) AS announced,
           if(good, json_extract(envelope, '$.row[*]'), NULL) AS items,
           start_index = 1 AND end_index = 1 AS is_probe,
           strftime(dt - 5, '%Y%m%d') AS target_ymd
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.' || api_id) END AS envelope
        FROM api_responses
        JOIN (VALUES
            ('CardBusStatisticsServiceNew', 'bus_stop_passenger', true),
            ('tpssStationRouteTurn', 'bus_stop_trip_count', true),
            ('tpssEmdBus', 'bus_dong_passenger', true),
            ('masterRouteNode', 'bus_route_stop', false),
            ('tbisMasterStation', 'bus_stop', false),
            ('tbisMasterRoute', 'bus_route', false)
        ) feeds(api_id, feed, is_daily) USING (api_id)
    )
)

counting_responses AS (
    FROM feed_responses WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY portal_id, feed, dt, start_index, end_index ORDER BY fetched_at DESC, response_id DESC) = 1
)

extract_states AS (
    SELECT portal_id, feed, dt, r.is_daily, r.target_ymd, count(*) AS responses,
           count(*) FILTER (NOT r.good) AS bad_responses,
           max(c.announced) FILTER (c.is_probe) AS total,
           coalesce(sum(len(c.items)) FILTER (NOT c.is_probe), 0)::BIGINT AS records,
           coalesce(total > 0 AND total = records, false) AS complete
    FROM feed_responses r LEFT JOIN counting_responses c USING (response_id, portal_id, feed, dt)
    GROUP BY portal_id, feed, dt, r.is_daily, r.target_ymd
)

extract_records AS (
    SELECT *, feed <> 'bus_stop_trip_count' OR coalesce((record ->> 'CRTR_DD') = target_ymd, false) AS wanted,
           [TRY_CAST(regexp_replace(regexp_extract(id, '^\s*([+-]?(\d+\.?|\.)\d*)\s*$', 1), '(\d*)\.\d*', '0\1') AS INT)
            FOR id IN json_extract_string(record, ['RTE_ID', 'STOPS_ID', 'DONG_ID', 'CRTR_ID'])] AS ids,
           ids[1] AS rte_id, if(is_daily, ids[2], ids[4]) AS stop_id, ids[3] AS dong_id
    FROM (
        SELECT portal_id, feed, dt, is_daily, target_ymd, response_id,
               start_index + generate_subscripts(items, 1) - 1 AS record_no, unnest(items) AS record
        FROM counting_responses WHERE NOT is_probe
    )
)

declared_fields AS (
    FROM (VALUES
        ('bus_stop_passenger', ['USE_YMD', 'RTE_ID', 'RTE_NO', 'RTE_NM', 'STOPS_ID', 'STOPS_ARS_NO', 'SBWY_STNS_NM',
                                'GTON_TNOPE', 'GTOFF_TNOPE', 'REG_YMD']),
        ('bus_stop_trip_count', ['CRTR_DD', 'RTE_ID', 'STOPS_ID', 'BUS_OPR', 'STOPS_SEQ']
                                || [printf('BUS_OPR_%02d', h) FOR h IN range(24)]),
        ('bus_dong_passenger', ['CRTR_DD', 'DONG_ID', 'BUS_PSNG'] || [printf('BUS_PSNG_%02d', h) FOR h IN range(24)]),
        ('bus_route_stop', ['CRTR_ID', 'CRTR_SEQ', 'LNKG_LEN', 'RTE_ID']),
        ('bus_stop', ['BUS_ARVL_INFO_GUIDEM_INSTL', 'CRTR_ID', 'CRTR_NM', 'CRTR_NO', 'CRTR_TYPE', 'LAT', 'LOT']),
        ('bus_route', ['DIST', 'RTE_ID', 'RTE_NM', 'RTE_TYPE'])
    ) declared(feed, fields)
)
