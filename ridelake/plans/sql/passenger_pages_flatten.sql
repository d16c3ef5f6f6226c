SELECT response_id, record_no, portal_id, dt,
       record ->> 'USE_YMD' AS use_ymd, record ->> 'RTE_ID' AS rte_id, record ->> 'RTE_NO' AS rte_no,
       record ->> 'RTE_NM' AS rte_nm, record ->> 'STOPS_ID' AS stops_id, record ->> 'STOPS_ARS_NO' AS stops_ars_no,
       record ->> 'SBWY_STNS_NM' AS sbwy_stns_nm, record ->> 'GTON_TNOPE' AS gton_tnope,
       record ->> 'GTOFF_TNOPE' AS gtoff_tnope
FROM extract_records WHERE feed = 'bus_stop_passenger'
