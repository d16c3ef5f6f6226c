WITH sliced AS (
    SELECT *, [TRY_CAST(record ->> field AS FLOAT)
               FOR field IN ['BUS_OPR'] || [printf('BUS_OPR_%02d', h) FOR h IN range(24)] || ['STOPS_SEQ']] AS counts
    FROM extract_records WHERE feed = 'bus_stop_trip_count' AND wanted
)
SELECT portal_id, dt, target_ymd AS base_ymd, rte_id, stop_id, counts[1] AS bus_opr,
       counts[2] AS bus_opr_00, counts[3] AS bus_opr_01, counts[4] AS bus_opr_02, counts[5] AS bus_opr_03,
       counts[6] AS bus_opr_04, counts[7] AS bus_opr_05, counts[8] AS bus_opr_06, counts[9] AS bus_opr_07,
       counts[10] AS bus_opr_08, counts[11] AS bus_opr_09, counts[12] AS bus_opr_10, counts[13] AS bus_opr_11,
       counts[14] AS bus_opr_12, counts[15] AS bus_opr_13, counts[16] AS bus_opr_14, counts[17] AS bus_opr_15,
       counts[18] AS bus_opr_16, counts[19] AS bus_opr_17, counts[20] AS bus_opr_18, counts[21] AS bus_opr_19,
       counts[22] AS bus_opr_20, counts[23] AS bus_opr_21, counts[24] AS bus_opr_22, counts[25] AS bus_opr_23,
       counts[26] AS stop_seq
FROM sliced
