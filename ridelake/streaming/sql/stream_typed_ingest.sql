SELECT dt, count(*) FILTER (has_required) AS accepted_rows, count(*) FILTER (NOT has_required) AS rejected_rows,
       sum(measure::DOUBLE) FILTER (has_required) AS bus_calls
FROM daily_rows WHERE table_name = 'bus_stop_trip_count' GROUP BY ALL
