WITH centred AS (
    SELECT *, median(boardings) OVER weekday AS usual FROM stop_day_boardings
    WINDOW weekday AS (PARTITION BY stop_id, dayofweek(service_day)) QUALIFY count(*) OVER weekday >= 6
)
SELECT *, median(abs(boardings - usual)) OVER (PARTITION BY stop_id, dayofweek(service_day)) AS spread,
       if(boardings > usual, 'high', 'low') AS direction
FROM centred QUALIFY abs(boardings - usual) > 6 * greatest(spread, 1)
