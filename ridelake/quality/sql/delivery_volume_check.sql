WITH sizes AS (
    SELECT table_name, dt, count(*) AS row_count FROM daily_rows GROUP BY ALL
    UNION ALL SELECT table_name, dt, count(*) FROM master_rows GROUP BY ALL
), compared AS (
    SELECT *, median(row_count::DOUBLE) OVER (
               PARTITION BY table_name ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows
    FROM sizes
)
SELECT *, CASE WHEN usual_rows ISNULL THEN 'first' WHEN row_count * 1.25 < usual_rows THEN 'low'
               WHEN row_count > usual_rows * 1.25 THEN 'high' ELSE 'usual' END AS status
FROM compared
