WITH dated AS (
    SELECT operation_date::DATE AS day, amount, load_dttm < day + INTERVAL 72 HOUR AS on_time
    FROM ods_operations
)
SELECT day, count(*) FILTER (on_time) AS on_time_rows,
       coalesce(sum(amount) FILTER (on_time), 0)::DECIMAL(28, 6) AS on_time_amount,
       count(*) FILTER (NOT on_time) AS late_rows,
       coalesce(sum(amount) FILTER (NOT on_time), 0)::DECIMAL(28, 6) AS late_amount
FROM dated
WHERE on_time IS NOT NULL
GROUP BY day
