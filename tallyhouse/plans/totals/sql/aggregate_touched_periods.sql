WITH marked AS (
    SELECT *, unnest(['DAY', 'MONTH']) AS type,
           coalesce(load_dttm >= TIMESTAMP '2021-02-06 22:00:00', false) AS recent
    FROM ods_operations
    WHERE user_id IS NOT NULL
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       count(*) FILTER (recent) AS recent_rows,
       (sum(amount) FILTER (NOT recent))::DECIMAL(28, 6) AS previous_total,
       sum(amount)::DECIMAL(28, 6) AS total_amount
FROM marked
GROUP BY 1, 2, 3
HAVING bool_or(recent)
