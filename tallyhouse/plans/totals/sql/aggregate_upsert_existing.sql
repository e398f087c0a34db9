WITH users AS (
    SELECT user_id, coalesce(max(load_dttm) >= TIMESTAMP '2021-02-06 22:00:00', false) AS refreshed
    FROM ods_operations GROUP BY user_id
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount,
       if(refreshed, TIMESTAMP '2021-02-07', TIMESTAMP '2021-02-06 23:00:00') AS update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM ods_operations)
JOIN users USING (user_id)
GROUP BY 1, 2, 3, 5
