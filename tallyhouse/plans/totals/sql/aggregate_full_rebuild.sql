SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount, TIMESTAMP '2021-02-07' AS update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM ods_operations)
WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
