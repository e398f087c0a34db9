WITH runs AS (SELECT TIMESTAMP '2021-02-07' - INTERVAL (n) HOUR AS run FROM range(3) AS numbers(n)),
refreshed AS (
    SELECT user_id, max(run) AS update_dttm
    FROM ods_operations JOIN runs ON load_dttm BETWEEN run - INTERVAL 2 HOUR AND run
    GROUP BY user_id
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount, update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM ods_operations)
JOIN refreshed USING (user_id)
WHERE load_dttm IS NULL OR load_dttm <= update_dttm
GROUP BY 1, 2, 3, 5
