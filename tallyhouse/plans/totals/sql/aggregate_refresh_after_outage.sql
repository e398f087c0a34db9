WITH runs (since, run) AS (
    VALUES (TIMESTAMP '2021-02-06 00:00:00', TIMESTAMP '2021-02-06 12:00:00'),
           (TIMESTAMP '2021-02-06 11:00:00', TIMESTAMP '2021-02-06 13:00:00'),
           (TIMESTAMP '2021-02-06 13:00:00', TIMESTAMP '2021-02-07 00:00:00')
),
refreshed AS (
    SELECT user_id, max(run) AS run
    FROM ods_operations JOIN runs ON load_dttm BETWEEN since AND run
    GROUP BY user_id
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount,
       coalesce(run, TIMESTAMP '2021-02-06') AS update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM ods_operations)
LEFT JOIN refreshed USING (user_id)
WHERE user_id IS NOT NULL AND (load_dttm IS NULL OR load_dttm <= TIMESTAMP '2021-02-07')
GROUP BY 1, 2, 3, 5
