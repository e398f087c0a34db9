WITH store AS (
    SELECT * FROM ods_operations
    UNION ALL
    SELECT s.* REPLACE (TIMESTAMP '2021-02-07' AS load_dttm)
    FROM tb_operations_source s
    JOIN tb_operations_target t USING (id)
    ANTI JOIN ods_operations USING (id)
    WHERE coalesce(s.amount, t.amount) IS NOT NULL
      AND (s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date
           OR s.amount <> t.amount) IS NOT TRUE
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount, TIMESTAMP '2021-02-07' AS update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM store)
WHERE user_id IN (SELECT user_id FROM store WHERE load_dttm >= TIMESTAMP '2021-02-06 22:00:00')
GROUP BY 1, 2, 3
