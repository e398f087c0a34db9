WITH delivered AS (
    SELECT login, operation_type, operation_date, count(*) AS deliveries,
           min(amount) AS delivered_amount
    FROM landing_operations
    WHERE login IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, s.amount AS stored_amount,
       CASE WHEN s.login IS NULL THEN 'new'
            WHEN s.amount IS NOT DISTINCT FROM d.delivered_amount THEN 'same'
            ELSE 'changed' END AS status
FROM delivered d
LEFT JOIN tb_operations s USING (login, operation_type, operation_date)
