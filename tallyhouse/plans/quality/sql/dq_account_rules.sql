WITH operations AS (
    SELECT *, rank() OVER (PARTITION BY login ORDER BY operation_date) = 1 AS is_first,
           bool_or(operation_type = 'deposit') OVER (PARTITION BY login, operation_date) AS paid
    FROM tb_operations JOIN tb_logins USING (login) LEFT JOIN tb_users ON uid = user_uid
),
funded AS (SELECT login, min(operation_date) AS first_deposit FROM operations WHERE paid GROUP BY ALL),
offences AS (
    SELECT login, 'operation_on_non_real' AS rule, operation_date AS time
    FROM operations WHERE account_type IS DISTINCT FROM 'real'
    UNION ALL
    SELECT login, 'operation_before_registration', operation_date
    FROM operations WHERE operation_date <= registration_date
    UNION ALL
    SELECT login, 'first_operation_not_deposit', operation_date
    FROM operations WHERE is_first AND NOT paid
    UNION ALL
    SELECT login, 'order_before_deposit', order_close_date
    FROM tb_orders JOIN funded USING (login) WHERE order_close_date <= first_deposit
)
SELECT login, rule, count(*) AS violations, min(time) AS first_violation
FROM offences
GROUP BY ALL
