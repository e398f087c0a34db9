WITH candidates AS (
    SELECT o.login, o.operation_type, o.operation_date, o.amount,
           rank() OVER (PARTITION BY o.login ORDER BY o.operation_date) AS place
    FROM landing_operations o
    JOIN tb_logins l ON l.login = o.login AND l.account_type = 'real'
    JOIN tb_users u ON u.uid = l.user_uid AND o.operation_date > u.registration_date
    WHERE length(o.login) <= 36 AND length(o.operation_type) <= 36
)
SELECT login, operation_type, operation_date, min(amount) AS amount
FROM candidates
WHERE login IN (SELECT login FROM candidates WHERE place = 1 AND operation_type = 'deposit')
GROUP BY ALL
