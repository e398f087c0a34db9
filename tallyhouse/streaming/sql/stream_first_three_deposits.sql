SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY operation_date, login)::INTEGER AS dep_number,
       login, operation_date, min(amount) AS amount
FROM landing_operations
JOIN tb_logins USING (login)
JOIN tb_users ON uid = user_uid
WHERE operation_type = 'deposit' AND operation_date IS NOT NULL
GROUP BY uid, login, operation_date
QUALIFY dep_number <= 3
