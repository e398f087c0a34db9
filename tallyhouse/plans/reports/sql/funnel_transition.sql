WITH deposits AS (
    SELECT login, min(operation_date)::DATE AS paid
    FROM tb_operations WHERE operation_type = 'deposit' GROUP BY login
),
orders AS (SELECT login, min(order_close_date)::DATE AS traded FROM tb_orders GROUP BY login)
SELECT country, avg(paid - registration_date::DATE) AS reg_oper_date,
       avg(coalesce(traded - paid, 0)) AS oper_reg_date, count(DISTINCT uid) AS user_count
FROM tb_logins
JOIN tb_users ON uid = user_uid
JOIN deposits USING (login)
LEFT JOIN orders USING (login)
WHERE account_type = 'real' AND length(login) <= 36 AND registration_date >= TIMESTAMP '2020-11-09'
GROUP BY country
ORDER BY user_count DESC
