WITH accounts AS (SELECT * FROM tb_logins WHERE account_type = 'real'),
funded AS (
    SELECT login, user_uid, min(operation_date) AS paid
    FROM accounts JOIN tb_operations USING (login)
    WHERE operation_type = 'deposit'
    GROUP BY ALL
),
trading AS (SELECT user_uid FROM funded JOIN tb_orders USING (login) WHERE order_close_date > paid)
SELECT date_trunc('week', registration_date)::DATE AS registration_week, country,
       count(*) AS registered,
       count(*) FILTER (uid IN (SELECT user_uid FROM accounts)) AS with_real_login,
       count(*) FILTER (uid IN (SELECT user_uid FROM funded)) AS deposited,
       count(*) FILTER (uid IN (SELECT user_uid FROM trading)) AS traded
FROM tb_users
WHERE registration_date IS NOT NULL
GROUP BY 1, 2
