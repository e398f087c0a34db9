WITH hub AS (SELECT * FROM tb_logins WHERE length(login) <= 36),
counts AS (
    SELECT 'h_users' AS table_name, count(*) AS loaded, count(*) AS offered FROM tb_users
    UNION ALL
    SELECT 's_users', count(registration_date), count(*) FROM tb_users
    UNION ALL
    SELECT 'h_logins', (SELECT count(*) FROM hub), count(*) FROM tb_logins
    UNION ALL
    SELECT 's_logins', (SELECT count(*) FROM hub), count(*) FROM tb_logins
    UNION ALL
    SELECT 'l_user_login', (SELECT count(*) FROM hub JOIN tb_users ON uid = user_uid), count(*)
    FROM tb_logins
    UNION ALL
    SELECT 's_operations', count(DISTINCT o) FILTER (hub.login IS NOT NULL), count(*)
    FROM tb_operations o LEFT JOIN hub USING (login)
    UNION ALL
    SELECT 's_orders', count(DISTINCT o) FILTER (hub.login IS NOT NULL), count(*)
    FROM tb_orders o LEFT JOIN hub USING (login)
)
SELECT table_name, loaded AS row_count, offered - loaded AS rejected_count FROM counts
