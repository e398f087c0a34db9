WITH pointers AS (
    SELECT 'tb_logins' AS table_name, user_uid AS value, uid IS NOT NULL AS known
    FROM tb_logins LEFT JOIN tb_users ON uid = user_uid
    UNION ALL
    SELECT 'tb_operations', login, l.login IS NOT NULL
    FROM tb_operations LEFT JOIN tb_logins l USING (login)
    UNION ALL
    SELECT 'tb_orders', login, l.login IS NOT NULL
    FROM tb_orders LEFT JOIN tb_logins l USING (login)
    UNION ALL
    SELECT 'ods_operations', user_id, uid IS NOT NULL
    FROM ods_operations LEFT JOIN tb_users ON uid = user_id
)
SELECT table_name, count(known) AS row_count, count(known) - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT known) AS orphan_keys
FROM unnest(['tb_logins', 'tb_operations', 'tb_orders', 'ods_operations']) AS tables(table_name)
LEFT JOIN pointers USING (table_name)
GROUP BY table_name
