WITH old_logins AS (SELECT * FROM tb_logins WHERE length(login) <= 36),
all_logins AS (SELECT login FROM old_logins UNION SELECT login FROM landing_logins WHERE length(login) <= 36),
all_users AS (SELECT uid FROM tb_users UNION SELECT uid FROM landing_users),
stored (table_name, key, attributes) AS (
    SELECT 'h_users', [uid], []::VARCHAR[] FROM tb_users
    UNION SELECT 'h_logins', [login], [] FROM old_logins
    UNION SELECT 'l_user_login', [uid, login], [] FROM old_logins JOIN tb_users ON uid = user_uid
    UNION SELECT 's_users', [uid], [registration_date::VARCHAR, country]
          FROM tb_users WHERE registration_date IS NOT NULL
    UNION SELECT 's_logins', [login], [account_type] FROM old_logins
    UNION SELECT 's_operations', [login, operation_type, operation_date::VARCHAR], [amount::VARCHAR]
          FROM tb_operations SEMI JOIN old_logins USING (login)
    UNION SELECT 's_orders', [login, order_close_date::VARCHAR], []
          FROM tb_orders SEMI JOIN old_logins USING (login)
),
delivered AS (
    SELECT 'h_users' AS table_name, [uid] AS key, uid IS NOT NULL AS valid FROM landing_users
    UNION ALL BY NAME
    SELECT 'h_logins' AS table_name, [login] AS key, length(login) <= 36 AS valid FROM landing_logins
    UNION ALL BY NAME
    SELECT 'l_user_login' AS table_name, [user_uid, login] AS key,
           length(login) <= 36 AND user_uid IN (FROM all_users) AS valid
    FROM landing_logins
    UNION ALL BY NAME
    SELECT 's_users' AS table_name, [uid] AS key, [registration_date::VARCHAR, country] AS attributes,
           uid IS NOT NULL AND registration_date IS NOT NULL
               AND coalesce(length(country), 0) <= 128 AS valid,
           load_dttm, registration_date, country AS text
    FROM landing_users
    UNION ALL BY NAME
    SELECT 's_logins' AS table_name, [login] AS key, [account_type] AS attributes,
           length(login) <= 36 AND coalesce(length(account_type), 0) <= 8 AS valid,
           load_dttm, account_type AS text
    FROM landing_logins
    UNION ALL BY NAME
    SELECT 's_operations' AS table_name, [login, operation_type, operation_date::VARCHAR] AS key,
           [amount::VARCHAR] AS attributes,
           list_count(key) = 3 AND login IN (FROM all_logins) AS valid, load_dttm, amount
    FROM landing_operations
    UNION ALL BY NAME
    SELECT 's_orders' AS table_name, [login, order_close_date::VARCHAR] AS key,
           list_count(key) = 2 AND login IN (FROM all_logins) AS valid
    FROM landing_orders
),
winners AS (
    SELECT table_name, key, coalesce(attributes, []) AS attributes FROM delivered WHERE valid
    QUALIFY row_number() OVER (
        PARTITION BY table_name, key
        ORDER BY load_dttm DESC NULLS LAST, registration_date DESC NULLS LAST, text DESC NULLS LAST,
                 amount NULLS LAST) = 1
),
outcomes AS (
    SELECT table_name, CASE WHEN s.key IS NULL THEN 'inserted'
                            WHEN w.key IS NOT NULL AND w.attributes IS DISTINCT FROM s.attributes
                            THEN 'updated' ELSE 'kept' END AS outcome
    FROM stored s FULL JOIN winners w USING (table_name, key)
    UNION ALL SELECT table_name, 'rejected' FROM delivered WHERE valid IS NOT TRUE
    UNION ALL SELECT unnest(['h_users', 'h_logins', 'l_user_login', 's_users', 's_logins',
                             's_operations', 's_orders']), NULL
)
SELECT table_name, count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome <> 'rejected') AS row_count
FROM outcomes
GROUP BY table_name
