SELECT 'landing_users' AS table_name, 'country' AS column_name, 128 AS length_limit,
       max(length(country))::INTEGER AS max_length,
       count(*) FILTER (length(country) > 128) AS over_limit
FROM landing_users
UNION ALL
SELECT 'landing_logins', 'login', 64, max(length(login))::INTEGER, count(*) FILTER (length(login) > 64)
FROM landing_logins
UNION ALL
SELECT 'landing_logins', 'account_type', 8, max(length(account_type))::INTEGER,
       count(*) FILTER (length(account_type) > 8)
FROM landing_logins
UNION ALL
SELECT 'landing_operations', 'login', 36, max(length(login))::INTEGER,
       count(*) FILTER (length(login) > 36)
FROM landing_operations
UNION ALL
SELECT 'landing_operations', 'operation_type', 36, max(length(operation_type))::INTEGER,
       count(*) FILTER (length(operation_type) > 36)
FROM landing_operations
UNION ALL
SELECT 'landing_orders', 'login', 36, max(length(login))::INTEGER, count(*) FILTER (length(login) > 36)
FROM landing_orders
UNION ALL
SELECT 'tb_logins', 'login', 36, max(length(login))::INTEGER, count(*) FILTER (length(login) > 36)
FROM tb_logins
