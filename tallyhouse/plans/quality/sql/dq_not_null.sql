WITH counted AS (
    SELECT 'landing_users' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM landing_users
    UNION ALL BY NAME
    SELECT 'landing_logins' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM landing_logins
    UNION ALL BY NAME
    SELECT 'landing_operations' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM landing_operations
    UNION ALL BY NAME
    SELECT 'landing_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM landing_orders
    UNION ALL BY NAME
    SELECT 'landing_ledger' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM landing_ledger
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       column_name IN ('uid', 'registration_date', 'login', 'order_close_date', 'id')
           OR (table_name = 'landing_operations' AND column_name LIKE 'operation%') AS required,
       NOT (required AND null_count > 0) AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
