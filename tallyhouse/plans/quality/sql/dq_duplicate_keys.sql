WITH delivered AS (
    SELECT 'landing_users' AS table_name, [uid] AS key,
           [registration_date::VARCHAR, country] AS content
    FROM landing_users
    UNION ALL
    SELECT 'landing_logins', [login], [user_uid, account_type] FROM landing_logins
    UNION ALL
    SELECT 'landing_operations', [login, operation_type, operation_date::VARCHAR], [amount::VARCHAR]
    FROM landing_operations
    UNION ALL
    SELECT 'landing_orders', [login, order_close_date::VARCHAR], [] FROM landing_orders
    UNION ALL
    SELECT 'landing_ledger', [id], [operation_type, operation_date::VARCHAR, user_id, amount::VARCHAR]
    FROM landing_ledger
),
keys AS (
    SELECT table_name, list_count(key) = len(key) AS filled, count(*) AS n,
           count(DISTINCT content) AS variants
    FROM delivered GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (filled) AS distinct_keys,
       count(*) FILTER (filled AND n > 1) AS repeated_keys,
       count(*) FILTER (filled AND variants > 1) AS conflicting_keys
FROM unnest(['landing_users', 'landing_logins', 'landing_operations', 'landing_orders',
             'landing_ledger']) AS tables(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
