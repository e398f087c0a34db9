WITH accounts AS (
    SELECT user_uid AS uid, count(*) FILTER (account_type = 'real') AS reals,
           count(*) FILTER (account_type = 'demo') AS demos
    FROM tb_logins GROUP BY ALL
),
moved AS (
    SELECT user_uid AS uid, count(*) FILTER (operation_type = 'deposit') AS deposits,
           sum(amount) FILTER (operation_type = 'deposit') AS paid_in,
           sum(amount) FILTER (operation_type = 'withdrawal') AS paid_out,
           min(operation_date) FILTER (operation_type = 'deposit') AS first_deposit,
           max(operation_date) AS last_operation
    FROM tb_operations JOIN tb_logins USING (login) GROUP BY ALL
),
traded AS (
    SELECT user_uid AS uid, count(*) AS orders, max(order_close_date) AS last_order
    FROM tb_orders JOIN tb_logins USING (login) GROUP BY ALL
)
SELECT uid, country, registration_date,
       coalesce(reals, 0) AS real_logins, coalesce(demos, 0) AS demo_logins,
       coalesce(deposits, 0) AS deposit_count,
       coalesce(paid_in, 0)::DECIMAL(28, 6) AS deposit_total,
       coalesce(paid_out, 0)::DECIMAL(28, 6) AS withdrawal_total,
       coalesce(orders, 0) AS order_count, first_deposit,
       greatest(last_operation, last_order) AS last_activity
FROM tb_users
LEFT JOIN accounts USING (uid)
LEFT JOIN moved USING (uid)
LEFT JOIN traded USING (uid)
