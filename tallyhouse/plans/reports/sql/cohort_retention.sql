WITH accounts AS (SELECT * FROM tb_logins WHERE account_type = 'real' AND user_uid IS NOT NULL),
cohorts AS (
    SELECT user_uid, date_trunc('week', min(operation_date))::DATE AS cohort_week
    FROM accounts JOIN tb_operations USING (login)
    WHERE operation_type = 'deposit'
    GROUP BY user_uid
),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_week, ((order_close_date::DATE - cohort_week) // 7)::INTEGER AS week_number,
       count(DISTINCT user_uid) AS active_users, cohort_size
FROM tb_orders
JOIN accounts USING (login)
JOIN cohorts USING (user_uid)
JOIN sizes USING (cohort_week)
WHERE order_close_date >= cohort_week
GROUP BY ALL
