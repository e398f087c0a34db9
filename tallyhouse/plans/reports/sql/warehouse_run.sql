WITH depositors AS (
    SELECT uid, country, registration_date, count(*) AS deposits,
           bool_or(account_type = 'real') AS on_real
    FROM tb_operations
    JOIN tb_logins USING (login)
    JOIN tb_users ON uid = user_uid
    WHERE operation_type = 'deposit' AND length(login) <= 36
    GROUP BY ALL
)
SELECT 'funnel_transition' AS report, count(DISTINCT [country]) AS row_count, count(*) AS user_count
FROM depositors
WHERE on_real AND registration_date >= TIMESTAMP '2020-11-09'
UNION ALL
SELECT 'avg_deposit_by_country', count(DISTINCT [country]), count(*)
FROM depositors
WHERE registration_date IS NOT NULL
UNION ALL
SELECT 'first_three_deposits', coalesce(sum(least(deposits, 3)), 0)::BIGINT, count(*)
FROM depositors
