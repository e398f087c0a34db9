WITH flows AS (
    SELECT country, operation_date::DATE AS day,
           coalesce(sum(amount) FILTER (operation_type = 'deposit'), 0) AS paid_in,
           coalesce(sum(amount) FILTER (operation_type = 'withdrawal'), 0) AS paid_out,
           count(DISTINCT uid) AS users
    FROM ods_operations JOIN tb_users ON uid = user_id
    GROUP BY ALL
),
calendar AS (
    SELECT country,
           unnest(generate_series(DATE '2020-12-10', DATE '2021-02-06', INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT country FROM tb_users)
)
SELECT c.country, c.day,
       coalesce(f.paid_in, 0)::DECIMAL(28, 6) AS deposit_total,
       coalesce(f.paid_out, 0)::DECIMAL(28, 6) AS withdrawal_total,
       coalesce(f.users, 0) AS active_users,
       (SELECT coalesce(sum(w.paid_in - w.paid_out), 0) FROM flows w
        WHERE w.country IS NOT DISTINCT FROM c.country AND w.day BETWEEN c.day - 6 AND c.day
       )::DECIMAL(28, 6) AS net_7_days
FROM calendar c
LEFT JOIN flows f ON f.country IS NOT DISTINCT FROM c.country AND f.day = c.day
