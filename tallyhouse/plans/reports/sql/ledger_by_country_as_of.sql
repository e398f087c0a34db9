WITH extracts AS (
    SELECT uid, load_dttm, max(country) AS country
    FROM landing_users WHERE load_dttm IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', o.operation_date)::DATE AS month,
       if(e.uid IS NULL, u.country, e.country) AS country,
       count(*) AS operation_count,
       coalesce(sum(amount) FILTER (operation_type = 'deposit'), 0)::DECIMAL(28, 6) AS deposit_total,
       coalesce(sum(amount) FILTER (operation_type = 'withdrawal'), 0)::DECIMAL(28, 6)
           AS withdrawal_total
FROM ods_operations o
ASOF LEFT JOIN extracts e ON e.uid = o.user_id AND o.operation_date >= e.load_dttm
LEFT JOIN tb_users u ON u.uid = o.user_id
WHERE o.operation_date IS NOT NULL
GROUP BY 1, 2
