WITH depositors AS (
    SELECT country, uid, sum(amount)::DECIMAL(28, 6) AS deposit_total
    FROM tb_operations
    JOIN tb_logins USING (login)
    JOIN tb_users ON uid = user_uid
    WHERE operation_type = 'deposit' AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY deposit_total DESC, uid)::INTEGER AS position,
       uid, deposit_total,
       deposit_total::DOUBLE / nullif(sum(deposit_total) OVER (PARTITION BY country), 0) AS share
FROM depositors
QUALIFY position <= 10
