WITH s AS (
    SELECT user_id, sum(if(operation_type = 'deposit', amount, -amount)) AS balance
    FROM tb_operations_source WHERE operation_type IN ('deposit', 'withdrawal') GROUP BY ALL
),
t AS (
    SELECT user_id, sum(if(operation_type = 'deposit', amount, -amount)) AS balance
    FROM tb_operations_target WHERE operation_type IN ('deposit', 'withdrawal') GROUP BY ALL
),
gaps AS (
    SELECT user_id, country, coalesce(s.balance, 0)::DECIMAL(28, 6) AS source_balance,
           coalesce(t.balance, 0)::DECIMAL(28, 6) AS target_balance,
           (target_balance - source_balance)::DECIMAL(28, 6) AS gap
    FROM s FULL JOIN t USING (user_id) LEFT JOIN tb_users ON uid = user_id
)
SELECT row_number() OVER (ORDER BY abs(gap) DESC, user_id)::INTEGER AS position, *
FROM gaps
WHERE user_id IS NOT NULL AND gap <> 0
QUALIFY position <= 100
