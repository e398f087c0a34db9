WITH balances AS (
    SELECT *, sum(CASE operation_type WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount END)
                  OVER (PARTITION BY login ORDER BY operation_date) AS balance
    FROM tb_operations
)
SELECT login, operation_date, amount, balance::DECIMAL(28, 6) AS balance
FROM balances
WHERE operation_type = 'withdrawal' AND balance < 0
