WITH days AS (
    SELECT user_id, operation_date::DATE AS day,
           coalesce(sum(if(operation_type = 'deposit', amount, -amount)), 0) AS net
    FROM ods_operations
    WHERE operation_type IN ('deposit', 'withdrawal')
      AND user_id IS NOT NULL AND operation_date IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, day, net::DECIMAL(28, 6) AS net_amount,
       sum(net) OVER (PARTITION BY user_id ORDER BY day)::DECIMAL(28, 6) AS balance
FROM days
