WITH pairs AS (
    SELECT s.*, t.amount AS target_amount,
           (least(s.amount, t.amount)::DECIMAL(30, 6) * 1000000)::HUGEINT AS smaller,
           (greatest(s.amount, t.amount)::DECIMAL(30, 6) * 1000000)::HUGEINT AS larger
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
    WHERE (s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date) IS NOT TRUE
)
SELECT id, operation_type, operation_date, user_id, amount, target_amount,
       CASE WHEN smaller = larger THEN 0
            WHEN larger <> 0
            THEN sign(larger) * ((2000000 * (larger - smaller) + abs(larger)) // (2 * abs(larger)))
       END::DECIMAL(33, 0) * 0.0001 AS tolerance
FROM pairs
WHERE abs(tolerance) < 0.4
