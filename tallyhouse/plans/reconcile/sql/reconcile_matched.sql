WITH pairs AS (
    SELECT s.*, t.amount AS other_amount, t.operation_date AS other_date,
           t.operation_type AS other_type,
           (least(s.amount, t.amount)::DECIMAL(30, 6) * 1000000)::HUGEINT AS smaller,
           (greatest(s.amount, t.amount)::DECIMAL(30, 6) * 1000000)::HUGEINT AS larger
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
)
SELECT id, operation_type, operation_date, user_id, amount,
       CASE WHEN smaller = larger THEN 0
            WHEN larger <> 0
            THEN sign(larger) * ((2000000 * (larger - smaller) + abs(larger)) // (2 * abs(larger)))
       END::DECIMAL(33, 0) * 0.0001 AS tolerance,
       '{' || concat_ws(',',
           if(amount <> other_amount, '"amount":[' || amount || ',' || other_amount || ']', NULL),
           if(operation_date <> other_date,
              '"operation_date":' || to_json([strftime(operation_date, '%Y-%m-%dT%H:%M:%S.%f'),
                                              strftime(other_date, '%Y-%m-%dT%H:%M:%S.%f')]), NULL),
           if(operation_type <> other_type,
              '"operation_type":' || to_json([operation_type, other_type]), NULL)) || '}' AS diff,
       TIMESTAMP '2021-02-07' AS load_dttm
FROM pairs
