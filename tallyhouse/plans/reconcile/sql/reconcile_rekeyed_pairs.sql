WITH s AS (SELECT * FROM tb_operations_source ANTI JOIN tb_operations_target USING (id)),
t AS (SELECT * FROM tb_operations_target ANTI JOIN tb_operations_source USING (id))
SELECT s.id AS source_id, t.id AS target_id, user_id, amount,
       epoch_us(t.operation_date) - epoch_us(s.operation_date) AS gap_microseconds
FROM s JOIN t USING (user_id, operation_type, amount)
WHERE abs(gap_microseconds) <= 300000000
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY abs(gap_microseconds), t.id) = 1
    AND row_number() OVER (PARTITION BY t.id ORDER BY abs(gap_microseconds), s.id) = 1
