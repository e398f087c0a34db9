WITH s AS (
    SELECT user_id, operation_type, operation_date, list(id ORDER BY id) AS ids, sum(amount) AS total
    FROM tb_operations_source ANTI JOIN tb_operations_target USING (id)
    WHERE amount IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT user_id, operation_type, operation_date, list(id ORDER BY id) AS ids, sum(amount) AS total
    FROM tb_operations_target ANTI JOIN tb_operations_source USING (id)
    WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT user_id, operation_type, operation_date, s.ids AS source_ids, t.ids AS target_ids,
       total::DECIMAL(28, 6) AS total_amount
FROM s JOIN t USING (user_id, operation_type, operation_date, total)
WHERE len(s.ids) + len(t.ids) >= 3
