SELECT id, 'insert' AS action, operation_type, operation_date, user_id, amount
FROM tb_operations_source ANTI JOIN tb_operations_target USING (id)
UNION ALL
SELECT id, 'delete', operation_type, operation_date, user_id, amount
FROM tb_operations_target ANTI JOIN tb_operations_source USING (id)
UNION ALL
SELECT id, 'update', s.operation_type, s.operation_date, s.user_id, s.amount
FROM tb_operations_source s JOIN tb_operations_target t USING (id)
WHERE (s.operation_type, s.operation_date, s.user_id, s.amount) IS DISTINCT FROM
      (t.operation_type, t.operation_date, t.user_id, t.amount)
