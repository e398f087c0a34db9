SELECT id,
       CASE WHEN t.id IS NULL THEN 'only_source'
            WHEN s.id IS NULL THEN 'only_target'
            WHEN s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date
                 OR s.amount <> t.amount OR coalesce(s.amount, t.amount) IS NULL THEN 'rejected'
            ELSE 'clean' END AS status,
       s.load_dttm AS source_load_dttm, t.load_dttm AS target_load_dttm
FROM tb_operations_source s
FULL JOIN tb_operations_target t USING (id)
WHERE greatest(s.load_dttm, t.load_dttm) >= TIMESTAMP '2021-02-06 22:00:00'
