SELECT * FROM ods_operations
UNION ALL
SELECT s.* REPLACE (TIMESTAMP '2021-02-07' AS load_dttm)
FROM tb_operations_source s
JOIN tb_operations_target t USING (id)
ANTI JOIN ods_operations USING (id)
WHERE coalesce(s.amount, t.amount) IS NOT NULL
  AND (s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date
       OR s.amount <> t.amount) IS NOT TRUE
