SELECT id, 'only_source' AS side, * EXCLUDE (id)
FROM tb_operations_source ANTI JOIN tb_operations_target USING (id)
UNION ALL
SELECT id, 'only_target', * EXCLUDE (id)
FROM tb_operations_target ANTI JOIN tb_operations_source USING (id)
