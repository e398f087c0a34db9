WITH compared AS (
    SELECT id, o.amount AS stored_amount, s.amount AS source_amount, o.load_dttm AS stored_load_dttm,
           list_where(['amount', 'operation_date', 'operation_type', 'user_id'],
                      [s.amount IS DISTINCT FROM o.amount,
                       s.operation_date IS DISTINCT FROM o.operation_date,
                       s.operation_type IS DISTINCT FROM o.operation_type,
                       s.user_id IS DISTINCT FROM o.user_id]) AS changed_fields
    FROM tb_operations_source s JOIN ods_operations o USING (id)
)
SELECT id, if(len(changed_fields) = 0, 'same', 'changed') AS status, changed_fields,
       stored_amount, source_amount, stored_load_dttm
FROM compared
