WITH texts AS (
    SELECT id, unnest(['amount', 'operation_date', 'operation_type', 'user_id']) AS field,
           unnest([s.amount::VARCHAR, strftime(s.operation_date, '%Y-%m-%dT%H:%M:%S.%f'),
                   s.operation_type, s.user_id]) AS source_value,
           unnest([t.amount::VARCHAR, strftime(t.operation_date, '%Y-%m-%dT%H:%M:%S.%f'),
                   t.operation_type, t.user_id]) AS target_value
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
)
SELECT * FROM texts WHERE source_value IS DISTINCT FROM target_value
