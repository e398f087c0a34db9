WITH ids AS (
    SELECT id, s.id AS in_source, t.id AS in_target, unnest([1, 2, 3]) AS depth,
           (s.id, s.operation_type, s.operation_date, s.user_id, s.amount) IS DISTINCT FROM
           (t.id, t.operation_type, t.operation_date, t.user_id, t.amount) AS differs
    FROM tb_operations_source s FULL JOIN tb_operations_target t USING (id)
)
SELECT depth, left(id, depth) AS prefix, count(in_source) AS source_rows,
       count(in_target) AS target_rows
FROM ids
GROUP BY 1, 2
HAVING bool_or(differs)
