SELECT count(s.id) AS source_rows, count(t.id) AS target_rows,
       count(*) FILTER (s.id = t.id) AS matched,
       count(*) FILTER (t.id IS NULL) AS only_source,
       count(*) FILTER (s.id IS NULL) AS only_target,
       count(*) FILTER (s.operation_type <> t.operation_type) AS type_breaks,
       count(*) FILTER (s.operation_date <> t.operation_date) AS date_breaks,
       count(*) FILTER (s.amount <> t.amount) AS amount_breaks,
       count(coalesce(s.amount, t.amount)) FILTER (
           s.id = t.id AND (s.operation_type <> t.operation_type
                            OR s.operation_date <> t.operation_date
                            OR s.amount <> t.amount) IS NOT TRUE) AS clean,
       matched - clean AS rejected
FROM tb_operations_source s
FULL JOIN tb_operations_target t USING (id)
