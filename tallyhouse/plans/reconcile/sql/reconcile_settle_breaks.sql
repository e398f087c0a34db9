WITH judged AS (
    SELECT s.id IS NOT NULL AS in_source, t.id IS NOT NULL AS in_target, s.amount,
           s.id NOT IN (SELECT id FROM ods_operations) AS is_new,
           in_source AND in_target AND coalesce(s.amount, t.amount) IS NOT NULL
               AND (s.operation_type <> t.operation_type OR s.operation_date <> t.operation_date
                    OR s.amount <> t.amount) IS NOT TRUE AS is_clean
    FROM tb_operations_source s FULL JOIN tb_operations_target t ON s.id = t.id
),
passes AS (
    SELECT 1 AS pass_number, count(*) FILTER (is_clean) AS clean,
           count(*) FILTER (in_source AND in_target AND NOT is_clean) AS rejected,
           count(*) FILTER (NOT in_target) AS only_source,
           count(*) FILTER (NOT in_source) AS only_target,
           count(*) FILTER (is_clean AND is_new) AS loaded_rows,
           sum(amount) FILTER (is_clean AND is_new) AS loaded_amount
    FROM judged
    UNION ALL
    SELECT 2, count(amount), count(*) - count(amount), 0, 0,
           count(amount) FILTER (is_new AND NOT is_clean),
           sum(amount) FILTER (is_new AND NOT is_clean)
    FROM judged WHERE in_source
)
SELECT * REPLACE (coalesce(loaded_amount, 0)::DECIMAL(28, 6) AS loaded_amount),
       (SELECT count(*) FROM ods_operations)
           + (sum(loaded_rows) OVER (ORDER BY pass_number))::BIGINT AS store_rows
FROM passes
