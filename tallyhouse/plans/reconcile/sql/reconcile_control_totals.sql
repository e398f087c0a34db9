WITH s AS (
    SELECT operation_date::DATE AS day, operation_type, count(*) AS n, sum(amount) AS total
    FROM tb_operations_source GROUP BY ALL
),
t AS (
    SELECT operation_date::DATE AS day, operation_type, count(*) AS n, sum(amount) AS total
    FROM tb_operations_target GROUP BY ALL
)
SELECT coalesce(s.day, t.day) AS day, coalesce(s.operation_type, t.operation_type) AS operation_type,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
       coalesce(s.total, 0)::DECIMAL(28, 6) AS source_total,
       coalesce(t.total, 0)::DECIMAL(28, 6) AS target_total,
       (target_total - source_total)::DECIMAL(28, 6) AS difference,
       source_rows = target_rows AND source_total = target_total AS balanced
FROM s
FULL JOIN t ON s.day IS NOT DISTINCT FROM t.day
           AND s.operation_type IS NOT DISTINCT FROM t.operation_type
