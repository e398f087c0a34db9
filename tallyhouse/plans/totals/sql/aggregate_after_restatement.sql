WITH ledgers AS (
    SELECT *, true AS is_old FROM tb_operations_source
    UNION ALL
    SELECT *, false FROM tb_operations_target
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       CASE WHEN bool_and(is_old) THEN 'delete' WHEN bool_or(is_old) THEN 'update' ELSE 'insert' END
           AS action,
       (sum(amount) FILTER (is_old))::DECIMAL(28, 6) AS old_total,
       (sum(amount) FILTER (NOT is_old))::DECIMAL(28, 6) AS new_total
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM ledgers)
WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING action <> 'update' OR old_total IS DISTINCT FROM new_total
