WITH deposits AS (
    SELECT login, operation_date, amount, count(*) OVER so_far AS deposits,
           sum(amount) OVER so_far AS deposited
    FROM tb_operations
    WHERE operation_type = 'deposit'
    WINDOW so_far AS (PARTITION BY login ORDER BY operation_date)
)
SELECT o.login, o.order_close_date, d.operation_date AS deposit_date, d.amount AS deposit_amount,
       coalesce(d.deposits, 0) AS deposit_count,
       coalesce(d.deposited, 0)::DECIMAL(28, 6) AS deposited_total
FROM (SELECT DISTINCT * FROM tb_orders) o
ASOF LEFT JOIN deposits d ON d.login = o.login AND o.order_close_date > d.operation_date
