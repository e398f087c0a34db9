WITH deposits AS (SELECT * FROM tb_operations WHERE operation_type = 'deposit')
SELECT DISTINCT o.login, o.order_close_date
FROM landing_orders o
JOIN tb_logins l ON l.login = o.login
WHERE length(o.login) <= 36
  AND o.order_close_date IS NOT NULL
  AND coalesce(
      o.order_close_date > (SELECT min(d.operation_date) FROM deposits d WHERE d.login = o.login),
      true)
