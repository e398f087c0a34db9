SELECT DISTINCT md5(login)::UUID::VARCHAR AS login_hash_key, order_close_date,
       'raw_data.tb_orders' AS source,
       TIMESTAMP '2021-02-07' AS load_dttm, TIMESTAMP '2021-02-07' AS update_dttm
FROM tb_orders
JOIN tb_logins USING (login)
WHERE length(login) <= 36
