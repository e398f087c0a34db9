SELECT DISTINCT md5(login)::UUID::VARCHAR AS login_hash_key, operation_type, operation_date, amount,
       'raw_data.tb_operations' AS source,
       TIMESTAMP '2021-02-07' AS load_dttm, TIMESTAMP '2021-02-07' AS update_dttm
FROM tb_operations
JOIN tb_logins USING (login)
WHERE length(login) <= 36
