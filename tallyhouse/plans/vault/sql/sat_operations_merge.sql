WITH known AS (SELECT login FROM tb_logins WHERE length(login) <= 36),
stored AS (SELECT * FROM tb_operations SEMI JOIN known USING (login)),
delivered AS (
    SELECT * FROM landing_operations SEMI JOIN known USING (login)
    WHERE operation_type IS NOT NULL AND operation_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY login, operation_type, operation_date
        ORDER BY load_dttm DESC NULLS LAST, amount NULLS LAST) = 1
)
SELECT md5(login)::UUID::VARCHAR AS login_hash_key, operation_type, operation_date,
       if(d.login IS NULL, s.amount, d.amount) AS amount,
       if(s.login IS NULL, TIMESTAMP '2021-02-08', TIMESTAMP '2021-02-07') AS load_dttm,
       if(s.login IS NULL OR (d.login IS NOT NULL AND d.amount IS DISTINCT FROM s.amount),
          TIMESTAMP '2021-02-08', TIMESTAMP '2021-02-07') AS update_dttm
FROM stored s
FULL JOIN delivered d USING (login, operation_type, operation_date)
