WITH stored AS (SELECT * FROM tb_users WHERE registration_date IS NOT NULL),
winners AS (
    SELECT * FROM landing_users
    WHERE uid IS NOT NULL AND registration_date IS NOT NULL AND coalesce(length(country), 0) <= 128
    QUALIFY row_number() OVER (
        PARTITION BY uid
        ORDER BY load_dttm DESC NULLS LAST, registration_date DESC, country DESC NULLS LAST) = 1
)
SELECT md5(coalesce(s.uid, w.uid))::UUID::VARCHAR AS user_hash_key,
       coalesce(w.registration_date, s.registration_date) AS registration_date,
       if(w.uid IS NULL, s.country, w.country) AS country,
       if(s.uid IS NULL, TIMESTAMP '2021-02-08', TIMESTAMP '2021-02-07') AS load_dttm,
       if(w.uid IS NULL OR (w.registration_date = s.registration_date
                            AND w.country IS NOT DISTINCT FROM s.country),
          TIMESTAMP '2021-02-07', TIMESTAMP '2021-02-08') AS update_dttm
FROM stored s
FULL JOIN winners w ON w.uid = s.uid
