WITH observations AS (
    SELECT login, NULL::TIMESTAMP AS seen, user_uid FROM tb_logins
    UNION ALL
    SELECT login, load_dttm, max(user_uid)
    FROM landing_logins
    WHERE load_dttm IS NOT NULL
    GROUP BY ALL
),
handovers AS (
    SELECT * FROM observations
    WHERE user_uid IS NOT NULL AND length(login) <= 36
    WINDOW in_order AS (PARTITION BY login ORDER BY seen NULLS FIRST)
    QUALIFY user_uid IS DISTINCT FROM lag(user_uid) OVER in_order
)
SELECT md5(login)::UUID::VARCHAR AS login_hash_key,
       (row_number() OVER in_order)::INTEGER AS version,
       md5(user_uid)::UUID::VARCHAR AS user_hash_key,
       seen AS valid_from, lead(seen) OVER in_order AS valid_to
FROM handovers
WINDOW in_order AS (PARTITION BY login ORDER BY seen NULLS FIRST)
