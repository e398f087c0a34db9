WITH observations AS (
    SELECT uid, NULL::TIMESTAMP AS seen, country FROM tb_users
    UNION ALL
    SELECT uid, load_dttm, max(country)
    FROM landing_users
    WHERE uid IS NOT NULL AND load_dttm IS NOT NULL
    GROUP BY ALL
),
openers AS (
    SELECT * FROM observations
    WINDOW in_order AS (PARTITION BY uid ORDER BY seen NULLS FIRST)
    QUALIFY row_number() OVER in_order = 1 OR country IS DISTINCT FROM lag(country) OVER in_order
)
SELECT md5(uid)::UUID::VARCHAR AS user_hash_key, (row_number() OVER in_order)::INTEGER AS version,
       country, seen AS valid_from, lead(seen) OVER in_order AS valid_to
FROM openers
WINDOW in_order AS (PARTITION BY uid ORDER BY seen NULLS FIRST)
