WITH valid AS (
    SELECT * REPLACE (lower(id) AS id, lower(user_id) AS user_id)
    FROM landing_ledger
    WHERE id SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
      AND coalesce(user_id, id) SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
)
SELECT *, count(*) OVER (PARTITION BY id) AS deliveries
FROM valid
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY load_dttm DESC NULLS LAST, amount DESC NULLS LAST, operation_date DESC NULLS LAST,
             operation_type DESC NULLS LAST, user_id DESC NULLS LAST) = 1
