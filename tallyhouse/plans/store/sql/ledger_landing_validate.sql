WITH checked AS (
    SELECT *,
           if(id SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', lower(id), NULL)
               AS canonical_id,
           CASE WHEN id IS NULL THEN 'null_id'
                WHEN canonical_id IS NULL THEN 'bad_id'
                WHEN user_id NOT SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
                THEN 'bad_user_id' END AS fault
    FROM landing_ledger
)
SELECT * EXCLUDE (fault),
       coalesce(fault, if(count(*) OVER (PARTITION BY canonical_id, fault) > 1,
                          'repeated_id', 'accepted')) AS verdict
FROM checked
