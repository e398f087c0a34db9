SELECT id, user_id, operation_type, amount, operation_date, lag(id) OVER alike AS previous_id,
       epoch_us(operation_date) - epoch_us(lag(operation_date) OVER alike) AS gap_micros
FROM ods_operations
WHERE user_id IS NOT NULL AND operation_type IS NOT NULL AND operation_date IS NOT NULL
  AND amount <> 0
WINDOW alike AS (PARTITION BY user_id, operation_type, amount ORDER BY operation_date, id)
QUALIFY gap_micros <= 24 * 3600 * 1000000::BIGINT
