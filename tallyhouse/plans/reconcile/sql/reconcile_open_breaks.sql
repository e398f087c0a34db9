WITH ids AS (
    SELECT if(s.id IS NULL, DATE 'infinity', coalesce(s.load_dttm::DATE, '-infinity')) AS in_source,
           if(t.id IS NULL, DATE 'infinity', coalesce(t.load_dttm::DATE, '-infinity')) AS in_target,
           s.amount AS source_amount, t.amount AS target_amount
    FROM tb_operations_source s FULL JOIN tb_operations_target t USING (id)
),
days AS (SELECT DATE '2020-12-10' + n::INTEGER AS day FROM range(60) AS numbers(n))
SELECT day, count(*) FILTER (in_source <= day) AS only_source,
       count(*) FILTER (in_target <= day) AS only_target,
       coalesce(sum(if(in_source <= day, source_amount, target_amount)), 0)::DECIMAL(28, 6)
           AS open_amount
FROM days
LEFT JOIN ids ON least(in_source, in_target) <= day AND day < greatest(in_source, in_target)
GROUP BY day
