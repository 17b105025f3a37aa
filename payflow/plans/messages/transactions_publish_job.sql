WITH printed AS (
    SELECT *,
           -- The fewest significant digits that read back equal, as in 1.25e+07.
           list_filter([printf('%.' || places || 'e', amount) FOR places IN range(1, 17)],
                       lambda text: TRY_CAST(text AS DOUBLE) = amount)[1] AS scientific
    FROM transaction_outbox
), records AS (
    SELECT *,
           '{"id":' || coalesce(to_json(id)::VARCHAR, 'null')
           || ',"customerId":' || coalesce(to_json(customer_id)::VARCHAR, 'null')
           || ',"amount":' || CASE
                  WHEN isnan(amount) THEN '"NaN"'
                  WHEN isinf(amount) THEN if(amount > 0, '"Infinity"', '"-Infinity"')
                  WHEN amount = 0 OR (abs(amount) >= 1e-3 AND abs(amount) < 1e7)
                  THEN amount::VARCHAR
                  ELSE regexp_replace(scientific, 'e\+?(-?)0*', 'E\1') END
           || ',"currency":' || coalesce(to_json(currency)::VARCHAR, 'null')
           || ',"status":' || coalesce(to_json(status)::VARCHAR, 'null')
           || ',"createdAt":' || coalesce(regexp_replace(
                  strftime(created_at AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%fZ"'),
                  '(\.000)?000Z', 'Z'), 'null')
           || ',"settledAt":' || coalesce(regexp_replace(
                  strftime(settled_at AT TIME ZONE 'UTC', '"%Y-%m-%dT%H:%M:%S.%fZ"'),
                  '(\.000)?000Z', 'Z'), 'null')
           || '}' AS msg_value
    FROM printed
)
SELECT customer_id AS msg_key,
       row_number() OVER (
           PARTITION BY customer_id
           ORDER BY created_at NULLS LAST, id NULLS LAST, status IS DISTINCT FROM 'Pending',
                    msg_value
       ) AS key_position,
       msg_value
FROM records
