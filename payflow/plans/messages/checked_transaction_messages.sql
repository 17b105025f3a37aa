-- Every transaction message with its decoded fields; body is null unless it is a JSON object.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) AND starts_with(ltrim(msg_value, E' \t\r\n'), '{')
                THEN msg_value END AS body
    FROM transaction_messages
)
SELECT *,
       body ->> 'id' AS id,
       body ->> 'status' AS status,
       CASE WHEN regexp_full_match(body ->> 'createdAt', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN date_trunc('millisecond', TRY_CAST(body ->> 'createdAt' AS TIMESTAMPTZ))
       END AS created_at,
       CASE WHEN regexp_full_match(body ->> 'settledAt', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
            THEN date_trunc('millisecond', TRY_CAST(body ->> 'settledAt' AS TIMESTAMPTZ))
       END AS settled_at,
       body ->> 'customerId' AS customer_id,
       body ->> 'currency' AS currency,
       CASE WHEN regexp_full_match(body ->> 'amount', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
             AND abs(TRY_CAST(body ->> 'amount' AS DECIMAL(38, 2))) < 100000000
            THEN TRY_CAST(body ->> 'amount' AS DECIMAL(10, 2)) END AS amount
FROM objects
