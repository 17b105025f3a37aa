-- Every payment message with its decoded fields, and why it is invalid if it is.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) AND starts_with(ltrim(msg_value, E' \t\r\n'), '{')
                THEN msg_value END AS body
    FROM payment_messages
), decoded AS (
    SELECT *,
           body ->> 'paymentId' AS payment_id,
           CASE WHEN regexp_full_match(body ->> 'amount', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(body ->> 'amount' AS DECIMAL(38, 2)) END AS amount,
           body ->> 'customerId' AS customer_id,
           body ->> 'status' AS status,
           CASE WHEN regexp_full_match(body ->> 'settledAt', '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(body ->> 'settledAt' AS TIMESTAMPTZ) END AS settled_at
    FROM objects
)
SELECT * EXCLUDE (body),
       CASE WHEN coalesce(trim(msg_value, E' \t\r\n'), '') = '' THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN NOT list_has_all(['paymentId', 'amount', 'customerId', 'status', 'settledAt'],
                                  json_keys(body)) THEN 'unknown_field'
            WHEN (amount IS NULL AND (body ->> 'amount') IS NOT NULL)
              OR (settled_at IS NULL AND (body ->> 'settledAt') IS NOT NULL)
              OR list_has_any(['OBJECT', 'ARRAY'],
                              json_type(body, ['paymentId', 'customerId', 'status']))
            THEN 'bad_value' END AS reason
FROM decoded
