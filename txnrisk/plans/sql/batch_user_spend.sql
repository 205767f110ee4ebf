-- Total valid spend and row count per exact user_id (null is its own group) from raw rows.
WITH t AS (
    SELECT user_id, regexp_replace(amount, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g') AS s
    FROM raw_txns
), c AS (
    SELECT user_id,
           CASE
               WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
               WHEN regexp_full_match(lower(s), '[+-]?nan') THEN 'NaN'::DOUBLE
               WHEN regexp_full_match(lower(s), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
               WHEN regexp_full_match(lower(s), '-inf(inity)?') THEN '-Infinity'::DOUBLE
           END AS amount
    FROM t
)
SELECT user_id, sum(amount) AS total_spend, count(*)::BIGINT AS transaction_count
FROM c
WHERE amount > 0 AND NOT isnan(amount)
GROUP BY user_id
