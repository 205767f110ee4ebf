-- Raw rows whose leniently converted amount is a number above zero (NaN excluded; DuckDB orders NaN above all numbers).
WITH t AS (
    SELECT *, regexp_replace(amount, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g') AS s
    FROM raw_txns
), c AS (
    SELECT event_id, user_id,
           CASE
               WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
               WHEN regexp_full_match(lower(s), '[+-]?nan') THEN 'NaN'::DOUBLE
               WHEN regexp_full_match(lower(s), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
               WHEN regexp_full_match(lower(s), '-inf(inity)?') THEN '-Infinity'::DOUBLE
           END AS amount,
           device, location, event_time
    FROM t
)
SELECT * FROM c WHERE amount > 0 AND NOT isnan(amount)
