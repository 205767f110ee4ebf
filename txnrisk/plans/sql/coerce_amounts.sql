-- Lenient amount conversion: decimal text or NaN/Inf/Infinity (any case, signed) after trimming ASCII white space.
WITH t AS (
    SELECT event_id, amount AS amount_text,
           regexp_replace(amount, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '', 'g') AS s
    FROM raw_txns
)
SELECT event_id, amount_text,
       CASE
           WHEN regexp_full_match(s, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE)
           WHEN regexp_full_match(lower(s), '[+-]?nan') THEN 'NaN'::DOUBLE
           WHEN regexp_full_match(lower(s), '[+]?inf(inity)?') THEN 'Infinity'::DOUBLE
           WHEN regexp_full_match(lower(s), '-inf(inity)?') THEN '-Infinity'::DOUBLE
       END AS amount
FROM t
