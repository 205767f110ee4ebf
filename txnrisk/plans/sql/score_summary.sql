-- Scored feature-store rows (model 1) and how many were predicted as fraud.
WITH m AS (SELECT * FROM score_models WHERE model_id = 1),
s AS (
    SELECT (SELECT threshold FROM m) AS threshold,
           (SELECT weights[1] FROM m) * f.total_spend + (SELECT weights[2] FROM m) * f.transaction_count + (SELECT weights[3] FROM m) * f.avg_amount + (SELECT intercept FROM m) AS z
    FROM feature_store f
    WHERE f.total_spend IS NOT NULL AND NOT isnan(f.total_spend)
      AND f.transaction_count IS NOT NULL
      AND f.avg_amount IS NOT NULL AND NOT isnan(f.avg_amount)
)
SELECT count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE (CASE WHEN z < -700 THEN 0.0 ELSE 1.0 / (1.0 + exp(-z)) END) > threshold)::BIGINT AS fraud_count
FROM s
