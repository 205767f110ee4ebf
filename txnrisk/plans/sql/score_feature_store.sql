-- Usable feature-store rows scored with fixed model 1: p = 1 / (1 + exp(-(w.x + b))).
WITH m AS (SELECT * FROM score_models WHERE model_id = 1),
f AS (
    SELECT * FROM feature_store
    WHERE total_spend IS NOT NULL AND NOT isnan(total_spend)
      AND transaction_count IS NOT NULL
      AND avg_amount IS NOT NULL AND NOT isnan(avg_amount)
),
s AS (
    SELECT f.*, (SELECT threshold FROM m) AS threshold,
           (SELECT weights[1] FROM m) * f.total_spend + (SELECT weights[2] FROM m) * f.transaction_count + (SELECT weights[3] FROM m) * f.avg_amount + (SELECT intercept FROM m) AS z
    FROM f
),
p AS (
    -- exp(-z) overflows for very negative z, where the probability is 0
    SELECT *, CASE WHEN z < -700 THEN 0.0 ELSE 1.0 / (1.0 + exp(-z)) END AS p FROM s
)
SELECT window_start, window_end, user_id, total_spend, transaction_count, avg_amount,
       CASE WHEN p > threshold THEN 1.0 ELSE 0.0 END AS prediction,
       [1.0 - p, p] AS probability
FROM p
