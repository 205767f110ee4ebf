-- Usable feature-store rows with the rule label at 10000 and the feature array.
SELECT window_start, window_end, user_id,
       CAST(CASE WHEN total_spend > 10000 THEN 1 ELSE 0 END AS INTEGER) AS label,
       [total_spend, CAST(transaction_count AS DOUBLE), avg_amount] AS features
FROM feature_store
WHERE total_spend IS NOT NULL AND NOT isnan(total_spend)
  AND transaction_count IS NOT NULL
  AND avg_amount IS NOT NULL AND NOT isnan(avg_amount)
