-- Feature-store rows with label 1 when total_spend is strictly above 10000 (NaN counts as above), else 0.
SELECT window_start, window_end, user_id, total_spend, transaction_count, avg_amount,
       CAST(CASE WHEN total_spend > 10000 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM feature_store
