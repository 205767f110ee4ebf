-- Row count and mean non-null total_spend of the feature store, 0.0 when there is none.
SELECT count(*)::BIGINT AS row_count, coalesce(avg(total_spend), 0.0) AS avg_total_spend
FROM feature_store
