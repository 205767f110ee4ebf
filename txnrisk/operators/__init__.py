"""DataFrame → DataFrame operators shared by batch and streaming jobs."""

from txnrisk.operators.alerts import flagged_transactions, hourly_dashboard
from txnrisk.operators.decode import decode, quarantine
from txnrisk.operators.labels import label_by_threshold, training_rows, usable_features
from txnrisk.operators.lateness import (
    arrival_report,
    judged_partials,
    kept_features,
    late_cut,
    late_cut_features,
    late_row_count,
)
from txnrisk.operators.scoring import (
    LinearModel,
    load_linear_model,
    prediction_messages,
    prediction_view,
    score,
    score_with,
)
from txnrisk.operators.spend import user_spend
from txnrisk.operators.summaries import feature_summary, score_summary
from txnrisk.operators.windows import features_from_partials, rollup_partials, window_features, window_partials

__all__ = [
    "LinearModel",
    "arrival_report",
    "features_from_partials",
    "judged_partials",
    "kept_features",
    "late_cut",
    "late_cut_features",
    "late_row_count",
    "rollup_partials",
    "window_partials",
    "decode",
    "feature_summary",
    "flagged_transactions",
    "hourly_dashboard",
    "label_by_threshold",
    "load_linear_model",
    "prediction_messages",
    "prediction_view",
    "quarantine",
    "score",
    "score_summary",
    "score_with",
    "training_rows",
    "usable_features",
    "user_spend",
    "window_features",
]
