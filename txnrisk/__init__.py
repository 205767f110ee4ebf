"""Transaction analytics and fraud scoring on Spark.

Composable DataFrame functions shared by batch jobs and Structured
Streaming jobs: decode topic payloads, clean amounts, total spend per user,
build event-time window features, label and train a logistic fraud model,
and score tables or streams.
"""

__version__ = "0.1.0"
