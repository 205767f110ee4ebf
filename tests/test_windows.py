"""Window partials roll up exactly into coarser windows."""

from __future__ import annotations

import pytest

from helpers import assert_keyed_equal, rows_of
from txnrisk.operators.decode import decode
from txnrisk.operators.windows import features_from_partials, rollup_partials, window_features, window_partials
from txnrisk.sources.tables import read_topic_records


def keyed(df):
    return {(r["window_start"], r["user_id"]): (r["total_spend"], r["transaction_count"], r["avg_amount"]) for r in rows_of(df)}


@pytest.mark.parametrize("coarse,average", [("5 minutes", "non_null"), ("1 day", "non_null"), ("5 minutes", "per_row")])
def test_rollup_of_30s_partials_equals_direct_windows(spark, tables, coarse, average):
    txns = decode(read_topic_records(spark, f"{tables}/txn_messages.parquet"), keep=())
    direct = keyed(window_features(txns, coarse, average=average))
    rolled = keyed(features_from_partials(rollup_partials(window_partials(txns, "30 seconds"), coarse), average))
    assert_keyed_equal(rolled, direct, coarse)
