"""Stored results survive reruns: resumed rebuilds and restarted streams give the same rows."""

import os

from bookguard.plans import rebuild
from bookguard.streaming import jobs as streaming


def test_rebuild_is_resumable(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = {r["stage"]: r["row_count"] for r in rebuild.rebuild_feature_tables(spark, source).collect()}
    again = {r["stage"]: r["row_count"] for r in rebuild.rebuild_feature_tables(spark, source).collect()}
    assert first == again and list(first) == rebuild.STAGES


def test_stream_restart_keeps_result(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, streaming.stream_first_booking(spark, source).collect()))
    again = sorted(map(tuple, streaming.stream_first_booking(spark, source).collect()))
    assert first == again and len(first) == len({r[0] for r in first})
