"""Day-by-day replay equals one build over what had arrived; the streaming refresh equals a full build."""

import os
import tempfile
from marketmart.plans import refresh as R
from marketmart.sources.store import TableStore
from marketmart.streaming import jobs as streams
from tests.conftest import assert_same_rows


def test_stream_refresh_equals_full_build(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.stream_refresh_marts(spark, sf001, out)
    raw = R.RawTables.from_store(spark, TableStore(spark, f"{out}/raw"), TableStore(spark, f"{out}/mart")
                                 .read("name_mapping"))
    want = R.full_refresh(raw, TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    assert got.count() > 0
    assert_same_rows(got, want)
