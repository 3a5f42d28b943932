"""Raw zone, keyed messages and the processed lake."""

import datetime as dt
import os
from tickerlake.sources import messages

UTC = dt.timezone.utc


def test_quarantine_reasons(spark):
    # Message bytes made up for the test, including invalid UTF-8.
    rows = [(1, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'{"ticker": "A"}')),
            (2, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'\xff\xfe{"a": 1}')),
            (3, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'')),
            (4, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'{"ticker": "A"}{"ticker": "B"}')),
            (5, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'{"ticker": "A", "open": tru}')),
            (6, "A", dt.datetime(2026, 1, 5, tzinfo=UTC), bytearray(b'{"ticker": "A", "clo'))]
    msgs = spark.createDataFrame(rows, "seq_no bigint, partition_key string, arrival_ts timestamp, data binary")
    good, bad = messages.quarantine_records(msgs)
    assert [r.seq_no for r in good.collect()] == [1]
    assert {r.seq_no: r.reason for r in bad.collect()} == {
        2: "encoding", 3: "json", 4: "json", 5: "json", 6: "json"}
