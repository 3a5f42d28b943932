import datetime as dt
import random

import pytest

from tests.conftest import BASE_TS, quote, raw_frame
from tickerlake.operators.lateness import late_arrivals


def plain(ticks):
    """Landing hour -> late ticks, total and largest delay, recomputed ticks; by looking at every pair."""
    first = {}
    for ticker, at, landed in ticks:
        first[ticker, at] = min(landed, first.get((ticker, at), landed))
    hour = {k: v.replace(minute=0, second=0, microsecond=0) for k, v in first.items()}
    late = [k for k in first if any(o[0] == k[0] and o[1] > k[1] and hour[o] < hour[k] for o in first)]
    out = {}
    for h in {hour[k] for k in late}:
        own = [k for k in late if hour[k] == h]
        delays = [(first[k] - k[1]).total_seconds() for k in own]
        changed = set()
        for ticker in {t for t, _ in own}:
            known = sorted(k for k in first if k[0] == ticker and hour[k] <= h)
            for k in own:
                if k[0] == ticker:
                    at = known.index(k)
                    changed |= {o for o in known[at + 1 : at + 30] if hour[o] < h}
        out[h] = (len(own), pytest.approx(sum(delays) / len(own)), pytest.approx(max(delays)), len(changed))
    return out


@pytest.mark.parametrize("bucket_seconds", [None, 600, 7_200])
def test_equals_brute_force(spark, bucket_seconds):
    rng = random.Random(7)
    ticks = []
    for ticker, count in (("AAPL", 500), ("MSFT", 120), ("ONE", 1)):
        for i in range(count):
            at = BASE_TS + dt.timedelta(seconds=60 * i + rng.randrange(50), microseconds=250_000)
            delay = rng.choice([1, 30, 200]) if rng.random() < 0.8 else rng.randrange(40_000)
            landed = at + dt.timedelta(seconds=delay)
            if i % 97 == 5:
                landed = at - dt.timedelta(seconds=20_000)  # a tick dated in the future
            ticks.append((ticker, at, landed))
            if i % 10 == 0:
                ticks.append((ticker, at, landed + dt.timedelta(hours=rng.randrange(5))))
    rows = [quote(ticker=t, timestamp=at.isoformat(), landed_at=landed) for t, at, landed in ticks]
    frame = raw_frame(spark, [*rows, quote(ticker=None), quote(close=0.0), quote(timestamp="not-a-time")])
    got = {
        r.landing_hour.astimezone(dt.timezone.utc): (r.late_ticks, r.avg_delay_s, r.max_delay_s, r.rows_recomputed)
        for r in late_arrivals(frame, bucket_seconds).collect()
    }
    assert got == plain(ticks) and len(got) > 5


def test_ticks_in_order_and_an_empty_table_give_no_rows(spark):
    rows = [quote(timestamp=(BASE_TS + dt.timedelta(hours=i)).isoformat(), landed_at=BASE_TS + dt.timedelta(hours=i)) for i in range(5)]
    assert late_arrivals(raw_frame(spark, rows)).collect() == []
    assert late_arrivals(raw_frame(spark, [])).collect() == []
