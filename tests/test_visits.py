"""Visit detection against a brute-force pass over made-up request times."""

import datetime as dt
import random

from adtide.operators.activity import user_visits
from tests.test_golden import make_log


def brute_force(rows, gap=1800):
    by_user = {}
    for user, t in rows:
        by_user.setdefault(user, []).append(t)
    out = set()
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap:
                out.add((user, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((user, start, prev, n))
    return out


def test_visits_cross_midnight_and_repeat(spark):
    base = dt.datetime(2026, 11, 1, 23, 0, 0)
    offsets = {"hot": [0, 600, 1800, 3000, 3000, 3600 + 1200, 3600 + 2400, 86400 * 2, 86400 * 2 + 1799,
                       86400 * 3 - 60, 86400 * 3 + 1700],
               "cold": [3590, 3600 + 1801]}
    rng = random.Random(3)
    # A hot user with many extra rows spread over four days, some in quick bursts.
    offsets["hot"] += [rng.randrange(0, 86400 * 4) for _ in range(400)]
    rows, log_rows = [], []
    for user, offs in offsets.items():
        for o in offs:
            t = base + dt.timedelta(seconds=o)
            rows.append((user, t))
            log_rows.append({"imei": user, "requestdate": t.strftime("%Y-%m-%d %H:%M:%S"), "sessionid": "s"})
    # Odd rows: no time, a slash date, and no ID at all.
    log_rows += [{"imei": "hot", "requestdate": ""}, {"imei": "hot", "requestdate": "2026/11/02 00:00:00"},
                 {"requestdate": "2026-11-02 00:00:00"}]
    got = {(r.user_id, r.visit_start, r.visit_end, r.events)
           for r in user_visits(make_log(spark, log_rows)).collect()}
    want = {("IM:" + u, s, e, n) for u, s, e, n in brute_force(rows)}
    assert got == want
