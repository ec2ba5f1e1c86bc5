"""Streams over messages that land in two parts, with a stop in between, equal one run."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from barflow.streaming import bars as stream_bars


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def plain_windows(bars: list[tuple], n: int) -> dict:
    found, bodies = {}, {}
    for minute, body in sorted(bars):
        own = bodies.setdefault(minute.date(), [])
        own.append(body)
        anchor = next((v for v in own[:-4:-1] if v > 1), None)
        if len(own) >= n and anchor:
            found[minute] = (anchor, [v / anchor for v in own[-n:]])
    return found


def test_replayed_bars_change_no_window():
    r = random.Random(4)
    times = [t for day in ("2025-03-03", "2025-03-04") for t in pd.date_range(f"{day} 09:15", periods=40, freq="min")]
    bars = [(t, r.uniform(-3, 3)) for t in times]
    held, found = stream_bars.SessionWindow(10), {}
    for at in range(0, len(bars), 7):
        for minute, body in bars[max(0, at - 5):at + 7]:  # five bars come again each time
            if window := held.add(minute, body):
                assert minute not in found
                found[minute] = window
        held = stream_bars.SessionWindow(10, 1.0, held.session, list(held.bodies), list(held.bodies.values()))  # a restart
    assert found == plain_windows(bars, 10) and found
    assert held.add(times[3], 9.0) is None and len(held.bodies) == 10  # of an earlier session
