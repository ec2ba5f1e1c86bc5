"""Bar loads merged batch by batch."""

from __future__ import annotations

from barflow.session import list_names, new_run_path
from barflow.sources import upsert


def test_a_batch_writes_its_sessions_once_and_a_rerun_nothing(spark):
    # made-up loads for the test: the second batch revises one bar and adds a session
    rows = [("A.NS", "2025-03-03 09:15:00", 10.0, "2025-03-03 16:00:00"), ("A.NS", "2025-03-03 09:16:00", 11.0, "2025-03-03 16:00:00"),
            ("A.NS", "2025-03-03 09:15:00", 12.0, "2025-03-04 16:00:00"), ("A.NS", "2025-03-04 09:15:00", 13.0, "2025-03-04 16:00:00"),
            ("A.NS", "2025-03-05 09:15:00", 14.0, "2025-03-05 16:00:00")]
    raw = spark.createDataFrame(rows, "symbol string, at string, p double, loaded string").selectExpr(
        "symbol", "1 interval_min", "cast(at as timestamp_ntz) bar_ts", "p open", "p high", "p low", "p close", "5L volume",
        "cast(loaded as timestamp_ntz) loaded_at")
    root, want = new_run_path(spark, "upsert"), [("03 09:15", 12.0, 2), ("03 09:16", 11.0, 1), ("04 09:15", 13.0, 1), ("05 09:15", 14.0, 1)]

    def merged(loads):
        return sorted((f"{r.ts:%d %H:%M}", r.close, r.versions) for r in upsert.run_upsert(spark, loads, root).collect())

    assert merged(raw.where("loaded_at < '2025-03-05'")) == want[:3]
    assert merged(raw) == want == merged(raw)  # goes on after the last batch, then has nothing to do
    written = {b: [n for n in list_names(f"{root}/table/{b}", spark) if n.startswith("session=")] for b in list_names(f"{root}/table", spark)}
    assert {b: sorted(n) for b, n in written.items()} == {
        "load=2025-03-03": ["session=2025-03-03"], "load=2025-03-04": ["session=2025-03-03", "session=2025-03-04"],
        "load=2025-03-05": ["session=2025-03-05"]}
    assert sorted(list_names(root, spark)) == ["_commits", "table"]  # no other copy of the rows
