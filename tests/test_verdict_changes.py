"""Streamed verdict changes against working out each well's history from all its rows."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from stagecheck.plans.land.params import WELL_PAIRS
from stagecheck.streaming.changes import start_change_stream, verdict_changes

FIGURES = ", ".join(f"{f} decimal(18,8)" for _, f in WELL_PAIRS)
FEED = f"well_number string, {FIGURES}, extracted_at timestamp_ntz"
ASSET = "asset_id long, asset_number string, " + ", ".join(f"{w} decimal(18,8)" for w, _ in WELL_PAIRS)


def history(assets, rows):
    agreed = {a[0]: defaultdict(lambda: True) for a in assets}
    for asset_id, number, *own in assets:
        for name, *figures, at in rows:
            if number is not None and name is not None and name.rstrip(" ").upper() == number.rstrip(" ").upper():
                agreed[asset_id][at] &= [f or 0 for f in figures] == [f or 0 for f in own]
    out = set()
    for asset_id, verdicts in agreed.items():
        before = None
        for at in sorted(verdicts):
            if verdicts[at] != before:
                out.add((asset_id, at, "PASS" if verdicts[at] else "FAIL"))
            before = verdicts[at]
        if not verdicts:
            out.add((asset_id, None, "FAIL"))
    return out


def test_changes_add_up_after_late_rows_repeats_and_restarts(spark, scratch):
    rng = Random(5)
    same = [Decimal(10), None, *[Decimal(1)] * 5]
    assets = [(1, "W1", *same), (2, "w2 ", *same), (3, "W1", *[Decimal(2)] * 7), (4, None, *same), (5, "never", *same)]
    times = [datetime(2026, 11, 1) + timedelta(hours=h, microseconds=h % 3 * 250_000) for h in range(12)]
    rows = []
    for _ in range(60):
        figures = [*same]
        figures[1] = Decimal(0)
        if rng.random() < 0.3:
            figures[rng.randrange(7)] = Decimal(9)
        rows.append((rng.choice(["W1", "W2", "w1 ", "unknown", None]), *figures, rng.choice(times)))
    waves = [rows[:25], rows[25:] + rows[:5], rows[10:40]]  # the last one brings only repeats
    wells = spark.createDataFrame(assets, ASSET)
    inbox, sink, checkpoint = (f"{scratch}/{part}" for part in ("inbox", "sink", "checkpoint"))
    seen, landed = [], []
    for wave in waves:
        spark.createDataFrame(wave, FEED).coalesce(2).write.mode("append").parquet(inbox)
        stream = spark.readStream.schema(FEED).parquet(inbox)
        start_change_stream(stream, wells, sink, checkpoint).awaitTermination()
        seen += wave
        found = [tuple(r) for r in verdict_changes(spark, wells, sink).collect()]
        assert len(found) == len(set(found)) and set(found) == history(assets, seen)
        landed.append(spark.read.parquet(f"{sink}/parts"))
    changes = [df.count() for df in landed]
    assert 0 < changes[0] < changes[1] == changes[2]
    assert not landed[1].where("change = -1").isEmpty()
