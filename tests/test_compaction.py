"""Compacted changes against a replay of the changes one by one."""

import random

from metergrid.operators.changes import CHANNELS
from metergrid.plans import compaction
from metergrid.sources.tables import read_table


def replayed(changes):
    table = {}
    for r in sorted(changes, key=lambda r: r.change_id):
        row = table.setdefault(r.row_key, {c: None for c in CHANNELS})
        row |= {"head": (r.replica, r.bucket, r.sensor, r.day), "last_change": r.change_id}
        for c in CHANNELS:
            if r[c] is not None:
                row[c] = (row[c] or {}) | r[c]
    return table


def found(rows):
    return {r.row_key: {c: r[c] for c in CHANNELS} | {"head": (r.replica, r.bucket, r.sensor, r.day), "last_change": r.last_change} for r in rows.collect()}


def test_compaction_loses_no_change(spark, odd_dir, tmp_path, monkeypatch):
    changes = read_table(spark, odd_dir, "store_changes")
    rows = changes.collect()
    random.Random(1).shuffle(rows)
    parts = [spark.createDataFrame(rows[i::4], changes.schema) for i in range(4)]
    root = str(tmp_path)
    compaction.append_changes(parts[0], root)
    compaction.append_changes(parts[1], root)
    assert found(compaction.read_compacted(spark, root)) == replayed(rows[0::4] + rows[1::4])
    fold = compaction.folded

    def while_appending(tagged):
        monkeypatch.undo()
        compaction.append_changes(parts[2], root)
        return fold(tagged)

    monkeypatch.setattr(compaction, "folded", while_appending)
    compaction.compact(spark, root)
    assert found(compaction.read_compacted(spark, root)) == replayed(rows[0::4] + rows[1::4] + rows[2::4])
    compaction.append_changes(parts[3], root)
    compaction.compact(spark, root)
    compaction.compact(spark, root)
    assert found(compaction.read_compacted(spark, root)) == replayed(rows)
