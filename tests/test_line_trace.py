"""Posts whose lines were lost, traced over several files and a restart."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tessera.sources.tables import stream_table
from tessera.streaming.line_trace import run_line_trace

START = datetime(2026, 3, 2, 12)


def message(msg_id, minute, text, **changed):
    # Made up for the test.
    payload = {"id": msg_id, "lang": "en", "user": {"screen_name": "a"}, "text": text} | changed
    return msg_id, START + timedelta(minutes=minute), json.dumps(payload)


def test_lines_over_several_files(spark, tmp_dir):
    posts = [[message(1, 0, "one\r\n\n two "), message(1, 0, "one\r\n\n two "), message(2, 1, "gone"),
              message(3, 2, "late"), message(4, 2, "autre", lang="fr"), (5, START, None), message(6, 3, " \n ")],
             [message(7, 30, "same"), message(8, 31, "same"), message(9, 32, "half\nlost")],
             [message(10, 90, "new")], [message(11, 200, "end")]]
    lines = [[(1, 0, "one"), (2, 1, "two"), (3, 13, "late"), (4, 2, None), (5, 3, "")],
             [(6, 35, " same"), (7, 33, "half"), (8, 29, "lost")], [(9, 100, "new"), (10, 91, "new")], [(11, 200, "x")]]

    def land(part):
        spark.createDataFrame(posts[part], "msg_id long, received_at timestamp, payload string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_dir}/feed.parquet")
        rows = [(i, START + timedelta(minutes=minute), value) for i, minute, value in lines[part]]
        spark.createDataFrame(rows, "line_id long, received_at timestamp, value string").coalesce(1).write.mode(
            "append").parquet(f"{tmp_dir}/lines.parquet")

    def trace():
        found = run_line_trace(spark, stream_table(spark, tmp_dir, "feed", 1), stream_table(spark, tmp_dir, "lines", 1),
                               tmp_dir, f"{tmp_dir}/checkpoint")
        return {row.msg_id: (row.lines, row.arrived, row.lost) for row in found.collect()}

    land(0)
    assert trace() == {1: (2, 2, 0)}
    land(1)
    land(2)
    land(3)
    assert trace() == {1: (2, 2, 0), 2: (1, 0, 1), 3: (1, 0, 1), 7: (1, 1, 0), 8: (1, 1, 0), 9: (2, 1, 1),
                       10: (1, 1, 0)}
    assert trace()[9] == (2, 1, 1)
