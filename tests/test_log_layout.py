"""How the stored log is laid out in files."""

from __future__ import annotations

import os

from dayledger.sinks.event_log import read_log, write_log
from dayledger.sources.tables import read_event_log


def test_many_input_tasks_write_few_files_a_day(spark, tables_small, scratch_dir):
    events = read_event_log(spark, tables_small)
    write_log(events.repartition(40), f"{scratch_dir}/log", "overwrite")
    counts = [sum(f.endswith(".parquet") for f in files) for _, _, files in os.walk(f"{scratch_dir}/log")]
    assert max(counts) <= 2
    assert read_log(spark, f"{scratch_dir}/log").count() == events.count()
