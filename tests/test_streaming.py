"""Streaming upserts: out-of-order and repeated deliveries, restarts from the checkpoint."""

import os
import tempfile

import pandas as pd

from matchcast import tables
from matchcast.sources import results
from tests.helpers import assert_frames_match


def _flatten(spark, src):
    flat = tempfile.mkdtemp(prefix="flat-")
    i = 0
    for root, _, files in os.walk(src):
        for f in files:
            if f.endswith(".parquet"):
                os.link(os.path.join(root, f), os.path.join(flat, f"{i:04d}.parquet"))
                i += 1
    return flat


def test_stream_reads_a_table_of_several_part_files(spark, tiny):
    from matchcast import catalog
    folder = tempfile.mkdtemp(prefix="parts-")
    tables.read(spark, tiny, "match_results").repartition(3).write.parquet(tables.path_of(folder, "match_results"))
    exp = results.current_matches(tables.deliveries(spark, tiny)).toPandas()
    assert_frames_match(catalog.stream_match_updates(spark, folder).toPandas(), exp, ["match_id"])
    assert_frames_match(catalog.stream_match_updates(spark, tiny).toPandas(), exp, ["match_id"])
