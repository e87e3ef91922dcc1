"""Size of stored intermediate tables."""

import glob
import os

import numpy as np

from rfmlens.llm.storage import written


def test_stored_token_ids_take_little_disk(spark):
    ids = np.random.default_rng(1).zipf(1.3, 2_000_000).clip(max=49_000).astype("<u4")
    rows = [(i, bytearray(part.tobytes())) for i, part in enumerate(np.split(ids, 1000))]
    stored = written(spark.createDataFrame(rows, "doc_id long, ids binary"), "ids")
    folder = stored.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    size = sum(map(os.path.getsize, glob.glob(f"{folder}/*.parquet")))
    assert size < 0.35 * ids.nbytes
    assert stored.count() == len(rows)
