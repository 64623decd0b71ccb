"""Whole groups out of sorted batches, samples by hash, and smaller batches for wide rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``key`` so that no group is cut between two frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        keys = frame[key].to_numpy()
        if held and held[0][key].iloc[0] != keys[0]:
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = []
        last = int((keys != keys[-1]).nonzero()[0][-1]) + 1 if keys[0] != keys[-1] else 0
        if last:
            yield pd.concat([*held, frame.iloc[:last]], ignore_index=True)
            held = []
        held.append(frame.iloc[last:].reset_index(drop=True))
    if held:
        yield pd.concat(held, ignore_index=True)


def drawn(order: Column, share: float) -> Column:
    """Whether a row is among about ``share`` of all rows, by its 64-bit hash; any share above 1e-18 draws some."""
    return order < F.lit(int(share * 2**64) - 2**63) if share < 1 else F.lit(True)


#: Rows that the Parquet reader decodes at a time where a row holds a whole text (by default 4096).
_WIDE_ROWS = "256"


@contextmanager
def batches_of(spark: SparkSession, size: str) -> Iterator[None]:
    """While this is open, jobs send rows to Python in batches of about ``size``, such as ``8m``,
    and read few rows of Parquet files at a time.

    A batch takes its size several times over, in the executor's own memory beside the heap; the
    reader's columns grow to the longest batch and are too large to be moved within the heap.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": size,
                "spark.sql.parquet.columnarReaderBatchSize": _WIDE_ROWS}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
