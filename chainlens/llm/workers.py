"""Helpers for operators whose work runs in Python tasks."""

from __future__ import annotations

import gc
import os
import shutil
import tempfile
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so they need no installed copy."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="chainlens-"), "chainlens"), "zip",
                                  os.path.dirname(package), os.path.basename(package))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


#: What this worker keeps, by kind: its name, the task that used it last, and the object.
_kept: dict[str, tuple[str, int | None, object]] = {}


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def kept(kind: str, name: str, make: Callable):
    """The object that ``make`` returns, made once for this worker's successive tasks; of each kind only the latest stays."""
    if kind not in _kept or _kept[kind][0] != name:
        _kept.pop(kind, None)
        forget_unused()
        made = make()
    else:
        made = _kept[kind][2]
    _kept[kind] = name, _task(), made
    return made


def forget_unused() -> None:
    """Drop what earlier tasks kept and this one hasn't used.

    Spark reuses its workers for all jobs of an application, so what each operator keeps would add up.
    """
    unused = [kind for kind, (_, task, _) in _kept.items() if task != _task()]
    for kind in unused:
        del _kept[kind]
    if unused:
        gc.collect()  # some refer to themselves


def texts_of(column: pa.Array, size: int = 256):
    """The strings of an Arrow column (None for null) in lists of at most ``size``, to bound memory."""
    for start in range(0, len(column), size):
        yield column.slice(start, size).to_pylist()


def slot_totals(partials: DataFrame, slots: int) -> np.ndarray:
    """Sum of the rows ``(slot int, amount double)`` per slot, as an array of ``slots`` numbers.

    Tasks send partial sums; Spark adds them up, so only one number per slot reaches the driver.
    """
    totals = np.zeros(slots)
    for row in partials.groupBy("slot").agg(F.sum("amount").alias("amount")).collect():
        totals[row.slot] = row.amount
    return totals


def slot_rows(amounts: np.ndarray) -> pa.RecordBatch:
    """The non-zero entries of ``amounts`` as rows for :func:`slot_totals`."""
    slots = np.flatnonzero(amounts)
    return pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(amounts[slots].astype(np.float64))],
                                      names=["slot", "amount"])
