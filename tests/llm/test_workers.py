"""What Python workers keep from one task to the next."""

import weakref
from types import SimpleNamespace

import pytest

from chainlens.llm import bpe, decontaminate, workers
from chainlens.session import materialize

BYTES = SimpleNamespace(value={bytes([b]): b for b in range(256)})


@pytest.fixture
def start_task(monkeypatch):
    monkeypatch.setattr(workers, "_kept", {})
    return lambda number: monkeypatch.setattr(workers, "_task", lambda: number)


def test_a_codec_goes_when_a_later_task_does_other_work(start_task):
    start_task(1)
    codec = weakref.ref(bpe._codec("bytes", BYTES))
    start_task(2)
    assert bpe._codec("bytes", BYTES) is codec()
    start_task(3)
    decontaminate._index("items", SimpleNamespace(value=[(1, "one two")]))
    assert codec() is None


def test_one_task_may_use_several_kinds_in_turn(start_task):
    start_task(1)
    codec = bpe._codec("bytes", BYTES)
    index = decontaminate._index("items", SimpleNamespace(value=[(1, "one two")]))
    workers.forget_unused()
    assert bpe._codec("bytes", BYTES) is codec
    assert decontaminate._index("items", None) is index


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"bytes": [batch.nbytes]})

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    largest = max(row.bytes for row in materialize(texts.mapInArrow(sizes, "bytes long"), "sizes").collect())
    assert largest < 8_000_000
