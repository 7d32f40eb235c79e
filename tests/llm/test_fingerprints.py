"""Fingerprints and their links against comparing all pairs. All texts are made up for the tests."""

import re

import numpy as np
import pytest
import xxhash

from chainlens.llm import fingerprints

ODD = [None, "", " \t", "One", "one", "One two", "Ä ß\x1c日本 😀 x", "word " * 30_000, "a b c a b c a b c"]


def plain_fingerprint(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    runs = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(codes, differ):
    """The first position to which links lead from each code."""
    near, part = np.bitwise_count(codes[:, None] ^ codes[None]) <= differ, np.arange(len(codes))
    while True:
        least = np.array([part[row].min() for row in near])
        if (least == part).all():
            return part
        part = least


def test_hierarchy_finds_all_near_codes():
    chance = np.random.default_rng(1)
    for count in (1, 2, 17, 2000):
        codes = chance.integers(0, 1 << 63, max(1, count // 20), np.uint64)[chance.integers(0, max(1, count // 20), count)]
        for _ in range(4):
            codes = codes ^ np.uint64(1) << chance.integers(0, 64, count).astype(np.uint64)
        codes = np.unique(codes)
        index = fingerprints.Hierarchy(codes)
        found = set(zip(*(side.tolist() for side in index.near(index.codes, 3))))
        near = np.bitwise_count(index.codes[:, None] ^ index.codes[None]) <= 3
        assert found == set(zip(*(side.tolist() for side in np.nonzero(near))))


@pytest.mark.parametrize("most", [5, 1 << 13])
def test_groups_equal_those_of_all_pairs(spark, most):
    chance = np.random.default_rng(2)
    texts = list(ODD)
    for group in range(12):
        words = [f"w{n}" for n in chance.integers(0, 2000, 200)]
        for copy in range(12):
            changed = list(words)
            for at in chance.integers(0, 200, copy // 3):
                changed[at] = f"new{at}"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, code string")
    codes = np.array([plain_fingerprint(text, 3) for text in texts], np.uint64)
    want = [(i, f"{int(code):016x}", int(part)) for i, (code, part) in enumerate(zip(codes, components(codes, 3)))]
    assert sorted(map(tuple, fingerprints.link_fingerprints(docs, 3, 3, most=most).collect())) == want


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "one two"), (4, "one two"), (4, "one two"), (None, "other words")], "doc_id long, text string")
    found = [(row.doc_id, row.component_id) for row in fingerprints.link_fingerprints(docs).collect()]
    assert sorted(found, key=str) == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert fingerprints.link_fingerprints(docs.limit(0)).count() == 0
