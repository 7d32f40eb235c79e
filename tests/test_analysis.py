"""Graph, approximate and learned jobs against brute-force versions."""

from collections import Counter

import numpy as np
import pytest

from chainlens.jobs import loads
from chainlens.plans import graph
from tests import support

TOKEN = "from_hex('25b3b5f71d2209b308c82f53e52378331409fcc5')"
ZERO = bytes(20)


@pytest.fixture(scope="module")
def folder():
    return support.tables_dir("sf0.001")


def _transfers(folder, distinct=False):
    con = support.duck(folder)
    sel = "DISTINCT *" if distinct else "*"
    return con.execute(f"SELECT from_address, to_address FROM (SELECT {sel} FROM token_transfers "
                       f"WHERE blockchain = 'ethereum' AND contract_address = {TOKEN})").fetchall()


def test_components_and_ranks_of_a_long_path(spark):
    """A path of 3,000 invented addresses: labels and ranks have to travel far."""
    from pyspark.sql import functions as F
    from chainlens.plans import graph
    address = lambda i: F.unhex(F.lpad(F.hex(i), 40, "0"))
    path = spark.range(1, 3000).select(
        F.lit("ethereum").alias("blockchain"), F.lit(b"t").alias("contract_address"), F.col("id").alias("evt_index"),
        F.lit(b"x").alias("tx_hash"), address(F.col("id")).alias("from_address"), address(F.col("id") + 1).alias("to_address"))
    found = graph.transfer_graph_components(path, None).select("component", "component_size").distinct().collect()
    assert [(int.from_bytes(r.component), r.component_size) for r in found] == [(1, 3000)]
    ring = path.where("evt_index < 4")
    ranks = {int.from_bytes(r.address): r["rank"] for r in graph.address_pagerank(ring, None, damping=0.99).collect()}
    x = [0.01 / 4]
    for _ in range(3):
        x.append(0.01 / 4 + 0.99 * x[-1])
    assert all(abs(ranks[i + 1] - v / sum(x)) < 1e-12 for i, v in enumerate(x))


def test_labels_spread_to_known_owners_on_a_small_graph(spark):
    """Made-up transfers: copies count once, and an address with two owners neither spreads nor takes a label."""
    moves = [("x1", "a", 3), ("x1", "b", 1), ("a", "c", 4), ("y1", "c", 4), ("y1", "two", 9), ("two", "d", 5), ("c", "e", 3)]
    rows, n = [], 0
    for sender, recipient, times in moves:
        for _ in range(times):
            n += 1
            rows.append(("ethereum", b"t", n.to_bytes(4), 0, sender.encode(), recipient.encode()))
    rows += [rows[3]] * 5  # the only transfer to b, stored again and again
    transfers = spark.createDataFrame(rows, "blockchain string, contract_address binary, tx_hash binary, evt_index long, "
                                            "from_address binary, to_address binary")
    owners = spark.createDataFrame([("ethereum", b"x1", "X"), ("ethereum", b"y1", " y"), ("ethereum", b"two", "x"), ("ethereum", b"two", "z"),
                                    ("base", b"d", "q")], "blockchain string, address binary, account_owner string")
    found = graph.owner_label_propagation(transfers, owners, rounds=3).collect()
    assert {(bytes(r.address), r.owner, r.round, r.share, r.weight) for r in found} == {
        (b"a", "x", 1, 1.0, 3), (b"c", "y", 1, 1.0, 4), (b"e", "y", 2, 1.0, 3)}


def test_exact_token_volume_equals_python_integers(spark, sf001):
    times = {r.block_number: r.block_time for r in loads.load_block_times(spark, sf001).collect()}
    want = {}
    for r in loads.decode_transfer_logs(spark, sf001).collect():
        if r.block_number in times:
            key = bytes(r.token_address), times[r.block_number].date()
            count, total = want.get(key, (0, 0))
            want[key] = count + 1, total + int.from_bytes(r.amount_raw_word)
    got = {(bytes(r.token_address), r.day): (r.transfers, int(r.total_raw)) for r in loads.exact_token_volume(spark, sf001).collect()}
    assert got == want and max(total for _, total in want.values()) > 10 ** 38
