"""Jobs that follow money, against plain Python over the same rows and over small made-up ones."""

import collections
import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chainlens.constants import STABLE_TOKEN, STABLE_WRAPPED_POOL, WRAPPED_TOKEN, ZERO_ADDRESS
from chainlens.functions.hexcodec import bytes_literal_value
from chainlens.jobs import dashboards, loads, tracing as jobs
from chainlens.operators.cycles import cyclic_groups
from chainlens.operators.decode import decode_approvals
from chainlens.operators.running import in_ranges, with_earlier
from chainlens.operators.validate import valid_logs
from chainlens.plans import loads as load_plans
from chainlens.plans import swaps, tracing
from chainlens.plans.approvals import open_approvals
from chainlens.sources.tables import Tables
from tests import support

ZERO = bytes_literal_value(ZERO_ADDRESS)
TOKEN = bytes_literal_value(STABLE_TOKEN)
NOON = dt.datetime(2025, 10, 1, 12)
TRANSFERS = ("blockchain string, contract_address binary, tx_hash binary, evt_index long, block_number long, block_time timestamp, "
             "from_address binary, to_address binary, amount_raw decimal(38,0)")


@pytest.fixture
def many_ranges(spark):
    """Keep the ranges of small tables apart, which adaptive execution would join to one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def address(name):
    return name.encode().ljust(20, b"\0")


def made_up_transfers(spark, moves):
    """Transfers ``(sender, recipient, block)`` of one unit each, in transactions of their own."""
    return spark.createDataFrame([("ethereum", TOKEN, i.to_bytes(32), 0, block, NOON, address(a), address(b), Decimal(1))
                                  for i, (a, b, block) in enumerate(moves)], TRANSFERS)


def stable_moves(spark, folder):
    """The stable token's distinct transfers on the main chain, in order."""
    rows = Tables(spark, folder).token_transfers.where((F.col("blockchain") == "ethereum") & (F.col("contract_address") == F.lit(TOKEN)))
    found = {(r.block_number, r.evt_index, bytes(r.tx_hash), bytes(r.from_address), bytes(r.to_address), r.block_time, r.amount_raw)
             for r in rows.collect()}
    return sorted(found, key=lambda row: row[:3])


def follow(moves, source):
    """One pass over the sorted transfers."""
    reached = {source: 0}
    told = {}
    for block, index, tx, sender, recipient, time, amount in moves:
        if amount != 0 and ZERO not in (sender, recipient) and sender in reached and recipient not in reached:
            reached[recipient] = reached[sender] + 1
            told[recipient] = (sender, tx, index, time, reached[recipient])
    return told


def folders():
    return [name for name in ("sf0.01", "odd") if os.path.isdir(support.tables_dir(name))]


def plain(row):
    return tuple(bytes(x) if isinstance(x, bytearray) else x for x in row)


@pytest.mark.parametrize("name", folders())
def test_funds_are_traced_as_by_one_pass_in_order(spark, name):
    moves = stable_moves(spark, support.tables_dir(name))
    sent = collections.Counter(m[3] for m in moves if m[6] != 0 and ZERO not in m[3:5])
    source = min(sent, key=lambda a: (-sent[a], a))
    got = {bytes(r.address): plain(r)[1:] for r in jobs.trace_token_funds(spark, support.tables_dir(name)).collect()}
    assert got == follow(moves, source) and len(got) > 3


def test_a_shorter_path_that_arrives_too_late(spark):
    moves = [("s", "a", 1), ("a", "b", 2), ("b", "c", 3), ("c", "d", 4), ("s", "c", 5), ("e", "f", 1), ("s", "e", 9), ("d", "s", 10)]
    found = tracing.trace_funds(made_up_transfers(spark, moves), STABLE_TOKEN, source=address("s"))
    assert {(bytes(r.address)[:1], bytes(r.via)[:1], r.hops) for r in found.collect()} == {
        (b"a", b"s", 1), (b"b", b"a", 2), (b"c", b"b", 3), (b"d", b"c", 4), (b"e", b"s", 1)}
    assert tracing.trace_funds(made_up_transfers(spark, moves).limit(0), STABLE_TOKEN).count() == 0


@pytest.mark.parametrize("name", folders())
def test_funding_trees(spark, name):
    funder, time = {}, {}
    for _, _, _, sender, recipient, at, amount in stable_moves(spark, support.tables_dir(name)):
        if amount != 0 and ZERO not in (sender, recipient) and sender != recipient:
            funder.setdefault(sender, None)
            if recipient not in funder:
                funder[recipient], time[recipient] = sender, at

    def climb(at):
        steps = 0
        while funder[at] is not None:
            at, steps = funder[at], steps + 1
        return at, steps

    sizes = collections.Counter(climb(a)[0] for a in funder)
    want = {(a, funder[a], time.get(a), *climb(a), sizes[climb(a)[0]]) for a in funder}
    assert set(map(plain, jobs.funding_trees(spark, support.tables_dir(name)).collect())) == want


@pytest.mark.parametrize("name", folders())
def test_deposit_addresses(spark, name):
    folder = support.tables_dir(name)
    labels, exchanges = set(), collections.defaultdict(set)
    for r in Tables(spark, folder).owner_labels.where("blockchain = 'ethereum'").collect():
        labels.add(bytes(r.address))
        if r.category == "exchange":
            exchanges[bytes(r.address)].add(r.account_owner.strip().lower())
    moves = [m for m in stable_moves(spark, folder) if m[6] and m[3] != m[4]]
    sent, taken = collections.defaultdict(list), collections.defaultdict(list)
    for _, _, _, sender, recipient, _, amount in moves:
        sent[sender].append((recipient, amount))
        taken[recipient].append((sender, amount))
    want = set()
    for a, out in sent.items():
        for exchange in set.intersection(*(exchanges.get(to, set()) for to, _ in out)):
            outside = [(who, amount) for who, amount in taken[a] if exchange not in exchanges.get(who, ())]
            if outside and a not in labels and a != ZERO:
                want.add((a, exchange, len({who for who, _ in outside}), sum(x for _, x in outside), sum(x for _, x in out)))
    assert set(map(plain, jobs.exchange_deposit_addresses(spark, folder).collect())) == want


def test_totals_before_each_row_cross_ranges(spark, many_ranges):
    chance = random.Random(1)
    rows = [(chance.choice("aaab"), i, Decimal(chance.randrange(-9, 9)), chance.choice([None, i])) for i in range(2000)]
    table = spark.createDataFrame(rows, "who string, at long, amount decimal(38,0), mark long").repartition(7)
    ranges = in_ranges(table, ["who"], ["at"]).repartition(5)
    assert ranges.select("_range").distinct().count() > 1
    found = with_earlier(ranges, ["who"], ["at"], total=("sum", F.col("amount")), least=("min", F.col("amount")), last=("last", F.col("mark")))
    want = []
    for at, (who, i, amount, mark) in enumerate(rows):
        before = [row for row in rows[:at] if row[0] == who]
        want.append((who, i, sum(r[2] for r in before), min((r[2] for r in before), default=None),
                     next((r[3] for r in reversed(before) if r[3] is not None), None)))
    assert sorted((r.who, r.at, r.total, r.least, r.last) for r in found.collect()) == sorted(want, key=lambda r: r[:2])


def decoded(spark, folder):
    """All decoded swaps whose copies agree; the given tables hold no others."""
    return [r for r in loads.decode_swap_logs(spark, folder).collect()]


def price_of(swap):
    root = int.from_bytes(swap.sqrt_price_x96_word)
    return 1e12 / (root / 2 ** 96) ** 2 if root else None


def test_transfer_values(spark, sf001):
    pool = bytes_literal_value(STABLE_WRAPPED_POOL)
    marks = sorted(((s.block_number, s.log_index, bytes(s.tx_hash)), price_of(s)) for s in decoded(spark, sf001) if s.pool_address == pool)
    got = jobs.wrapped_transfer_values(spark, sf001).collect()
    moved = Tables(spark, sf001).token_transfers.where((F.col("blockchain") == "ethereum") & (
        F.col("contract_address") == F.lit(bytes_literal_value(WRAPPED_TOKEN)))).distinct()
    places = {(bytes(r.tx_hash), r.evt_index): r.block_number for r in moved.collect()}
    assert len(got) == len(places) > 10
    for r in got:
        earlier = [price for (block, index, _), price in marks if price and (block, index) < (places[bytes(r.tx_hash), r.evt_index], r.evt_index)]
        assert (r.price is None) == (not earlier) and (not earlier or r.price == pytest.approx(earlier[-1]))
        assert (r.value is None) if r.price is None or r.amount_raw is None else r.value == pytest.approx(float(r.amount_raw) / 1e18 * r.price)


def made_up_swaps(spark, rows):
    """Swaps ``(pool, tx, log_index, block, sender, amount0, amount1, price)`` as decoded ones."""
    def word(value):
        return (int(value) % 2 ** 256).to_bytes(32)

    return spark.createDataFrame(
        [(address(pool), tx.encode(), index, block, address(sender), Decimal(a0), word(a0), Decimal(a1), word(a1), word(root))
         for pool, tx, index, block, sender, a0, a1, root in rows],
        "pool_address binary, tx_hash binary, log_index long, block_number long, sender binary, amount0_raw decimal(38,0), "
        "amount0_raw_word binary, amount1_raw decimal(38,0), amount1_raw_word binary, sqrt_price_x96_word binary")


def test_a_price_that_changes_inside_the_block(spark, many_ranges):
    # Prices are set at log 3 and 7 of block 5; a swap with no price at log 8 sets none.
    made = made_up_swaps(spark, [("p", "x", 3, 5, "s", 1, -1, 2 ** 96), ("p", "y", 7, 5, "s", 1, -1, 2 ** 97), ("p", "z", 8, 5, "s", 1, -1, 0)])
    moved = spark.createDataFrame([("ethereum", TOKEN, bytes([i]), i, block, NOON, ZERO, ZERO, None if i == 9 else Decimal(10 ** 18))
                                   for i, block in ((2, 5), (3, 5), (5, 5), (7, 5), (9, 5), (1, 4000))], TRANSFERS)
    found = swaps.transfer_values(made, moved, STABLE_TOKEN).collect()
    assert {r.evt_index: (r.price, r.value) for r in found} == {
        2: (None, None), 3: (None, None), 5: (1e12, 1e12), 7: (1e12, 1e12), 9: (2.5e11, None), 1: (2.5e11, 2.5e11)}


def queue_lots(rows):
    """First in, first out, with a queue for each trader; ``rows`` are sorted (trader, place, amount0, amount1)."""
    queues, found = collections.defaultdict(collections.deque), set()
    for trader, place, a0, a1 in rows:
        queue = queues[trader]
        if a0 > 0 > a1:
            queue.append([place, -a1])
        elif a0 < 0 < a1:
            while a1 and queue:
                drawn = min(a1, queue[0][1])
                found.add((trader, place, queue[0][0], drawn))
                a1, queue[0][1] = a1 - drawn, queue[0][1] - drawn
                if not queue[0][1]:
                    queue.popleft()
    return found


def test_lots_equal_those_of_a_queue(spark, many_ranges):
    chance, rows = random.Random(5), []
    for i in range(3000):
        amount = chance.choice([1, 5, 10 ** 20, chance.randrange(1, 10 ** 21)]) * chance.choice([1, -1])
        rows.append((chance.choice(["bot", "bot", *"abcdefg"]), i, -amount * chance.choice([1, 1, 1, -1]), amount))
    made = made_up_swaps(spark, [("p", f"{i:05}", i % 3, i // 3, who, a0, a1, 1) for who, i, a0, a1 in rows])
    made = made.withColumns({"trader": F.col("sender"), "traded_at": F.lit(NOON)}).repartition(6)
    found = {(bytes(r.trader).strip(b"\0").decode(), int(r.sale_tx_hash), int(r.purchase_tx_hash), int(r.quantity)): r for r in swaps.match_lots(made).collect()}
    assert set(found) == queue_lots(rows) and len(found) > 500
    amounts = {i: (abs(a0), abs(a1)) for _, i, a0, a1 in rows}
    for (_, sale, purchase, quantity), r in found.items():
        assert r.cost == pytest.approx(amounts[purchase][0] * quantity / amounts[purchase][1])
        assert r.proceeds == pytest.approx(amounts[sale][0] * quantity / amounts[sale][1])


def test_lots_of_the_given_trades(spark, sf001):
    pool = bytes_literal_value(STABLE_WRAPPED_POOL)
    traders = {(bytes(r.tx_hash), r.evt_index): bytes(r.tx_from) for r in Tables(spark, sf001).dex_trades.where("blockchain = 'ethereum'").collect()}
    rows = sorted((s.block_number, s.log_index, bytes(s.tx_hash), s.amount0_raw, s.amount1_raw) for s in decoded(spark, sf001)
                  if s.pool_address == pool and (bytes(s.tx_hash), s.log_index) in traders)
    want = queue_lots([(traders[tx, index], (tx, index), a0, a1) for _, index, tx, a0, a1 in rows])
    got = {(r[0], (r[1], r[2]), (r[3], r[4]), r[7]) for r in map(plain, jobs.match_trade_lots(spark, sf001).collect())}
    assert got == want and got


def squeezed(rows):
    """All (victim, attacker) of ``rows(pool, tx, log_index, block, sender, amount0, ...)``, with their (front, back) pairs."""
    found = collections.defaultdict(set)
    blocks = collections.defaultdict(list)
    for row in rows:
        if row[5]:
            blocks[row[0], row[3]].append(row)
    for some in blocks.values():
        for victim in some:
            for front in (r for r in some if r[2] < victim[2] and r[4] != victim[4] and (r[5] > 0) == (victim[5] > 0) and r[1] != victim[1]):
                for back in some:
                    if (back[4] == front[4] and back[2] > victim[2] and (back[5] > 0) != (victim[5] > 0)
                            and back[1] not in (front[1], victim[1])):
                        found[victim[1], victim[2], front[4]].add((front[1], back[1]))
    return found


def test_sandwiches_equal_a_triple_loop(spark, sf001):
    chance = random.Random(2)
    rows = [("p" if block else "q", f"t{chance.randrange(size // 3 + 2)}", i, block, chance.choice("abcdef"), chance.choice([-3, 0, 4, 5]), 1, 1)
            for block, size in enumerate((150, 5, 6, 7, 12, 20)) for i in range(size)]
    given = [(bytes(s.pool_address), bytes(s.tx_hash), s.log_index, s.block_number, bytes(s.sender), int.from_bytes(s.amount0_raw_word, signed=True))
             for s in decoded(spark, sf001)]
    for found, want in ((swaps.sandwiched(made_up_swaps(spark, rows)), squeezed([(*r[:1], r[1].encode(), *r[2:4], address(r[4]), *r[5:]) for r in rows])),
                        (jobs.sandwiched_swaps(spark, sf001), squeezed(given))):
        got = {(bytes(r.tx_hash), r.log_index, bytes(r.attacker)): (bytes(r.front_tx_hash), bytes(r.back_tx_hash)) for r in found.collect()}
        assert got.keys() == want.keys() and all(pair in want[key] for key, pair in got.items())


def raw_approval(token, owner, spender, amount, block, index, tx, prefix="0x"):
    topic = "8c5be1e5ebec7d5bd14f71427d1e84f3dd0314c0f7b2291e5b200ac8c7c3b925"
    words = [topic, *(name.encode().ljust(20, b"\0").hex().rjust(64, "0") for name in (owner, spender))]
    return ("0x" + address(token).hex(), [prefix + word for word in words], f"0x{amount:064x}", hex(block), prefix + tx.encode().ljust(32).hex(), hex(index), NOON)


def test_open_approvals_keep_the_latest(spark):
    # Made-up logs: a raised approval, a revoked one, an unlimited one, and a key whose two copies contradict each other.
    rows = [raw_approval("t", "o", "s", 5, 9, 1, "b"), raw_approval("t", "o", "s", 7, 9, 2, "a"), raw_approval("t", "o", "s", 1, 8, 9, "c"),
            raw_approval("t", "o", "r", 5, 1, 1, "d"), raw_approval("t", "o", "r", 0, 2, 1, "e"), raw_approval("u", "o", "s", 2 ** 256 - 1, 3, 1, "f"),
            raw_approval("v", "o", "s", 4, 3, 1, "g"), raw_approval("v", "o", "s", 6, 3, 1, "g"), raw_approval("t", "o", "s", 7, 9, 2, "a", "0X")]
    logs = spark.createDataFrame(rows, "address string, topics array<string>, data string, block_number string, tx_hash string, log_index string, fetched_at timestamp")
    found = open_approvals(decode_approvals(valid_logs(logs))).collect()
    assert {(bytes(r.token_address)[:1], bytes(r.spender)[:1], r.allowance_raw, r.unlimited, r.block_number) for r in found} == {
        (b"t", b"s", 7, False, 9), (b"u", b"s", None, True, 3)}


def test_exposure_is_the_smaller_of_allowance_and_balance(spark, sf001):
    held = {(bytes(r.token_address), bytes(r.address)): r.balance_raw for r in dashboards.token_balances(spark, sf001).where("blockchain = 'ethereum'").collect()}
    want = collections.defaultdict(list)
    for r in jobs.open_approvals(spark, sf001).collect():
        risk = min(int.from_bytes(r.allowance_word), held.get((bytes(r.token_address), bytes(r.owner)), 0))
        if risk > 0:
            want[bytes(r.token_address), bytes(r.spender)].append(risk)
    got = {(bytes(r.token_address), bytes(r.spender)): (r.owners, r.at_risk_raw) for r in jobs.approval_exposure(spark, sf001).collect()}
    assert got == {key: (len(risks), sum(risks)) for key, risks in want.items()} and got


def test_markouts_use_the_price_after_the_horizon(spark, many_ranges):
    # Made-up swaps: the price halves 200 s after the first swap, and changes again too late for it.
    rows = [("p", "a", 0, 1, "s", 3 * 10 ** 6, -10 ** 18, 2 ** 96), ("p", "b", 0, 2, "s", -10 ** 6, 10 ** 18, 2 ** 97), ("p", "c", 0, 3, "s", 5, 5, 2 ** 98)]
    times = {1: 0, 2: 200, 3: 301}
    made = made_up_swaps(spark, rows).withColumn("block_time", F.timestamp_seconds(F.lit(10 ** 9) + F.create_map(
        *[F.lit(x) for pair in times.items() for x in pair])[F.col("block_number")]))
    trades = spark.createDataFrame([("ethereum", b"a", 0, b"first", NOON), ("ethereum", b"b", 0, b"next", NOON)],
                                   "blockchain string, tx_hash binary, evt_index long, tx_from binary, block_time timestamp")
    found = {bytes(r.trader): (r.swaps, r.paid, r.received) for r in swaps.markouts(made, trades).collect()}
    assert found == {b"first": (1, 3.0, 2.5e11), b"next": (1, 6.25e10, 1.0)}


def test_markouts_of_the_given_trades(spark, sf001):
    pool = bytes_literal_value(STABLE_WRAPPED_POOL)
    times = {r.block_number: r.block_time for r in loads.load_block_times(spark, sf001).collect()}
    traders = {(bytes(r.tx_hash), r.evt_index): bytes(r.tx_from) for r in Tables(spark, sf001).dex_trades.where("blockchain = 'ethereum'").collect()}
    made = sorted((s for s in decoded(spark, sf001) if s.pool_address == pool), key=lambda s: (s.block_number, s.log_index, bytes(s.tx_hash)))
    want = collections.defaultdict(lambda: [0, 0.0, 0.0])
    for s in made:
        trader = traders.get((bytes(s.tx_hash), s.log_index))
        later = [price_of(x) for x in made if price_of(x) and times[x.block_number] <= times[s.block_number] + dt.timedelta(minutes=5)]
        if trader and later:
            values = [float(s.amount0_raw) / 1e6, float(s.amount1_raw) / 1e18 * later[-1]]
            total = want[trader]
            want[trader] = [total[0] + 1, total[1] + sum(v for v in values if v > 0), total[2] - sum(v for v in values if v < 0)]
    got = {bytes(r.trader): [r.swaps, r.paid, r.received] for r in jobs.trader_markouts(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key]) for key in want) and got


def circles(edges):
    """Groups of nodes that reach each other, by following the edges from every node."""
    after = collections.defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    reach = {}
    for start in list(after):
        seen, waiting = set(), [start]
        while waiting:
            for b in after.get(waiting.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    waiting.append(b)
        reach[start] = seen
    found = {a: min(b for b in to if a in reach.get(b, ())) for a, to in reach.items() if a in to}
    return {a: group for a, group in found.items() if list(found.values()).count(group) > 1}


def test_cyclic_groups_of_random_graphs(spark):
    chance = random.Random(4)
    edges = [(graph * 100 + chance.randrange(40), graph * 100 + chance.randrange(40)) for graph in range(6) for _ in range(15 + 9 * graph)]
    edges += [(1000 + i, 1001 + i) for i in range(12)] + [(1012, 1000)]  # one long circle
    table = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.group for r in cyclic_groups(table).collect()} == circles([(a, b) for a, b in edges if a != b])
    assert cyclic_groups(table.limit(0)).count() == 0


def test_circular_transfer_groups(spark, sf001):
    sent = collections.Counter()
    for r in Tables(spark, sf001).token_transfers.distinct().collect():
        a, b = bytes(r.from_address), bytes(r.to_address)
        if r.amount_raw != 0 and a != b and ZERO not in (a, b):
            sent[(r.blockchain, bytes(r.contract_address), a), (r.blockchain, bytes(r.contract_address), b)] += 1
    groups = circles(sent)
    sizes, want = collections.Counter(groups.values()), {}
    for node, group in groups.items():
        inside = sum(n for (a, b), n in sent.items() if a == node and groups.get(b) == group)
        want[node] = (group[2], sizes[group], inside, sum(n for (a, _), n in sent.items() if a == node) - inside)
    got = {row[:3]: row[3:] for row in map(plain, jobs.circular_transfer_groups(spark, sf001).collect())}
    assert got == want and got


def test_linked_block_spans(spark, many_ranges):
    # Made-up headers (block, hash, parent): a fork at 4, a gap after 6, and a parent that doesn't match at 9.
    headers = [(1, "a", "z"), (2, "b", "a"), (2, "b", "a"), (3, "c", "b"), (4, "d", "c"), (4, "e", "c"), (5, "f", "d"), (6, "g", "f"),
               (8, "h", "g"), (9, "i", "x"), (10, "j", "i"), (11, None, "j")]
    items = spark.createDataFrame([(b, h and h.encode(), p.encode()) for b, h, p in headers], "block_number long, block_hash binary, parent_hash binary")
    assert sorted(map(tuple, load_plans.linked_block_spans(items).collect())) == [
        (1, 3, 3, False), (4, 4, 1, True), (5, 6, 2, False), (8, 8, 1, False), (9, 10, 2, False)]


def test_spans_cover_every_given_block_once(spark, sf001):
    spans = loads.linked_block_spans(spark, sf001).collect()
    blocks = loads.parse_block_headers(spark, sf001).where("block_hash IS NOT NULL AND parent_hash IS NOT NULL").select("block_number").distinct().count()
    assert sum(s.blocks for s in spans) == blocks and all(s.blocks == s.to_block - s.from_block + 1 for s in spans)
