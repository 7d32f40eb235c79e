"""A hidden Markov language model: trained by Baum-Welch over all texts, scored by the exact forward recursion.

The vocabulary of a large corpus has no bound, so the model works on two levels
whose product is a proper distribution over words. Hidden states emit one of a
fixed number of *symbols*: the most frequent words have one each, all others
share symbols by their last letters. Within a shared symbol a word has the
probability of its count there, with 0.1 added for every word and for one
unknown word. Word counts are a table that grows with the corpus; only the
counts of a fixed number of frequent words go to every task, those of all other
words are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.workers import ship_package, slot_rows, slot_totals, texts_of
from chainlens.session import materialize

_LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
END = b"\n"  # no word can hold it
ADDED = 0.1
OWN_SYMBOLS, SHARED_SYMBOLS = 4096, 1024
SYMBOLS = OWN_SYMBOLS + SHARED_SYMBOLS
FREQUENT_WORDS = 65_536
REMEMBERED_WORDS = 300_000
STATES = 6
BATCH_TOKENS = 250_000
PIECE_TOKENS = 1000


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space, and the end of the text."""
    return [*(text or "").encode().translate(_LOWER).split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """``word binary, n bigint`` over all rows of ``text``; each text's end counts as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                              names=["word", "n"])

        found: Counter[bytes] = Counter()
        for batch in batches:
            for some in texts_of(batch[0]):
                for text in some:
                    found.update(tokens_of(text))
                if len(found) > 500_000:
                    yield rows()
                    found = Counter()
        yield rows()

    return (texts.select("text").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """The words above some count, at most ``most``: all, or as many as whole classes of similar counts allow.

    Counts that differ by about 1 % share a class. Only the sizes of the classes, under 3,000, decide where the line is drawn.
    """
    level = F.floor(F.log2("n") * 64)
    least, words = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        words += row.words
        if words > most:
            break
        least = row.level
    return counts.where(level >= least if least is not None else F.lit(False)).select("word", "n")


@dataclass
class Lexicon:
    """Frequent words with their counts, and the totals of each shared symbol."""

    frequent: dict[bytes, int]
    counts: np.ndarray
    shared: np.ndarray  # for each shared symbol: the log of its tokens + 0.1 * (its words + 1)
    tokens: int
    words: int

    @staticmethod
    def of(counts: DataFrame) -> Lexicon:
        top = sorted(frequent_words(counts).collect(), key=lambda row: (-row.n, bytes(row.word)))
        ending = F.crc32(F.substring("word", -3, 3)) % SHARED_SYMBOLS
        totals = np.zeros((SHARED_SYMBOLS, 2), np.int64)
        for row in counts.groupBy(ending.alias("symbol")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
            totals[row.symbol] = row.n, row.words
        tokens, words = totals.sum(0).tolist()
        for row in top[:OWN_SYMBOLS]:
            totals[shared_symbol(bytes(row.word))] -= row.n, 1
        return Lexicon({bytes(row.word): i for i, row in enumerate(top)}, np.array([row.n for row in top], np.float64),
                       np.log10(totals[:, 0] + ADDED * (totals[:, 1] + 1)), tokens, words)


def shared_symbol(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % SHARED_SYMBOLS


class Reader:
    """Turns texts into symbols, and sums up what the frequent words contribute to their scores."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.logs = np.log10(lexicon.counts + ADDED)
        self.known = dict(lexicon.frequent)
        self.first_rare = len(lexicon.frequent)

    def read(self, text: str | None) -> dict:
        words, known, first = tokens_of(text), self.known, self.first_rare
        if len(known) > REMEMBERED_WORDS:
            self.known = known = dict(self.lexicon.frequent)
        for word in words:
            if word not in known:
                known[word] = first + shared_symbol(word)
        ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        rare = ids >= first
        shares = np.where(rare, ids - first, 0)
        for at in np.flatnonzero(~rare & (ids >= OWN_SYMBOLS)):
            shares[at] = shared_symbol(words[at])
        common = ids[~rare]
        shared = ids >= OWN_SYMBOLS if first > OWN_SYMBOLS else rare
        return {"symbols": np.where(shared, OWN_SYMBOLS + shares, ids).astype(np.uint16).tobytes(),
                "n_tokens": len(words), "n_known": len(common), "log_counts": float(self.logs[common].sum()),
                "log_within": float(self.logs[common[common >= OWN_SYMBOLS]].sum() - self.lexicon.shared[shares[shared]].sum()),
                "rare": [{"word": word, "n": n} for word, n in Counter([words[i] for i in np.flatnonzero(rare)]).items()]}


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each state's symbols."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> Model:
        """Normalise expected counts; every symbol keeps a little of its overall share in each state."""
        start, step, emit = counts[:STATES] + 0.01, counts[STATES:STATES * (STATES + 1)], counts[STATES * (STATES + 1):]
        step, emit = step.reshape(STATES, STATES) + 0.01, emit.reshape(STATES, SYMBOLS)
        overall = emit.sum(0) + 0.01
        emit = emit + 5 * overall / overall.sum() + 1e-4
        return Model(*(part / part.sum(-1, keepdims=True) for part in (start, step, emit)))

    def forward(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled state probabilities after each token, the scales, and the probabilities of the tokens by state."""
        seen = self.emit.T[batch.symbols]
        states, scales = np.empty_like(seen), np.empty(len(seen))
        now = np.tile(self.start, (batch.active[0], 1))
        at = 0
        for n in batch.active:
            now = now[:n] * seen[at:at + n]
            scale = now.sum(1)
            now /= scale[:, None]
            states[at:at + n], scales[at:at + n] = now, scale
            now = now @ self.step
            at += n
        return states, scales, seen

    def log_likelihoods(self, batch: Batch) -> np.ndarray:
        """The exact log10 probability of each sequence of the batch; only the latest states are kept."""
        emit, now, at = self.emit.T, np.tile(self.start, (batch.active[0], 1)), 0
        total = np.zeros(len(batch.order))
        for n in batch.active:
            now = now[:n] * emit[batch.symbols[at:at + n]]
            scale = now.sum(1)
            total[batch.order[:n]] += np.log10(scale)
            now = (now / scale[:, None]) @ self.step
            at += n
        return total

    def expected_counts(self, batch: Batch) -> np.ndarray:
        """How often each first state, step and emission is expected in the batch."""
        states, scales, seen = self.forward(batch)
        ahead = seen / scales[:, None]  # becomes the weight of what follows, times the token's own probability
        posterior = np.empty_like(states)
        after, at = np.ones((0, STATES)), len(seen)
        for n in reversed(batch.active):
            at -= n
            after = np.concatenate([after, np.ones((n - len(after), STATES))])
            posterior[at:at + n] = states[at:at + n] * after
            ahead[at:at + n] *= after
            after = ahead[at:at + n] @ self.step.T
        before = batch.places_before()
        steps = self.step * (states[before].T @ ahead[batch.active[0]:])
        emitted = np.stack([np.bincount(batch.symbols, posterior[:, k], SYMBOLS) for k in range(STATES)])
        return np.concatenate([posterior[:batch.active[0]].sum(0), steps.ravel(), emitted.ravel()])


class Batch:
    """Sequences side by side: first all first symbols, then all second ones, and so on, longest sequence first."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        lengths = lengths[self.order]
        self.active = (len(lengths) - np.cumsum(np.bincount(lengths, minlength=lengths[0] + 1))[:-1]).tolist()
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        turn = np.argsort(position, kind="stable")
        self.symbols = np.concatenate([sequences[i] for i in self.order])[turn]

    def places_before(self) -> np.ndarray:
        """For each symbol that isn't its sequence's first, the place of the one before it."""
        active = np.array(self.active)
        return np.arange(active[0], len(self.symbols)) - np.repeat(active[:-1], active[1:])


def batches_of(column: pa.Array) -> Iterator[Batch]:
    """Batches of about ``BATCH_TOKENS`` symbols, in order of the rows."""
    some, size = [], 0
    for data in column:
        some.append(np.frombuffer(data.as_py(), np.uint16))
        size += len(some[-1])
        if size >= BATCH_TOKENS:
            yield Batch(some)
            some, size = [], 0
    if some:
        yield Batch(some)


def first_model(sequences: list[np.ndarray], rounds: int = 20) -> Model:
    """A model fitted to a few sequences, as a start; each begins in a random state.

    Emissions differ between all states from the outset, as training can't tell equal states apart.
    """
    random = np.random.default_rng(0)
    counts = np.concatenate([np.ones(STATES), (np.eye(STATES) * 50 + 1).ravel(), np.zeros(STATES * SYMBOLS)])
    for sequence in sequences:
        state = random.integers(STATES)
        counts[STATES * (STATES + 1):].reshape(STATES, SYMBOLS)[state] += np.bincount(sequence, minlength=SYMBOLS)
    model = Model.from_counts(counts)
    model.emit *= random.uniform(0.5, 1.5, model.emit.shape)
    model.emit /= model.emit.sum(1, keepdims=True)
    for _ in range(rounds if sequences else 0):
        model = Model.from_counts(model.expected_counts(Batch(sequences)))
    return model


def pieces_of(sequences: DataFrame) -> DataFrame:
    """``piece``: all rows of ``symbols, n_tokens``, cut after every ``PIECE_TOKENS`` symbols of two bytes."""
    size = 2 * PIECE_TOKENS
    last = F.floor((F.col("n_tokens") - 1) / PIECE_TOKENS).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("symbols", i * size + 1, F.lit(size)))
    return sequences.select(F.explode(pieces).alias("piece"))


def baum_welch(sequences: DataFrame, rounds: int = 3, first_pieces: int = 400) -> Model:
    """Fit a model to all rows of ``symbols, n_tokens``; every round sums expected counts over the whole table.

    The first guess comes from about ``first_pieces`` distinct pieces of all texts.
    """
    pieces = pieces_of(sequences)
    share = min(1.0, first_pieces / max(1, pieces.select(F.xxhash64("piece")).distinct().count()))
    some = pieces.where(F.pmod(F.xxhash64("piece"), F.lit(1_000_003)) < share * 1_000_003).distinct().collect()
    model = first_model([np.frombuffer(data, np.uint16) for data in sorted(bytes(row.piece) for row in some)])
    size = STATES * (STATES + 1) + STATES * SYMBOLS
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                for sequences in batches_of(batch[0]):
                    total += model.expected_counts(sequences)
            yield slot_rows(total)

        model = Model.from_counts(slot_totals(sequences.select("symbols").mapInArrow(count, "slot int, amount double"), size))
    return model


READ = ("symbols binary, n_tokens bigint, n_known bigint, log_counts double, log_within double, "
        "rare array<struct<word:binary,n:bigint>>")


def score_texts(docs: DataFrame, training, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``row_id, training, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    ``training`` is a boolean column: the rows to learn from (null: not). A
    token is known if it occurs in them; ``base_score`` is the log10 probability
    of the text under their token counts alone, ``score`` that under the model.
    A null text counts as empty and has one token, its end. Repeated rows and
    null or repeated ids give a row each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(row_id).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    counts = materialize(count_words(rows.where("training")), "word-counts")
    lexicon = Lexicon.of(counts)
    shared_lexicon = spark.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader(shared_lexicon.value)
        kind = pa.struct([("symbols", pa.binary()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("log_counts", pa.float64()), ("log_within", pa.float64()),
                          ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))])
        for texts in batches:
            yield pa.concat_arrays([pa.array([reader.read(t) for t in some], kind) for some in texts_of(texts)]
                                   or [pa.array([], kind)])

    read.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    told = rows.select("id", "training", F.arrow_udf(read, f"struct<{READ}>")("text").alias("read"))
    # Row numbers hold from here on, as the table is written out.
    told = materialize(told.select(F.monotonically_increasing_id().alias("row"), "id", "training", "read.*"), "read-texts")
    model = baum_welch(told.where("training").select("symbols", "n_tokens"))

    def likelihood(symbols: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.log_likelihoods(batch) for batch in batches_of(symbols))]))

    likelihood.__annotations__ = {"symbols": pa.Array, "return": pa.Array}
    rare = told.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
    count = F.coalesce("n", F.lit(0))
    rare = (rare.join(counts, "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(count + ADDED)).alias("rare_logs"),
                 F.sum(F.when(count > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    scale = float(np.log10(lexicon.tokens + ADDED * (lexicon.words + 1)))
    logs = F.coalesce("rare_logs", F.lit(0.0))
    return told.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(row_id), "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"), (F.col("log_counts") + logs - F.col("n_tokens") * scale).alias("base_score"),
        (F.arrow_udf(likelihood, "double")("symbols") + F.col("log_within") + logs).alias("score"))
