"""Text operators on small tables against plain Python versions, round trips and held-out rows. All texts are made up."""

import collections
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from chainlens.llm import (bpe, code_search, decontaminate, jobs, language_id, line_dedup, markov, near_copies, quality,
                           url_rules, warc)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "a", "Ä ß\x1c日本 😀 x", "word " * 30_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd rows: null and repeated ids, null, empty, long and repeated texts, and columns named like results."""
    rows = [(i if i % 4 else None, text, "en", None, "x", 1) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, token_ids int")


def words(seed, count, vocabulary=3000):
    return [f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=count)]


def test_encoding_equals_tiktoken(spark, odd):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = ["a", "ab", "abra", " ", "\n", "é", "the", "ing", "==", "0", "日本", "😀", "\x1c", "'s", "z" * 40, " " * 9]
    texts = ["".join(random.Random(i).choices(pieces, k=20)) for i in range(2000)] + ["a" * 50_000, *ODD]
    codec = bpe.BytePairCodec(ranks)
    assert all(codec.encode(text or "") == reference.encode_ordinary(text or "") for text in texts)
    back = bpe.BytePairColumns(spark).decode(F.col("token_ids"))
    rows = bpe.encode_documents(odd).select("text", "score", back.alias("back")).collect()
    assert len(rows) == len(ODD) and all(bytes(r.back) == (r.text or "").encode() and r.score == "x" for r in rows)
    assert bpe.encode_documents(odd.limit(0)).count() == 0


def brute_components(texts, percent, size):
    def shingles(text):
        found = [w for w in (text or "").lower().replace("\n", " ").split(" ") if w]
        return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()

    sets, part = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = [new if p == old else p for p in part]
    return {i: (len(s), p) for i, (s, p) in enumerate(zip(sets, part))}


def near_copy_texts():
    """Groups of copies with more and more changed words, a shared passage, short texts, and unrelated ones."""
    passage, texts = words(1, 80), ["", "one", "one", "One two", "a b c d e", "a b c d f", None, "  "]
    for group, length in enumerate((12, 40, 150, 600)):
        base = words(group + 10, length)
        for copy in range(25):
            changed = list(base)
            for at in random.Random(copy).sample(range(length), min(length, copy * length // 400 + copy % 3)):
                changed[at] = f"new{copy}_{at}"
            texts.append(" ".join(changed))
    texts += [" ".join(passage + words(i + 100, 10 + i % 30)) for i in range(60)]
    return texts + [" ".join(words(i + 300, 30)) for i in range(20)]


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5)])
def test_near_copies_equal_brute_force(spark, percent, size):
    texts = near_copy_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = near_copies.link_near_copies(docs, percent, size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts, percent, size)


def test_near_copies_in_blocks_find_what_hubs_miss(spark):
    limit = near_copies.Similarity(80, 5)
    texts = near_copy_texts()
    sets = {near_copies.set_id(s): s for t in texts if len(s := near_copies.shingles(t, 5))}
    sketches = spark.createDataFrame([(i, len(s), bytearray(near_copies.sketch(s, 512))) for i, s in sets.items()],
                                     "set_id long, n long, short binary")
    shared = spark.createDataFrame([(1, i) for i in sets], "key long, set_id long")
    none = spark.createDataFrame([], "a long, b long")
    found = {(r.a, r.b) for r in near_copies.remaining_pairs(shared, none, sketches, limit, block=10).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and limit.linked(sets[a], sets[b])}
    assert similar and similar <= found


@pytest.mark.parametrize("sizes", [(40, 45), (1000, 1100), (5000, 20_000)])
def test_sketches_never_differ_in_more_bits_than_sets(sizes):
    shared, *others = (np.random.default_rng(i).integers(0, 1 << 63, n, np.uint64) for i, n in enumerate((3000, *sizes)))
    a, b = (np.unique(np.concatenate([shared, other])) for other in others)
    distance = near_copies.sketch_distance(near_copies.full_sketch(a), near_copies.full_sketch(b))
    assert 0 < distance <= len(np.setxor1d(a, b))
    assert near_copies.sketch_distance(near_copies.full_sketch(a), near_copies.full_sketch(a)) == 0


def test_near_copies_of_odd_rows(odd):
    rows = near_copies.link_near_copies(odd).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.component_id) for r in rows if r.n_shingles == 0} == {(None, None), (1, 1), (2, 2), (3, 3)}
    assert near_copies.link_near_copies(odd.limit(0)).count() == 0


def test_languages_of_held_out_rows(spark, sf001, odd):
    found = jobs.identify_languages(spark, sf001).join(jobs.read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language_id.train(odd.withColumn("lang", F.lit("xx")))
    rows = odd.select("text", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert [r.f.language for r in rows] == ["und"] * 4 + ["xx"] * 5
    nothing = language_id.train(odd.limit(0))
    assert {r[0].language for r in odd.select(language_id.identify(F.col("text"), nothing)).collect()} == {"und"}


def test_warc_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é b\n", "<p>x</p>"), (2, None, None), (3, "http://b", ""), (4, "http://c", "<p>x</p>"),
             (5, "http://c", "é" * 70_000), (6, "http://d", "<p>x</p>"), (None, "http://e", "only")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, refers_to string")
    sums = []
    for run, parts in (("one", 1), ("two", 3)):
        manifest = warc.write_warc(df.repartition(parts), str(tmp_path / run), file_bytes=300, shard_bytes=50_000)
        sums.append(sorted((r.name, r.sha256) for r in manifest.collect()))
    assert sums[0] == sums[1] and len(sums[0]) > 2
    assert not [name for name in os.listdir(tmp_path / "one") if name.startswith("_")]
    found = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "one")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 6), 2: ("revisit", 3), 3: ("response", None), 4: ("revisit", 6), 5: ("response", None),
        6: ("response", None), None: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_digest == warc.sha1_base32(payload) and found[page_id].payload_bytes == len(payload)
        assert found[page_id].record_type == "revisit" or bytes(found[page_id].payload) == payload
    assert warc.write_warc(df.limit(0), str(tmp_path / "none")).count() == 0


def test_code_search_equals_brute_force(spark):
    random_vectors = np.random.default_rng(3).standard_normal((600, 40))
    vectors = [(i, v.tolist()) for i, v in enumerate(random_vectors)] + [(600 + i, random_vectors[0].tolist()) for i in range(20)]
    df = spark.createDataFrame([*vectors, (700, None), (None, vectors[1][1]), (701, [1.0])], "vec_id long, embedding array<double>")
    asked = df.where("vec_id % 50 = 0")
    found = collections.defaultdict(list)
    for r in code_search.nearest_codes(df, asked, 7, index_block=150, query_block=4).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.vec_id))
    signs = {i: np.array(v) > 0 for i, v in vectors}
    assert found == {q: sorted((int((signs[q] != s).sum()), i) for i, s in signs.items())[:7] for q in range(0, 601, 50)}
    assert code_search.nearest_codes(df.limit(0), asked.limit(0)).count() == 0


def test_vectors_are_compared_with_those_of_their_length(spark):
    lengths = {i: 24 if i < 30 else 23 for i in range(40)} | {40: 25}
    vectors = {i: np.random.default_rng(i).standard_normal(n) for i, n in lengths.items()}
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + [(41, [])], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in code_search.nearest_codes(df, df, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.distance, r.vec_id))
    assert found == {q: sorted((int(((a > 0) != (b > 0)).sum()), i) for i, b in vectors.items() if len(a) == len(b))[:5]
                     for q, a in vectors.items()}


def test_boilerplate_goes_and_copies_stay(spark, odd):
    rows = [(i, f"Menu | Home\nstory {i} " + " ".join(words(i, 20)) + f"\n{'Rare' if i < 2 else i}", "big") for i in range(40)]
    rows += [(100 + i, "copied text\nof two lines", "copies") for i in range(9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()}
    assert clean == {i: text.replace("Menu | Home\n", "") for i, text, _ in rows}
    same = line_dedup.drop_boilerplate(odd)
    assert same.columns == odd.columns and sorted(map(str, same.collect())) == sorted(map(str, odd.collect()))


def test_pages_that_are_nearly_all_boilerplate_are_cleaned(spark):
    menu = "Menu | Home | Products | Contact"
    rows = [(i, f"{menu}\nstory {i} " + " ".join(words(i, 20)), "big") for i in range(40)]
    rows += [(50, f"{menu}\n{menu}\nhi", "big"), (51, menu, "big"), (52, f"{menu}\nhi", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(df).collect()}
    assert clean == {i: text.replace(f"{menu}\n", "") for i, text, _ in rows} | {51: "", 52: f"{menu}\nhi"}


def test_the_share_of_other_pages_decides(spark):
    """On a host of four pages a line that all have goes, however it ends; pages that are alone, and copies, stay whole."""
    rows = [(i, f"Menu\t{end}\nstory {i}", "four") for i, end in enumerate(["", "\r", " ", "\t\r"])]
    rows += [(10, "Menu\nalone", "one")] + [(20 + i, "Menu\ncopied", "copies") for i in range(30)]
    near = [(50 + i, "\n".join([*(f"line {j}" for j in range(10) if i < 2), f"own {i}"]), "near") for i in range(60)]
    clean = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows + near, "doc_id long, text string, source string")).collect()}
    assert clean == {i: f"story {i}" for i in range(4)} | {i: text for i, text, _ in rows[4:] + near}


def brute_hits(text, items):
    split = lambda t: "".join(c.lower() if c.isascii() and c.isalpha() else c if c.isdigit() or ord(c) > 127 else " " for c in t or "").split(" ")
    own = [w for w in split(text) if w]
    hit, found = set(), set()
    for item, passage in items:
        theirs = [w for w in split(passage) if w]
        size = min(10, len(theirs))
        for start in range(len(theirs) - size + 1 if theirs else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == theirs[start:start + size]:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return len(own), len(hit), sorted(found)


def test_benchmark_hits_equal_brute_force(spark, odd):
    items = [(i, " ".join(words(i, 14, 60))) for i in range(12)] + [(12, "Short-item, here"), (13, None), (14, "..."), (15, items_text())]
    texts = [" ".join(words(50 + i, 30, 60) + words(i % 12, 14, 60)[i % 4:i % 4 + 9 + i % 5] + ["end"]) for i in range(40)]
    texts += ["a SHORT item! here b", *filter(lambda t: not t or len(t) < 1000, ODD), items_text()]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):
        rows = df.select("text", decontaminate.benchmark_hits(F.col("text"), bench, block_bytes).alias("h")).collect()
        for r in rows:
            count = sum(x["last"] - x["first"] + 1 for x in r.h.ranges)
            assert (r.h.n_words, count, r.h.item_ids) == brute_hits(r.text, [i for i in items if i[1]])
    cut = decontaminate.cut_contaminated(spark.createDataFrame([("Say: Short item here, now",)], "text string"), bench)
    assert cut.first().text == "Say: , now"
    assert decontaminate.drop_contaminated(odd, bench.limit(0)).count() == len(ODD)


def items_text():
    return "é" + " ".join(words(99, 12, 60))


def test_equal_windows_are_stored_and_met_once():
    index = decontaminate.WindowIndex([(1, "a " * 2000), (2, "a " * 12 + "b"), (3, "c")])
    hashes, starts, owners, bounds = index.windows[10]
    assert len(hashes) == len(starts) == 2 and sorted(owners.tolist()) == [1, 2, 2] and bounds[-1] == 3
    found = index.hits("x " + "a " * 20_000 + "c")
    assert found == {"n_words": 20_002, "ranges": [{"first": 1, "last": 20_001}], "item_ids": [1, 2, 3]}
    assert index.hits("b " + "a " * 9 + "b")["item_ids"] == [2]


def test_frequent_words_end_between_classes_of_counts(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), n) for i, n in enumerate([900, 50, 50, 7, 7, 7, 1, 1])], "word binary, n long")
    for most, want in ((100, 8), (8, 8), (7, 6), (6, 6), (5, 3), (2, 1), (0, 0)):
        assert markov.frequent_words(counts, most).count() == want
    assert markov.frequent_words(counts.limit(0)).count() == 0


def test_markov_scores_are_probabilities(spark, odd):
    random_words = random.Random(5)
    texts = [" ".join(random_words.choice(group) for _ in range(40)) for i in range(200)
             for group in [["a", "b", "c"] if i % 2 else ["x", "y", "z"]]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "unseen word a")], "doc_id long, text string")
    rows = {r.doc_id: r for r in markov.score_texts(df, F.col("doc_id") < 150).collect()}
    counts = collections.Counter(w for t in texts[:150] for w in [*t.split(), "\n"])
    size, kinds = sum(counts.values()), len(counts)
    for i, text in [*enumerate(texts), (900, ""), (901, "unseen word a")]:
        tokens = [*text.split(), "\n"]
        base = sum(math.log10((counts[t] + 0.1) / (size + 0.1 * (kinds + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(t in counts for t in tokens), size)
        assert rows[i].base_score == pytest.approx(base)
    held_out = [rows[i] for i in range(150, 200)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 50 * 8  # it tells the two kinds of texts apart
    assert markov.score_texts(odd, F.lit(True)).count() == len(ODD) and markov.score_texts(odd.limit(0), F.lit(True)).count() == 0


def test_markov_states_differ_where_all_texts_are_long(spark):
    choices = random.Random(6)
    texts = [" ".join(choices.choices(group, k=2500)) for _ in range(20) for group in ("abc", "xyz")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = markov.score_texts(df, F.col("doc_id") < 30).where("NOT training").collect()
    assert len(rows) == 10 and all(r.score > r.base_score + 0.25 * r.n_tokens for r in rows)  # log10(6 / 3) a word at best
    emit = markov.first_model([]).emit
    assert len(np.unique(emit, axis=0)) == markov.STATES


def test_forward_recursion_sums_over_all_paths():
    model = markov.first_model([np.arange(6, dtype=np.uint16), np.array([3, 3, 1], np.uint16)], 2)
    sequences = [np.array(s, np.uint16) for s in ([3, 1, 4], [1], [4, 4])]
    for sequence, found in zip(sequences, model.log_likelihoods(markov.Batch(sequences))):
        total = 0.0
        for path in np.ndindex(*[markov.STATES] * len(sequence)):
            chance = model.start[path[0]]
            for k, (state, symbol) in enumerate(zip(path, sequence)):
                chance *= model.emit[state, symbol] * (model.step[path[k - 1], state] if k else 1)
            total += chance
        assert found == pytest.approx(math.log10(total))


def test_url_rules(spark):
    urls = ["http://Sub.Example.org/en/12?q", "https://x.org", "ftp://example.org/es/#a", "http://a.com/fr/1", "http://borg/x", None,
            "no scheme", "http://com/de/"] + [f"http://s{i}.net/{'spam/win' if i % 2 else 'news'}/{i}" for i in range(60)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    labels = pages.where("page_id between 8 and 47").select("page_id", (F.col("page_id") % 2 == 1).alias("bad"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels, jobs.URL_RULES).collect()}
    assert [rows[i] for i in range(8)] == [
        ("sub.example.org", "/en/12", "example.org/en/1", "block"), ("x.org", "", None, "allow"),
        ("example.org", "/es/", "example.org/es/", "block"), ("a.com", "/fr/1", "com/fr/", "allow"), ("borg", "/x", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("com", "/de/", "com/de/", "block")]
    assert all(rows[i + 8][3] == ("block" if i % 2 else "allow") for i in range(60))
    assert url_rules.judge_urls(pages, labels.limit(0), jobs.URL_RULES).count() == len(urls)


def test_tokens_that_always_occur_together_are_mined_as_one(spark):
    """40 bad URLs share 25 words, half of them two more; single combinations would be over 33 million."""
    shared = [f"path:s{i}" for i in range(25)]
    rows = [([*shared, *(["path:x", "path:y"] if i % 2 else []), f"path:own{i}"], True) for i in range(40)] + [(["path:x", "path:good"], False)] * 60
    rules = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, bad boolean"))
    assert {frozenset(map(tuple, r.tokens)) for r in rules.collect()} == {
        frozenset(some) for some in ([tuple(sorted(shared))], [("path:y",)], [tuple(sorted(shared)), ("path:y",)],
                                     [tuple(sorted(shared)), ("path:x",)], [("path:x",), ("path:y",)],
                                     [tuple(sorted(shared)), ("path:x",), ("path:y",)])}
    urls = [("one", ["path:s7"]), ("none", ["path:x", "path:new"]), ("pair", ["path:y", "path:x"]), ("empty", [])]
    urls = spark.createDataFrame(urls, "key string, tokens array<string>")
    assert {r.key for r in url_rules.blocked_by_rules(urls, rules).collect()} == {"one", "pair"}


def test_urls_are_judged_by_the_labels_of_their_documents(spark, tmp_path):
    endings = ["", ".html", "/", "?page=2", "#top"]
    urls = [f"http://{'bad' if doc % 3 == 0 else 'good'}.net/en/{doc}{endings[doc % 5]}" for doc in range(1000, 1090)]
    spark.createDataFrame([*enumerate(urls), (90, None), (91, "http://good.net/")], "page_id long, url string").write.parquet(
        str(tmp_path / "pages.parquet"))
    spark.createDataFrame([(doc, int(doc % 3 > 0)) for doc in [*range(1000, 1060), *range(60)]], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    rows = {r.page_id: r.verdict for r in jobs.judge_page_urls(spark, str(tmp_path)).collect()}
    assert rows == {i: "block" if "bad" in url else "allow" for i, url in enumerate(urls)} | {90: "allow", 91: "allow"}


def test_copies_count_once_in_training_samples(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(language_id, "fit_ftrl", lambda rows, labels, classes, size: fitted.append(labels) or np.zeros(
        (size + 1, classes), np.float32))
    texts = [(f"{' '.join(words(i, 12))} {'.' * (i % 7)}", i % 2) for i in range(400)]
    for copied in range(0, 12, 2):
        df = spark.createDataFrame(texts + [texts[copied]] * 300, "text string, label int")
        model = quality.train(df, quality.rated(df), per_label=100)
        assert all(60 < (model.labels == label).sum() < 140 for label in (0, 1))
        language_id.train(df.select("text", F.col("label").cast("string").alias("lang")), per_language=100)
        assert all(45 < (fitted[-1] == label).sum() < 115 for label in (0, 1))  # a fifth is held back


def test_quality_of_held_out_rows(spark, sf001, odd):
    found = jobs.score_quality(spark, sf001).join(jobs.read(spark, sf001, "labels"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97
    model = quality.train(odd.limit(0), quality.rated(odd.limit(0).selectExpr("text", "1 AS label")))
    assert {r[0] for r in odd.select(quality.quality_score(F.col("text"), model)).collect()} == {0.5}


def test_pipeline_keeps_clean_documents_and_one_copy(spark, sf001):
    docs = jobs.read(spark, sf001, "documents")
    out = corpus_pipeline.run(spark, sf001)
    labels = jobs.read(spark, sf001, "labels")
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert out.where("decodes").count() == len(kept) > 0.75 * docs.count()
    assert out.join(labels.where("quality = 0"), "doc_id").count() <= 1


def test_near_copy_stage_keeps_every_distinct_text_once(spark):
    """Ids may repeat or be null; rows without words stay."""
    long = " ".join(words(1, 60))
    rows = [(1, long), (1, "another text with the same id"), (2, long), (1, long), (None, "nobody's text"), (None, long), (3, None), (3, None), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, None)
    assert kept.columns == docs.columns
    assert collections.Counter(r.text for r in kept.collect()) == {
        long: 1, "another text with the same id": 1, "nobody's text": 1, None: 2, " ": 1}
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), None).count() == 0
