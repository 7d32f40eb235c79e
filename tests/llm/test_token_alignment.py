"""The alignment of two tokenizers against a walk over the tokens. All texts are made up for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainlens.llm import token_alignment

ODD = [None, "", " ", "a", "<|endoftext|> x", "▁ is lost", "Ä ß\x1c日本 😀 x", "same text here", "same text here", " " * 200_000 + "x",
       "word " * 30_000]


def walk(text, first, names, second):
    """``(first ids, second ids, groups, links)`` of a text, all empty if a tokenizer doesn't give it back."""
    empty = [], [], [], []
    if not text:
        return empty
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    bytes_a = [bytes(map(token_alignment.byte_of, names[i])) for i in a]
    bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return empty
    groups, links, i, j, end_a, end_b, start = [], [], 0, 0, len(bytes_a[0]), len(bytes_b[0]), (0, 0)
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            groups.append(",".join(map(str, a[start[0]:i + 1])) + "|" + ",".join(map(str, b[start[1]:j + 1])))
            start = i + 1, j + 1
            if i + 1 == len(a):
                return a, b, groups, links
        if step_a:
            i += 1
            end_a += len(bytes_a[i])
        if step_b:
            j += 1
            end_b += len(bytes_b[j])


@pytest.mark.parametrize("most", [0, 40, 1 << 20])
def test_alignment_equals_a_walk_over_the_tokens(spark, most):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    names = {i: name for name, i in first.get_vocab().items()}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    parts = ["the ", "token", "isation", " of", "\n", "é", "日本", "😀", "  ", "1234", "'s", "ing", "==", "z" * 9]
    texts = ODD + ["".join(random.Random(i).choices(parts, k=30)) for i in range(200)]
    docs = spark.createDataFrame([(i // 2, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, n_a int")
    told = [walk(text, first, names, second) for text in texts]
    counts = Counter(link for *_, links in told for link in set(links))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    want = [(i // 2, len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[0]] for link in links),
             sum(counts[link] for link in links), ";".join(groups)) for i, (a, b, groups, links) in enumerate(told)]
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs, most=most).collect())) == sorted(want)


def test_empty_table(spark):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
