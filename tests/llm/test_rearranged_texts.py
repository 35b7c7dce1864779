"""Texts cut for filling in the middle, repeated word sequences and spelling variants, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tubewise.llm import fill_middle, repeated_words, spelling_variants as sv

DOCS = "doc_id bigint, text string, n int, form string, kept string"
LINES = re.compile(r"[^\n]*\n|[^\n]+")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcé😀") for _ in range(rng.randint(1, 4)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(6)]
    texts = ["".join((rng.choice(shared) if rng.random() < 0.4 else word()) + rng.choice(" \n\t ") for _ in range(rng.randint(0, 50))) for _ in range(70)]
    texts += [texts[4], texts[4], "", None, "\n", "\n" * 9, " \t", "one <S> two\nthree", "x\n" * 50_000, ("é" * 70_000 + "\n") * 3, "ab\n" + "\n" * 70_000 + "c"]
    rng.shuffle(texts)
    return [(i, t, 1, "f", "k") for i, t in enumerate(texts)] + [(None, texts[3], 1, "f", "k"), (5, texts[5], 1, "f", "k"), (None, texts[3], 1, "f", "k")]


@pytest.mark.parametrize("gaps", [1, 2, 3, 40, 4000])
def test_boundary_sets_select_every_line_end(gaps):
    rng = random.Random(gaps)
    text = "".join("\n" if rng.randrange(gaps) == 0 else "é" for _ in range(150_000))
    ends = fill_middle.line_ends(text)
    lines = LINES.findall(text)
    assert len(ends) == len(lines)
    upto = np.cumsum([0] + [len(line) for line in lines])
    for k in {0, 1, len(lines) // 2, len(lines) - 1, len(lines), *(rng.randint(0, len(lines)) for _ in range(300))}:
        assert ends.offset(k) == upto[k]


def test_every_container_is_used():
    kinds = [type(fill_middle.container(np.array(v))).__name__ for v in (range(0, 900, 9), range(0, 60_000, 3), range(5, 60_000))]
    assert kinds == ["ArrayContainer", "BitmapContainer", "RunContainer"]


def test_gaps_against_split_lines(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    for percent in (100, 40):
        done = fill_middle.with_gaps(docs, percent=percent)
        got = sorted((tuple(r) for r in done.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()), key=str)
        want = []
        for doc_id, text, *_ in rows:
            text = text or ""
            digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
            h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
            lines = LINES.findall(text)
            first, last = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
            p, m, s = "".join(lines[:first]), "".join(lines[first:last]), "".join(lines[last:])
            if not text or "<S>" in text or h[2] % 100 >= percent:
                want.append((doc_id, len(lines), "plain", None, None, text, text))
            elif h[3] % 100 < 50:
                want.append((doc_id, len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
            else:
                want.append((doc_id, len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
        assert got == sorted(want, key=str)


@pytest.mark.parametrize("sizes", [{}, {"pack_bytes": 3000, "slice_bytes": 500}])
@pytest.mark.parametrize("length", [5, 13])
def test_repeated_words_against_brute_force(spark, rows, length, sizes):
    words = [(float("inf") if i is None else i, WORDS.findall(t or "")) for i, t, *_ in rows]
    first = {}
    for doc_id, w in words:
        for j in range(len(w) - length + 1):
            key = tuple(w[j:j + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    want = []
    for doc_id, w in words:
        gone = [False] * len(w)
        for j in range(len(w) - length + 1):
            if first[tuple(w[j:j + length])] < doc_id:
                gone[j:j + length] = [True] * length
        want.append((doc_id, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    assert sum(r[2] for r in want) > 100
    done = repeated_words.without_repeated_words(spark.createDataFrame(rows, DOCS), length, **sizes).collect()
    got = [(float("inf") if r.doc_id is None else r.doc_id, r.n_words, sum(b - a for a, b in r.spans), bytes(r.kept).decode()) for r in done]
    assert sorted(got) == sorted(want)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("options", [{}, {"block_words": 25}])
def test_spelling_variants_against_all_pairs(spark, options):
    rng = random.Random(11)
    words = {"a", "b", "ab", "ba", "aa", "é", "aaaa", "aaaaa"}
    while len(words) < 500:
        word = rng.choice(sorted(words)) if rng.random() < 0.6 else "".join(rng.choice("abcéz") for _ in range(rng.randint(1, 12)))
        at = rng.randint(0, len(word))
        words.add(rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice("abé") + word[at:], word[:at] + "z" + word[at + 1:]]) or "q")
    counts = {w: rng.choice([1, 2, 10, 20, 100, 1000, 5000]) for w in sorted(words)}
    forms, want = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(word, v))
        forms[word] = near[0][1] if near and -near[0][0] >= 10 * n else None
        want[word] = [len(near)]
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (word, forms[word], root, n, want[word][0], counts.get(forms[word]))
    table = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n bigint")
    assert sorted(tuple(r) for r in sv.spelling_variants(table, **options).collect()) == sorted(want.values())
    assert any(w[1] and w[1] != w[2] for w in want.values())


def test_words_and_their_counts(spark, rows):
    texts = [(i, t) for i, t, *_ in rows] + [(900, "Façade Straße Straße, façades! ABCDEFGHÉ abcdefghÉ abcdefghé ab1cdefghi")]
    words = sv.document_words(spark.createDataFrame(texts, "doc_id bigint, text string"), 6)
    want = Counter()
    for _, text in texts:
        want.update("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(w) >= 6)
    assert {r.word: r.n for r in sv.vocabulary(words, 6).collect()} == {w: n for w, n in want.items() if n > 1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    for result in (fill_middle.with_gaps(empty), repeated_words.without_repeated_words(empty), sv.spelling_variants(sv.vocabulary(sv.document_words(empty)))):
        assert result.count() == 0
