"""Corpus operators against brute force on small tables with odd rows: nulls, empty texts, ties, repeats, clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tubewise.llm import (
    embedding_dedup, exact_dedup, mixing, piece_encoding, piece_model, repeated_spans, sharding, simhash_dedup, token_counts, toxicity, warc,
)

DOCS = "doc_id bigint, text string, source string, size int, kept string, print string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    shared = [" ".join(word() for _ in range(rng.randint(8, 40))) for _ in range(5)]
    rows = [" ".join(rng.choice(shared) if rng.random() < 0.3 else word() for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return rows + [rows[3], rows[3].upper(), rows[3], "", None, " \t\n", "a" * 300, "x " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 5}", 1, "k", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, texts[8], "s1", 1, "k", "p")], DOCS).cache()


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups(docs):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lower(r.text), []).append(r.doc_id)
    found = exact_dedup.text_groups(docs, leaves=16, fan_in=4).collect()
    for got in found:
        same = next(ids for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == got.text_sha256)
        best = max((i for i in same if i is not None), default=None)
        assert (got.keep_id, got.group_size) == (best, len(same)) and (got.doc_id == best or not got.kept)
    assert sorted(r.text_sha256 for r in found if r.kept) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in groups)
    left = exact_dedup.one_of_each_text(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(i for i in ids if i is not None) for ids in groups.values())


@pytest.mark.parametrize("one_of_each", [exact_dedup.one_of_each_text, simhash_dedup.one_of_each_group])
def test_rows_that_repeat_an_id_or_have_none_leave_one_copy(spark, one_of_each):
    texts = {None: "a page landed again and again without any id", 7: "another page landed under one id", 8: "a third page that landed once"}
    rows = [(None, texts[None])] * 20 + [(7, texts[7])] * 20 + [(7, texts[7].upper()), (None, texts[7]), (3, texts[8]), (8, texts[8])]
    left = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert sorted(r.text.lower() for r in left) == sorted(texts.values())
    assert {r.doc_id for r in left} == {None, 7, 8 if one_of_each is exact_dedup.one_of_each_text else 3}


def test_mix_reaches_targets_and_repeats_itself(docs):
    sizes = mixing.document_sizes(docs)
    plan = mixing.sampling_plan(sizes)
    got = mixing.mixed(sizes, plan).collect()
    total = sum(r.size for r in got)
    by_source = {}
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, [r.target, r.source_size, 0])[2] += r.taken
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken - target) <= 2 and target <= 2 * size for target, size, taken in by_source.values())
    weight = dict(zip(sorted(by_source, key=lambda s: (s is None, s)), [5, 2, 1] * 3))
    free = {s: t / weight[s] for s, (t, size, _) in by_source.items() if t < 2 * size - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed(sizes, mixing.sampling_plan(sizes)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mix_takes_the_lowest_ranks(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 1, 5, 80, 3000])) for i in range(600)]
    sizes = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint").withColumn("preference", mixing.preference(F.col("size")))
    got = mixing.mixed(sizes, mixing.sampling_plan(sizes)).collect()
    for source in ("a", "b", "c", None):
        mine = [r for r in got if r.source == source]
        copies, part = divmod(mine[0].target / mine[0].source_size, 1)
        left = round(mine[0].target - copies * mine[0].source_size)

        def rank(r):
            draw = xxhash.xxh64_intdigest((17).to_bytes(4, "little"), xxhash.xxh64_intdigest(r.doc_id.to_bytes(8, "little"), 42))
            u = ((draw >> 12) + 0.5) / 2 ** 52
            return u / (1 - u) / (part / (1 - part) * math.log2(r["size"] + 2)) if part else 0

        for r in sorted(mine, key=rank):
            extra = min(r["size"], left)
            left -= extra
            assert abs(r.taken - copies * r["size"] - extra) <= 1


def test_preferred_documents_are_sampled_more_often(spark):
    sizes = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).cast("long").alias("size"), F.expr("if(id % 2 = 0, 4.0, 1.0)").alias("preference"))
    got = mixing.mixed(sizes, mixing.sampling_plan(sizes, share=0.5)).filter("taken > 0").groupBy(F.expr("doc_id % 2").alias("odd")).count()
    count = {r.odd: r["count"] for r in got.collect()}
    assert sum(count.values()) == 2000 and count[0] > 1.6 * count[1]


def test_shards_are_equal_and_gapless(spark):
    rows = [(i, f"text {i}" * (i % 9) if i % 3 else "the same text everywhere") for i in range(3000)] + [(None, None), (7, None)]
    got = sharding.sharded(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=5, pieces=3).collect()
    assert len(got) == len(rows)
    size = [sum(r["size"] for r in got if r.shard == s) for s in range(5)]
    assert max(size) - min(size) < 0.02 * sum(size)
    for s in range(5):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))


def test_shards_one_after_another_are_all_documents_in_key_order(spark, tmp_path):
    rows = [(i, f"text {i}" if i % 3 else "the same text everywhere") for i in range(900)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    want = [tuple(r)[:2] for r in docs.withColumn("key", sharding.sort_key()).orderBy("key").collect()]
    got = sharding.sharded(docs, shards=4, pieces=3).collect()
    assert [(r.doc_id, r.text) for r in sorted(got, key=lambda r: (r.shard, r.slot))] == want
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    files = [spark.read.parquet(str(tmp_path / "shards" / f"shard={s}")).coalesce(1).collect() for s in range(4)]
    assert [tuple(r) for part in files for r in part] == want


def test_fingerprints_and_components(docs):
    def plain(text):
        words = [w for w in lower(text).replace("\t", " ").replace("\n", " ").split(" ") if w]
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {r.doc_id: plain(r.text) for r in docs.collect() if r.doc_id is not None}
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect() if r.doc_id is not None}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == want
    assert simhash_dedup.one_of_each_group(docs).columns == docs.columns


@pytest.mark.parametrize("crowded", [1, 64])
def test_linked_fingerprints_join_what_brute_force_joins(spark, crowded):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (1 << 64) - 1 for b in base for _ in range(15)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = simhash_dedup.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "p bigint"), 2, crowded).collect()

    def components(links):
        label = {p: p for p in signed}
        for _ in signed:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    brute = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert brute and components([(r.a, r.b) for r in pairs]) == components(brute)


def test_vectors_against_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 12))
    rows[100:200] = rows[rng.integers(0, 100, 100)] + rng.normal(0, 0.05, (100, 12))
    rows[200:220] = rows[0]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, block=50).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(300)])
    assert len(got) == 306 and (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(6))


@pytest.mark.parametrize("free", [3, 6, 64])
def test_recall_of_vectors_that_vary_in_few_directions(spark, free):
    rng = np.random.default_rng(free)
    rows = rng.normal(size=(2000, free)) @ rng.normal(size=(free, 64)) + rng.normal(0, 0.05, (2000, 64))
    rows[1000:] = rows[:1000] + rng.normal(size=(1000, free)) @ rng.normal(size=(free, 64)) * 0.15
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i] for i in range(2000)])
    assert want.sum() > 500 and (found <= want).all() and found.sum() >= 0.97 * want.sum()


def test_vectors_of_each_length_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=(4, 9, 16)[i % 3]).tolist()) for i in range(90)]
    rows += [(100 + i, (np.array(v) * 3 + 0.001).tolist()) for i, v in rows[:60]] + [(200, [1.0, 2.0]), (201, [1.0, 2.0]), (202, [1.0]), (60, rows[60][1])]
    got = sorted(tuple(r)[:3] for r in embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect())
    unit = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    linked = [[len(a) == len(b) and a @ b >= 0.95 for b in unit] for a in unit]
    root = [i for i, _ in rows]
    for _ in rows:
        root = [min(r for r, near in zip(root, line) if near) for line in linked]
    assert got == sorted((i, sum(line) - 1, r) for (i, _), line, r in zip(rows, linked, root))


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    bodies = ["<p>é</p>" * 700, "", None, "x", "x", "<p>é</p>" * 700, "end\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, "http://a.example/ü \n" if i else None, b) for i, b in enumerate(bodies)], "page_id bigint, url string, html string")
    files = warc.write_archives(pages, str(tmp_path / "archives"))
    assert files.agg(F.sum("records")).first()[0] == len(bodies)
    chunks = warc.read_archives(files, str(tmp_path)).collect()
    for i, body in enumerate(bodies):
        mine = sorted((c for c in chunks if c.record_id == i), key=lambda c: c.chunk)
        first = min(j for j, b in enumerate(bodies) if (b or "") == (body or ""))
        data = (body or "").encode()
        assert mine[-1].last and mine[-1].payload_bytes == len(data)
        assert mine[-1].payload_digest == warc._base32(hashlib.sha1(data).hexdigest())
        assert mine[-1].refers_to == (None if first == i else first)
        assert first != i or b"".join(c.data for c in mine) == data


def test_token_counts_and_ids_match_the_library(docs):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    ranks = token_counts.piece_ranks(piece_model.read_model(file))
    for text in piece_encoding.PARITY_TEXTS + tuple(" " * n + "b" for n in range(60)):
        assert token_counts.count_tokens(text, token_counts.WordCounts(ranks)) == len(library.encode(text)), repr(text)
    want = sorted(len(library.encode(r.text or "")) for r in docs.collect())
    assert sorted(r.n_tokens for r in token_counts.with_token_counts(docs, file).collect()) == want
    coded = piece_encoding.encoded(docs, file).collect()
    assert sorted(len(r.tokens) for r in coded) == want and all(r.round_trip for r in coded)


def test_each_word_is_encoded_once():
    class Counting:
        asked: list[str] = []

        def encode_batch_fast(self, words, add_special_tokens):
            self.asked += words
            return [SimpleNamespace(ids=[len(word)]) for word in words]

    find = piece_encoding.WordTokens(Counting(), most=3)
    texts = pa.array([" a bb  a", "", " bb", "c "], pa.large_string())
    words, bounds = piece_encoding.words_of(texts)
    assert words.to_pylist() == [" a", " bb", "  a", " bb", "c", " "] and bounds.tolist() == [0, 3, 3, 4, 6]
    sizes = [np.frombuffer(ids, np.int32).tolist() for ids in find([" a", " bb", "  a"]) + find([" bb", " " * 80])]
    assert sizes == [[2], [3], [3], [3], [80]] and find([" a"]) == find([" a"])
    assert Counting.asked == [" a", " bb", "  a", " " * 80, " a"]


def test_new_words_and_texts_are_encoded_in_small_parts():
    class Counting:
        asked: list[int] = []

        def encode_batch_fast(self, words, add_special_tokens):
            self.asked.append(len(words))
            return [SimpleNamespace(ids=[int(word)]) for word in words]

    found = piece_encoding.WordTokens(Counting())([str(i) for i in range(20_000)])
    assert np.frombuffer(b"".join(found), np.int32).tolist() == list(range(20_000)) and max(Counting.asked) <= 4096
    texts = ["a" * 10, None, "", "b" * 250, "c", "d" * 99, "e"]
    batch = pa.record_batch({"doc_id": range(7), "text": texts})
    parts = [part.column(1).to_pylist() for part in piece_encoding.small_parts(batch, most=100)]
    assert sum(parts, []) == texts and len(parts) > 2
    assert all(sum(len(text or "") for text in part[1:]) <= 100 for part in parts)
    assert not list(piece_encoding.small_parts(batch.slice(0, 0)))


def test_models_with_pieces_across_words_encode_whole_texts(spark, tmp_path):
    import sentencepiece

    file = str(tmp_path / "small.model")
    with open(file, "wb") as out:
        sentencepiece.SentencePieceTrainer.train(
            sentence_iterator=iter(["one two three", "two  three four", "three four five six"] * 20), model_writer=out, model_type="bpe", vocab_size=300,
            byte_fallback=True, normalization_rule_name="identity", remove_extra_whitespaces=False, split_by_whitespace=False, minloglevel=2)
    assert not piece_model.splits_at_spaces(piece_model.read_model(file))
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = ["two three", "two  three ", "", None, "four é six"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    coded = sorted(piece_encoding.encoded(docs, file).collect())
    assert [r.tokens for r in coded] == [library.encode(text or "") for text in texts]
    assert all(r.round_trip for r in coded)


def test_unigram_models_are_rebuilt():
    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), ("ab", -2.5, 1), ("▁ab", -3.5, 1)]
    model = piece_model.PieceModel(pieces, piece_model.UNIGRAM, False, b"", True, True, True)
    assert piece_encoding.build_tokenizer(model).encode("  abba  ab").tokens == ["▁ab", "b", "a", "▁ab"]


def test_toxicity_finds_terms_and_pairs():
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(10, 1000, 40)).astype(np.int32) for _ in range(1500)]
    pair = rng.integers(0, 4, 1500)
    rows = [np.unique(np.concatenate((r, [k for k in (1, 2) if p & k]))).astype(np.int32) for r, p in zip(rows, pair)]
    labels = (pair == 3).astype(float)
    model = toxicity.fit(rows[:1000], labels[:1000], 10)
    assert ((model.scores(rows[1000:]) >= 0.5) == labels[1000:]).mean() > 0.98
    assert len(model.scores([np.empty(0, np.int32)])) == 1


def test_toxicity_finds_a_pair_of_terms_as_common_in_clean_texts():
    rng = np.random.default_rng(7)
    rows, labels = [], []
    for i in range(6000):
        kind = i % 20  # half of the toxic rows have both terms, half of the clean rows either one
        labels.append(float(kind < 2))
        extra = {0: [1, 2], 1: [3]}.get(kind, [1] if kind < 11 else [2])
        rows.append(np.unique(np.concatenate((rng.integers(10, 1000, 40), extra))).astype(np.int32))
    labels = np.array(labels)
    assert not toxicity.telling_slots(rows[:4000], labels[:4000], 1 << 10)[[1, 2]].any()
    model = toxicity.fit(rows[:4000], labels[:4000], 10)
    assert ((model.scores(rows[4000:]) >= 0.5) == labels[4000:]).mean() > 0.99


def test_toxicity_scores_are_sums_over_terms_and_pairs():
    rng = np.random.default_rng(2)
    model = toxicity.FactorizationMachine(0.3, rng.normal(0, 0.2, 64) * rng.integers(0, 2, 64), rng.normal(0, 0.2, (64, 3)))
    rows = [np.sort(rng.choice(64, n, replace=False)).astype(np.int32) for n in (0, 1, 2, 9, 30)]
    for got, row in zip(model.scores(rows, block=2), rows):
        pairs = sum(model.vectors[a] @ model.vectors[b] for i, a in enumerate(row) for b in row[:i])
        assert got == pytest.approx(1 / (1 + np.exp(-(0.3 + model.weights[row].sum() + pairs))))


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, "calm words" if i % 2 else "vile words") for i in range(400)] + [(None, "vile"), (7, None), (8, ""), (8, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (3, None)], "doc_id bigint, label int")
    model = toxicity.fit_documents(docs, labels)
    scored = docs.select("text", toxicity.toxicity_score(F.col("text"), model, spark).alias("score")).collect()
    assert len(scored) == 404 and all((r.score >= 0.5) == ("vile" in r.text) for r in scored if r.text)
    assert len({r.score for r in scored if not r.text}) == 1
    nothing = toxicity.fit_documents(docs.limit(0), labels)
    assert {r[0] for r in docs.select(toxicity.toxicity_score(F.col("text"), nothing, spark)).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("options", [{"bucket_rows": 20}, {"crowded": 2}])
def test_repeated_passages(docs, options):
    length, rows = 40, docs.collect()
    data, starts = [(r.text or "").encode() for r in rows], {}
    for i, text in enumerate(data):
        for j in range(len(text) - length + 1):
            starts.setdefault(text[j:j + length], []).append((i, j))
    gone = [np.zeros(len(t), bool) for t in data]
    for places in starts.values():
        for i, j in places if len(places) > 1 else ():
            gone[i][j:j + length] = True
    want = sorted((str(r.doc_id), bytes(np.frombuffer(t, np.uint8)[~g])) for r, t, g in zip(rows, data, gone))
    got = repeated_spans.without_repeats(docs, length, gram=8, **options).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == want


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], DOCS)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for result in (
        exact_dedup.one_of_each_text(empty), mixing.mixed_documents(empty), sharding.sharded(empty), simhash_dedup.one_of_each_group(empty),
        token_counts.with_token_counts(empty, file), piece_encoding.encoded(empty, file), repeated_spans.without_repeats(empty),
        embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")),
        warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "none")),
    ):
        assert result.count() == 0
