"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is parsed and rebuilt as a tokenizer: its normaliser, the marker
for spaces, unigram scores or byte-pair merges, and the fall-back to bytes.
Where no piece reaches into the next word, texts are cut into words and each
distinct one is encoded once; Python workers keep the tokens of those they have
seen. New words are encoded in one call by two threads, or by as many as the task
has CPUs (``spark.task.cpus``). The tokens of every whole text are decoded again
to check that it doesn't change.
``check_parity`` compares the rebuilt tokenizer with the model's own library.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tubewise.llm.piece_model import BPE, BYTE, NORMAL, SPACE, UNIGRAM, UNKNOWN, PieceModel, read_model, splits_at_spaces
from tubewise.llm.worker_memory import release_memory

#: Texts in which spaces, bytes outside the vocabulary and marker characters meet.
PARITY_TEXTS = (
    "", " ", "   ", "a", " a", "a ", "two  spaces", "tab\tand\nline\r\n", "▁", "a▁b", "<s> </s> <unk> <0x0A>",
    "naïve café", "日本語", "\U0001f600‍\U0001f525", "\x00\x01", " " * 37 + "x" + " " * 21, "aaaaaaaaaaaaaaaa", "It's 3.14159, isn't it?",
)


def merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score first."""
    ids = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
    found = []
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = text[:cut], text[cut:]
            if left in ids and right in ids:
                found.append((-pieces[i][1], i, ids[left], ids[right], left, right))
    return [pair[4:] for pair in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The ``tokenizers`` equivalent of a SentencePiece model; no string in a text is special."""
    unknown = next(i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN)
    if model.kind == BPE:
        vocabulary = {text: i for i, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(vocabulary, merges(model.pieces), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([piece[:2] for piece in model.pieces], unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and byte-pair models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] * model.dummy_prefix + [normalizers.Replace(" ", SPACE)] * model.escape_spaces
    tokenizer.normalizer = normalizers.Sequence(steps)
    if splits_at_spaces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()] + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix)
    return tokenizer


def check_parity(tokenizer: Tokenizer, model_file: str, texts: tuple | list = PARITY_TEXTS) -> None:
    """Raise unless both libraries give ``texts`` the same ids."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(list(texts), num_threads=1)
    for text, want, got in zip(texts, own, tokenizer.encode_batch(list(texts), add_special_tokens=False)):
        if want != got.ids:
            raise ValueError(f"the rebuilt tokenizer differs on {text!r}: {got.ids} instead of {want}")


def piece_bytes(model: PieceModel) -> pa.Array:
    """What each piece stands for in a text, by id."""
    return pa.array([
        bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(SPACE, " ").encode() for text, _, kind in model.pieces], pa.large_binary())


def words_of(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All words, each with the spaces before it, and the places among them where each text begins and the last one ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    space = np.frombuffer(data or b"", np.uint8)[:bounds[-1]] == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, bounds[-1])), data])
    return words, np.searchsorted(starts, bounds)


def small_parts(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """All rows of ``batch`` in order, in parts that exceed ``most`` bytes of text (the second column) by one text at most."""
    filled = pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False).cumsum() // most
    edges = np.unique([0, *np.flatnonzero(np.diff(filled)) + 1, batch.num_rows])
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield batch.slice(start, end - start)


class WordTokens:
    """Tokens of words, as bytes of 32-bit ids; keeps those of short words until it holds ``most``.

    The tokenizer describes each token at many times the size of its id, so new
    words are given to it ``block`` at a time.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 200_000, block: int = 4096):
        self.tokenizer, self.most, self.block = tokenizer, most, block
        self.kept: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self.kept]
        fresh = {}
        for at in range(0, len(new), self.block):
            part = new[at:at + self.block]
            fresh.update((word, array("i", e.ids).tobytes()) for word, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)))
        found = [fresh[word] if word in fresh else self.kept[word] for word in words]
        if len(self.kept) + len(fresh) > self.most:
            self.kept.clear()
        self.kept.update((word, ids) for word, ids in fresh.items() if len(word) <= 64)
        return found


@cache
def _worker_tokens(state: str) -> WordTokens:
    """The tokenizer and the words that this Python process keeps from one task to the next."""
    os.environ.setdefault("RAYON_NUM_THREADS", str(max(2, TaskContext.get().cpus())))
    return WordTokens(Tokenizer.from_str(state))


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, tokens (ids), n_tokens, round_trip (whether decoding gives the text back).

    Reads ``doc_id`` and whole ``text``; a null text counts as empty and has no
    tokens. A text with the marker character itself decodes to one with a space
    there, so ``round_trip`` is false. ``model_file`` is on the driver's disk.
    """
    model = read_model(model_file)
    tokenizer = build_tokenizer(model)
    check_parity(tokenizer, model_file)
    by_word = splits_at_spaces(model) and model.escape_spaces and not model.charsmap and not model.trim_spaces
    if by_word:
        tokenizer.normalizer = tokenizer.pre_tokenizer = None
    state, pieces = tokenizer.to_str(), piece_bytes(model)
    prefix = pa.scalar(" " * model.dummy_prefix, pa.large_string())
    empty = pa.scalar("", pa.large_string())

    def tokens_of(texts: pa.Array, marked: pa.Array, find: WordTokens) -> pa.ListArray:
        if by_word:
            words, bounds = words_of(pc.replace_substring(marked, SPACE, " "))
        else:
            words, bounds = texts, np.arange(len(texts) + 1)
        distinct = words.dictionary_encode()
        spelt = pc.replace_substring(distinct.dictionary, " ", SPACE) if by_word else distinct.dictionary
        found = find(spelt.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()).astype(np.int32), np.frombuffer(b"".join(found), np.int32))
        ends = np.append(0, sizes[distinct.indices.to_numpy()].cumsum())
        return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), lists.take(distinct.indices).flatten())

    def decoded(tokens: pa.ListArray) -> pa.Array:
        """The texts that ``tokens`` stand for, with the space put before each."""
        _, offsets, data = pieces.take(tokens.values).buffers()
        bounds = np.frombuffer(offsets, np.int64)[tokens.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(bounds), data])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _worker_tokens(state)
        for batch in batches:
            for part in small_parts(batch):
                texts = part.column(1).cast(pa.large_string()).fill_null("")
                marked = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(prefix, texts, empty))
                tokens = tokens_of(texts, marked, find)
                same = pc.equal(decoded(tokens), marked.cast(pa.large_binary()))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens, tokens.value_lengths(), same], ["doc_id", "tokens", "n_tokens", "round_trip"])
            release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, tokens array<int>, n_tokens int, round_trip boolean")


def document_tokens(spark, folder: str) -> DataFrame:
    """The tokens of every document, with a check that they decode to its text."""
    return encoded(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
