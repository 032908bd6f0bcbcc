import functools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from amity.llm.packing import LENGTH, best_fit, evolve, pack_documents
from amity.llm.token_files import BLOCK, TokenFile, pack, read_token_files, unpack, write_token_files
from amity.llm.tokens import Encoder
from amity.session import work_path

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "  ", "a", " a", "a ", "a b", "a  b", "a   b  ", "\n", "a\nb", "a \n b", "re.\nTo the", "don't I'll 'tis x's",
       "É.\n\nÀ  b", "tab\t tab", "<|endoftext|> <|startoftext|> a", "x²y 12345 ½", "Σας ΟΔΟΣ", "é ́e", "ﬁ Ⅷ", "  a b",
       "a,b;c!! d%%% e### f&&& |", "日本語 テキスト", "😀 a😀b", "\x00\x01 a", "İstanbul", "a .b ,c", "1.5,6 a.b", "...,", "é,", "a\x1fb", ".a", "a.\n", "\n.a", "x'.s", "Über Ärger ÀÈ Ñandú ßa ×÷ ÿ", "word " * 3000, "x" * 5000]


@functools.cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def plain(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def texts():
    r = random.Random(5)
    parts = ["the", "Of", " ", "  ", "\n", ".", ",", "'s", "é", "12", "<|", "–", "\t", "!?", "ing", "\r\n", "\u0301", "\xa0", "²"]
    return ODD + ["".join(r.choice(parts) for _ in range(r.randint(1, 40))) for _ in range(400)]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_white_space_and_special_tokens_stay_together(path):
    r = random.Random(9)
    parts = ["a", "b.", ",", " ", "\n", "\xa0", "\u2003", "\x85", "\t", "\x0b", "\u3000", "\r"]
    some = ["Hello world\n\xa0\nNext line", "a \xa0 \xa0 b", "x<|endoftext|>y. <|ENDOFTEXT|>, <|StartOfText|>"]
    some += ["".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(20_000)]
    ids, counts = Encoder(path).encode(pa.array(some))
    for text, own in zip(some, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert own.tolist() == plain(path, text), repr(text)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_give_the_ids_of_whole_texts(path):
    all_texts = texts()
    for some in (all_texts, all_texts[7:9], []):
        ids, counts = Encoder(path).encode(pa.array(some, pa.string()))
        got = np.split(ids, np.cumsum(counts)[:-1]) if some else []
        for text, own in zip(some, got, strict=True):
            assert own.tolist() == plain(path, text), repr(text)


def test_forgetting_pieces_keeps_ids_right(monkeypatch):
    monkeypatch.setattr("amity.llm.tokens.MEMORY", 30)
    encoder = Encoder(BYTES)
    for text in texts() * 2:
        assert encoder.encode(pa.array([text], pa.string()))[0].tolist() == plain(BYTES, text), repr(text)
        assert len(encoder.known) == len(encoder.starts) == len(encoder.sizes)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_bit_fields_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint32)
    assert unpack(pack(ids, width), width)[:1000].tolist() == ids.tolist()
    assert len(pack(ids, width)) == 16 * 8 * width


def documents(spark):
    rows = [(i * 7 % 443, t, 1) for i, t in enumerate(texts())]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)


def test_files_hold_all_ids_in_order(spark):
    rows, docs = documents(spark)
    files = write_token_files(docs, BYTES, work_path(spark, "tokens"))
    start, want = 0, []
    for d, text, _ in sorted(rows, key=lambda x: x[0]):
        ids = plain(BYTES, text) + [0]
        want.append((d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in read_token_files(files).collect()) == want
    file = TokenFile(files.orderBy("first_doc_id").first().url)
    ids = np.concatenate([x for _, _, x in file.documents()])
    assert file.ids(3, 40).tolist() == ids[3:40].tolist() and file.n_ids == len(ids)
    assert file.block == BLOCK
    assert read_token_files(write_token_files(docs.limit(0), BYTES, work_path(spark, "tokens"))).count() == 0


def test_every_token_has_one_place(spark):
    rows, docs = documents(spark)
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    placed = pack_documents(docs, WORDS).collect()
    text = {d: t for d, t, _ in rows}
    for d in {*text}:
        own = sorted((r for r in placed if r.doc_id == d), key=lambda r: r.start)[::2 if d == 3 else 1]
        ids = np.array(plain(WORDS, text[d]) + [0], "<u4")
        assert [r.start for r in own] == list(range(0, len(ids), LENGTH))
        assert all(r.piece * LENGTH == r.start and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for content in sequences.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= LENGTH
    assert len(sequences) <= -(-sum(r.length for r in placed) // LENGTH) + 1
    assert pack_documents(docs.limit(0), WORDS).count() == 0


def test_evolution_improves_on_best_fit():
    r = random.Random(8)
    # Triples that fill a sequence exactly, which best fit alone doesn't find.
    sizes = [x for _ in range(60) for a in [r.randint(25, 35)] for b in [r.randint(30, 40)] for x in (a, b, 100 - a - b)]
    start = best_fit(sizes, list(range(len(sizes))), [], 100)
    found = evolve(sizes, [], 100, seed=1)
    assert sorted(i for b in found for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in found)
    assert 60 <= len(found) <= len(start)
