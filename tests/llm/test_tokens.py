import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from snapmart.llm import packing, token_store
from snapmart.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpora import frame, odd_documents

CASES = [
    "a  b   c\n\n d \n  e  ", "  lead", "it's  \n\n\n x's\n", "x\ty 　z", "\n", "", None, "a<|endoftext|> b \n<|endoftext|>\n",
    "É1a2 ..!? \n", "word" * 3000, "\x00 \x1c  a", "🙂🙂 ok",
]


@pytest.fixture(scope="module")
def ids_of():
    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tool.encode(text or "", add_special_tokens=False).ids


def test_equals_encoding_whole_texts(ids_of):
    texts = CASES + [t for _, t in odd_documents(200)]
    tool = Encoder(tokenizer_file())
    for _ in range(2):  # the second time all pieces are known
        assert [np.frombuffer(b, "<u4").tolist() for b in tool.encode(texts)] == [ids_of(t) for t in texts]


def test_random_mixtures_of_space_and_punctuation(ids_of):
    parts = [*"aZ é\n\n   .,'\"1½_-—…ß漢🙂\t", "'s", "'ll", "\n \n", "The", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    assert [np.frombuffer(b, "<u4").tolist() for b in Encoder(tokenizer_file()).encode(texts)] == list(map(ids_of, texts))


def test_a_word_is_encoded_once_whatever_stands_behind_it():
    tool = Encoder(tokenizer_file())
    sent, encode = [], tool._ids
    tool._ids = lambda text: sent.append(text) or encode(text)
    tool.encode([f"x {word}{mark} y" for word in ("apples", "oranges") for mark in ("", ",", ".", "!", "?", ");")])
    assert "".join(sent).count("apples") == "".join(sent).count("oranges") == 1


def test_known_pieces_take_little_memory():
    tool = Encoder(tokenizer_file())
    text = " ".join(f"w{i}" for i in range(100_000))
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    tool.encode([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 8_000_000


def rows():
    return [(5000 - i, t) for i, t in enumerate(CASES)] + [(7, "same"), (7, "same"), (7, "other"), (None, "no id")] + odd_documents(300)


def test_stored_ids_come_back_in_order(spark, scratch_dir, ids_of):
    path = f"{scratch_dir}/ids"
    token_store.write_ids(frame(spark, rows()), path, tokenizer_file(), end_id=2, shard_tokens=5000)
    found = sorted(token_store.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows()), key=lambda i: -1 if i is None else i)
    assert sorted((str(r.doc_id), r.ids) for r in found) == sorted(
        (str(i), np.array(ids_of(t) + [2], "<u4").tobytes()) for i, t in rows()
    )
    at = 0
    for r in found:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    some = token_store.find_ids(spark, path, [7, None, 4990, -3, 10**12]).collect()
    assert sorted(map(tuple, some), key=str) == sorted(
        (tuple(r) for r in found if r.doc_id in (7, None, 4990)), key=str
    )


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 20_000)
    index = token_store.PerfectHash.build(np.unique(keys))
    assert sorted(index.slots(np.unique(keys))) == list(range(len(np.unique(keys))))


def test_packed_pieces_hold_every_id_once(spark, ids_of):
    given = rows()
    found = packing.pack(frame(spark, given), tokenizer_file(), held=40).collect()
    sequences = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length == len(r.ids) // 4 > 0
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 and n & (n - 1) == 0 for n in sequences.values())
    assert all(sequences[r.sequence_id] == r.sequence_length for r in found)
    expected = sorted(zlib.crc32(np.array(ids_of(t) + [1], "<u4").tobytes()) for i, t in given if i != 7)
    whole = {}
    for r in sorted((r for r in found if r.doc_id != 7), key=lambda r: r.start):
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    assert sorted(map(zlib.crc32, whole.values())) == expected
    assert sum(r.length for r in found if r.doc_id == 7) == sum(len(ids_of(t)) + 1 for i, t in given if i == 7)
    assert packing.pack(frame(spark, []), tokenizer_file()).count() == 0
