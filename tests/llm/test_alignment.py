import os
import random
from collections import Counter
from functools import reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from snapmart.llm.alignment import Fragment, align, joined, ranges, words_of
from tests.llm.corpora import frame, odd_documents


def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def by_hand(rows):
    """Each text encoded in one call, and every pair of tokens compared."""
    definition, model = files()
    a = Tokenizer.from_str(definition)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in plain} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in plain)}
    name = {i: bytes(byte[c] for c in t) for t, i in a.get_vocab().items() if i < 50256}

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    def spans(ids, of):
        at = 0
        for i in ids:
            yield at, at + len(of(i)), i
            at += len(of(i))

    texts, holders = [], Counter()
    for _, text in rows:
        ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        data = [b"".join(map(of, x)) for of, x in zip((name.get, piece), ids)]
        left, right = [list(spans(x, of)) for x, of in zip(ids, (name.get, piece))] if text and data[0] == data[1] == (" " + text).encode() else ([], [])
        links, start = [], 0
        for low, high, i in left:
            while start < len(right) and right[start][1] <= low:
                start += 1
            n = start
            while n < len(right) and right[n][0] < high:
                links.append((i, right[n][2]))
                n += 1
        texts.append((left, right, links))
        holders.update(set(links))
    highest = {}
    for (i, _), n in holders.items():
        highest[i] = max(n, highest.get(i, 0))
    for (doc_id, _), (left, right, links) in zip(rows, texts):
        groups, shared = [], {e for _, e, _ in left} & {e for _, e, _ in right}
        for side in (left, right):
            lists = [[]]
            for _, end, i in side:
                lists[-1].append(str(i))
                if end in shared:
                    lists.append([])
            groups.append(",".join(x) for x in lists[:-1])
        groups = ["|".join(x) for x in zip(*groups)]
        best = sum(holders[x] == highest[x[0]] for x in links)
        yield doc_id, len(left), len(right), len(groups), len(links), best, sum(holders[x] for x in links), ";".join(groups)


ODD = [
    (1, None), (2, ""), (3, " "), (4, "a  b\n\n c"), (5, "x\ty\t  z \t"), (6, "<|endoftext|> <s> plain </s>"), (7, "a ▁ b"), (8, "　　w  v "),
    (None, "a b"), (9, "café \U0001f600\x00 \r\n q\x1c r"), (9, "repeated id"), (10, "\n"), (11, "abc" * 40), (12, "नम 你好 " * 9), (13, "x▁" * 30),
]


@pytest.mark.parametrize("size, block", [(1 << 16, 1 << 22), (40, 500)])
def test_equals_comparing_all_tokens(spark, size, block):
    rows = ODD + odd_documents(400 if size > 40 else 4)
    rows = [(i, t if size > 40 or t is None else t[:300]) for i, t in rows]
    found = align(frame(spark, rows).repartition(5), *files(), size=size, block=block).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_hand(rows), key=str)


def test_fragments_join_in_any_order():
    rng = random.Random(2)
    some = lambda: (bytes(rng.randrange(256) for _ in range(4 * rng.randrange(3))), b"")
    for _ in range(50):
        parts = [Fragment(some(), *((None, (b"", b"")) if rng.random() < 0.4 else ([], some())), n) for n in range(7)]
        whole = reduce(joined, parts)
        while len(parts) > 1:
            at = rng.randrange(len(parts) - 1)
            parts[at : at + 2] = [joined(*parts[at : at + 2])]
        assert parts[0] == whole


def test_ranges_cover_a_text_once_and_cut_inside_words():
    data = b" " + b" ".join(b"word%d" % i for i in range(500)) + b" " + b"y" * 9000 + b" end"
    found = list(ranges(data, 700))
    assert [low for low, *_ in found] == [0, *(high for _, high, *_ in found[:-1])] and found[-1][1] == len(data)
    assert any(data[high - 1 : high + 1].isalnum() for _, high, *_ in found) and len(found) < 12
    assert "".join(words_of(data.decode())) == data.decode()


def test_empty_table(spark):
    assert align(frame(spark, []), *files()).count() == 0
