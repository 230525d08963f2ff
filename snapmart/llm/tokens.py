"""Token ids of whole texts, from a public tokenizer file.

A byte-level BPE never merges across the start of a white-space run, nor from an
ASCII letter or digit to the punctuation behind it. Texts are cut at these places,
and every distinct piece goes through the tokenizer once. Pieces and their ids are
kept as Arrow arrays, which take a small part of the memory of Python objects.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts with white space other than blank and newline are encoded in one piece:
# Python and the tokenizer don't agree on all of those characters.
_UNUSUAL = re.compile(r"[\t\x0b-\x1f\x85\xa0 ᠎ -‏ -  ⁠　﻿]")
_BLOCK_BYTES = 1 << 22  # of text that is encoded at a time
_MOST_KNOWN_BYTES = 1 << 25
_SPACE, _ALPHANUMERIC, _PUNCTUATION = (
    np.array([f(chr(i)) for i in range(128)] + [False] * 128)
    for f in (" \n".__contains__, str.isalnum, string.punctuation.__contains__)
)
_loaded: dict[str, "Encoder"] = {}


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``.

    The contents travel with the tasks, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file that is text, as ``tokenizer_bytes`` reads it."""
    return tokenizer_bytes(name, folder).decode()


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, exactly as the tokenizer does for whole texts.

    So the name of an added token inside a text gives that token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()
        # A byte-level vocabulary writes each byte of a token as one character.
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.n_bytes[i] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def forget(self) -> None:
        """Drop all known pieces."""
        self.pieces, self.ids = pa.array([], pa.binary()), pa.array([], pa.binary())

    def _learn(self, new: pa.Array) -> None:
        """Encode new pieces. Those that end in no white space keep their limits in a
        joined text, where a newline parts those that start without; this costs one call for all."""
        pieces = new.to_pylist()
        joined = [p if p[0] in b" \n" else b"\n" + p for p in pieces if p[-1] not in b" \n"]
        ids = self._ids(b"".join(joined).decode())
        ends = np.cumsum([len(p) for p in joined], dtype=np.int64)
        last = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)
        data, limits, start, found = ids.tobytes(), iter(last.tolist()), 0, []
        for p in pieces:
            if p[-1] in b" \n":
                found.append(self._ids(p.decode()).tobytes())
            else:
                end = next(limits)
                found.append(data[start if p[0] in b" \n" else start + 4 : end])  # without the newline's id
                start = end
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(found, pa.binary())])

    def _block(self, texts: list[bytes]) -> list[bytes]:
        """Ids of some texts that are cut into pieces; none is empty."""
        data, limits = b"".join(texts), np.cumsum([0, *map(len, texts)])
        codes = np.frombuffer(data, np.uint8)
        space = _SPACE[codes]
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[1:] |= _PUNCTUATION[codes[1:]] & _ALPHANUMERIC[codes[:-1]]
        first[limits[:-1]] = True
        starts = np.flatnonzero(first)
        offsets = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        if self.pieces.nbytes + self.ids.nbytes > _MOST_KNOWN_BYTES:
            self.forget()
        known = len(self.pieces)
        at = pc.index_in(pieces.dictionary, self.pieces)
        if at.null_count:
            self._learn(pieces.dictionary.filter(at.is_null()))
            at = at.to_numpy(zero_copy_only=False)
            new = np.isnan(at)
            at[new] = known + np.arange(new.sum())
            at = pa.array(at.astype(np.int32))
        found = self.ids.take(at.take(pieces.indices))
        ends = np.frombuffer(found.buffers()[1], np.int32)[found.offset :][np.searchsorted(starts, limits)].tolist()
        ids = found.buffers()[2]
        return [ids[low:high].to_pybytes() for low, high in zip(ends, ends[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found: list[bytes] = [b""] * len(texts)
        places: list[int] = []
        block: list[bytes] = []
        held = 0
        for i, text in enumerate(texts):
            if text and (_UNUSUAL.search(text) or any(name in text for name in self.added)):
                found[i] = self._ids(text).tobytes()
            elif text:
                places.append(i)
                block.append(text.encode())
                held += len(block[-1])
            if block and (held >= _BLOCK_BYTES or i == len(texts) - 1):
                for place, ids in zip(places, self._block(block)):
                    found[place] = ids
                places, block, held = [], [], 0
        return found


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, built once per process."""
    if definition not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        _loaded.clear()
        _loaded[definition] = Encoder(definition)
    return _loaded[definition]
