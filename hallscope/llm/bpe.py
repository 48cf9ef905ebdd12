"""Byte-pair encoding by an automaton built from the merges of a tokenizer file.

The automaton reads tokens: its state is the token read last, and a path
spells an encoding exactly if byte-pair merging gives the same tokens.  It
starts with the single bytes, each of which may follow each.  Every merge of
``a`` and ``b`` then adds one gadget, in the order of the merges:

* the arc from ``a`` to ``b`` goes, as these two are merged from now on;
* the new token can be reached from where ``a`` could, and leads where ``b``
  led.

Copied arcs are not stored.  A gadget remembers its two parts and its number,
and an arc is looked up in the parts of the younger token (:meth:`Automaton.leads`).

Texts are split into words first, as the tokenizer's pattern says, and each
word follows the arcs whose labels spell it.
Decoding joins the bytes that the arcs stand for.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.llm.batches import text_steps

#: The tokenizer's own pattern for words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space by the same rule: the separator controls U+001C to U+001F do not count.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Stretches that hold whole words: words never cross the change from white space to other characters.
_STRETCH = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Words, arcs and fitting arcs that a worker keeps, up to twice as many (some 160, 100 and 170 bytes each).
WORDS_KEPT, ARCS_KEPT, FITTING_KEPT = 1 << 18, 1 << 17, 1 << 16
#: Longest text remembered.
REMEMBERED_CHARS = 40
#: Bytes ahead by which the fitting arcs are remembered.
AHEAD = 5


class Memory(dict):
    """Results of a function by argument, except for long texts.

    After every ``size`` results, those not asked for since the last time go."""

    def __init__(self, make: Callable, size: int):
        self.make, self.size, self.before = make, size, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= REMEMBERED_CHARS:
            if len(self) >= self.size:
                self.before = dict(self)
                self.clear()
            self[key] = value
        return value


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes get the
    characters from U+0100 on, in order.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Automaton:
    """The tokens of a byte-level BPE file as states and arcs."""

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the JSON text of the file; other kinds than plain byte-level BPE are refused."""
        spec = json.loads(tokenizer)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("not a plain byte-level BPE tokenizer")

        def spelled(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.number = {spelled(token): number for token, number in model["vocab"].items()}
        self.label = {number: token for token, number in self.number.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.label.update({number: text.encode() for text, number in self.special.items()})
        # Per token: when its gadget was added (bytes: at 0), and its parts.
        self.born = {self.number[bytes([b])]: 0 for b in range(256)}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        #: Every beginning of a token, with the token and its length if it is one.
        self.begins: dict[bytes, tuple[int, int] | None] = {bytes([b]): (self.number[bytes([b])], 1) for b in range(256)}
        self.leads = Memory(lambda pair: self._leads(*pair), ARCS_KEPT)
        self.near = Memory(self._fitting, FITTING_KEPT)
        for time, merge in enumerate(model["merges"], 1):
            left, right = map(spelled, merge.split(" ") if isinstance(merge, str) else merge)
            self._add_gadget(time, left, right)
        self.longest = max(map(len, self.begins))

    def _add_gadget(self, time: int, left: bytes, right: bytes) -> None:
        a, b, token = self.number[left], self.number[right], self.number[left + right]
        if token in self.born:
            raise ValueError(f"two merges give {left + right!r}")
        if a in self.born and b in self.born and self._leads(a, b, time):  # else the two never meet
            self.merged[a, b] = self.born[token] = time
            self.parts[token] = a, b
            for end in range(1, len(left + right)):
                self.begins.setdefault((left + right)[:end], None)
            self.begins[left + right] = token, len(left + right)

    def _leads(self, a: int, b: int, before: int = 1 << 62) -> bool:
        """Whether an arc leads from ``a`` to ``b``, as far as gadgets from before that time tell."""
        while self.merged.get((a, b), before) >= before:
            if not (self.born[a] or self.born[b]):
                return True
            if self.born[a] > self.born[b]:  # copied from the right part, before the merge took its arc
                before, a = self.born[a], self.parts[a][1]
            else:  # copied from the left part, after that
                before, b = self.born[b] + 1, self.parts[b][0]
        return False

    def _fitting(self, ahead: bytes) -> tuple[tuple[int, int], ...]:
        """``(token, length)`` of each token that ``ahead`` begins with, the longest first."""
        found = []
        for length in range(1, len(ahead) + 1):
            if ahead[:length] not in self.begins:
                break
            found.append(self.begins[ahead[:length]])
        return tuple(filter(None, reversed(found)))

    def encode_word(self, word: bytes) -> list[int]:
        """The only path that spells ``word``.

        The longest arc that fits is tried first.  Each beginning of a word has
        one path too, so a place that leads nowhere is never entered again.
        """
        leads, near, begins = self.leads, self.near, self.begins
        path: list[int] = []
        starts, start, dead = [], 0, set()
        while start < len(word):
            ahead = word[start:start + AHEAD]
            if ahead in begins:  # a longer token may fit
                ahead = word[start:start + self.longest]
            for token, length in near[ahead]:
                if (not path or leads[path[-1], token]) and start + length not in dead:
                    path.append(token)
                    starts.append(start)
                    start += length
                    break
            else:
                dead.add(start)
                path.pop()
                start = starts.pop()
        return path

    def encoder(self) -> Callable[[str], bytes]:
        """Function from a text to its token numbers, as the bytes of 32-bit integers."""
        def several(stretch: str) -> bytes:
            one = stretch.isalpha() or stretch[0] == " " and stretch[1:].isalpha()
            words = [stretch] if one else WORD.findall(stretch)
            return array("i", self.encode_word(stretch.encode())).tobytes() if len(words) == 1 else b"".join([known[w] for w in words])

        def plain(text: str) -> bytes:
            return b"".join(map(known.__getitem__, _STRETCH.findall(text)))

        known = Memory(several, WORDS_KEPT)
        if not self.special:
            return plain
        marks = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

        def encode(text: str) -> bytes:
            pieces = marks.split(text)
            if len(pieces) == 1:
                return plain(text)
            return b"".join([array("i", [self.special[piece]]).tobytes() if k % 2 else plain(piece) for k, piece in enumerate(pieces)])

        return encode


@lru_cache(1)
def _compiled(tokenizer: str) -> tuple[Automaton, Callable[[str], bytes]]:
    """The automaton and its encoder, built once in each worker."""
    automaton = Automaton(tokenizer)
    return automaton, automaton.encoder()


def tokenizer_text(path: str | None = None) -> str:
    """A tokenizer file's text; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _with_column(docs: DataFrame, source: str, name: str, kind: str, convert: Callable[[pa.Array], Iterator[pa.Array]]) -> DataFrame:
    """``docs`` with the column ``name`` (added or replaced) that ``convert`` makes of ``source``, piece by piece."""
    schema = docs.withColumn(name, F.lit(None).cast(kind)).schema
    place = schema.fieldNames().index(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for values in convert(batch.column(source)):
                columns = batch.slice(first, len(values)).columns
                columns[place:place + 1] = [values]
                yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())
                first += len(values)

    return docs.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``docs`` with the token numbers of each whole text in the array column ``name``.

    ``tokenizer`` is the text of the tokenizer's file (:func:`tokenizer_text`).
    No tokens are added; a special token's own text inside a document becomes
    that token.  A null or empty text has no tokens.  A column called ``name``
    is replaced; rows are independent of each other, so repeated ids or rows
    make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(texts: pa.Array) -> Iterator[pa.Array]:
        encode = _compiled(shared.value)[1]
        for _, step in text_steps(texts):
            found = [encode(t or "") for t in step]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return _with_column(docs, text, name, "array<int>", convert)


def decode_tokens(docs: DataFrame, tokenizer: str, token_ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token numbers of each row spell, special tokens included.

    Bytes that are no UTF-8 become U+FFFD; unknown numbers and nulls spell
    nothing, and a null array gives the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(arrays: pa.Array) -> Iterator[pa.Array]:
        label = _compiled(shared.value)[0].label
        spelled = np.full(max(label) + 2, b"", object)  # the last place is for what is unknown
        spelled[list(label)] = list(label.values())
        for first in range(0, len(arrays), 1000):
            own = arrays.slice(first, 1000)
            sizes = np.cumsum([0, *pc.fill_null(pc.list_value_length(own), 0).to_pylist()]).tolist()
            tokens = pc.fill_null(own.flatten(), -1).to_numpy(zero_copy_only=False)
            pieces = spelled[np.where((tokens < 0) | (tokens > max(label)), -1, tokens)].tolist()
            yield pa.array([b"".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip(sizes, sizes[1:])], pa.string())

    return _with_column(docs, token_ids, name, "string", convert)
