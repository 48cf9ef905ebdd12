"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of four characters.  A run
of characters is packed into one 64-bit key, and the models lie in sorted
arrays of these keys.  A text gets the language under whose model its
characters cost the fewest bits on average.  How many bits are usual is
measured on labelled documents that the models have not seen; a text far
above that is rejected.

The models are fitted on about ``docs_per_language`` documents of each
language, which bounds their size; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.llm.batches import text_steps

ORDER = 4
_CHAR = 16  # bits of one character in a key
_SLICE = 1 << 20
#: Labelled documents from which on a language can spare some for its limit.
ENOUGH_DOCS = 10
#: Characters whose bits make up the confidence in a language.
CONFIDENT_CHARS = 20


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter in 16 bits, or 0."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0]) % 0xFFFF or 1
    return table


def char_keys(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, key)`` of each character of the texts, in slices.

    Letters count without case; all that stands between two letters counts
    as one blank.  A key holds a character and the three before it.
    """
    decoded = [(t or b"").decode("utf-8", "replace") for t in texts]
    lengths = np.array([len(t) for t in decoded])
    codes = np.frombuffer("".join(decoded).encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = _letters()[codes]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = chars != 0
    keep[1:] |= (chars[:-1] != 0) & (owner[1:] == owner[:-1])
    chars, owner = chars[keep], owner[keep]
    for start in range(0, len(chars), _SLICE):
        end = min(start + _SLICE, len(chars))
        key = chars[start:end].astype(np.uint64)
        for back in range(1, ORDER):
            earlier = np.zeros(end - start, np.uint64)
            skip = max(0, back - start)
            same = owner[start + skip:end] == owner[start + skip - back:end - back]
            earlier[skip:] = chars[start + skip - back:end - back] * same
            key |= earlier << np.uint64(_CHAR * back)
        yield owner[start:end], key


def _cut(keys: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` characters of each key."""
    return keys & np.uint64((1 << (_CHAR * order)) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return place, table[place] == keys if len(table) else np.zeros(len(keys), bool)


class CharModel:
    """Interpolated Kneser-Ney model over packed keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, alphabet: int):
        self.uniform = 1.0 / alphabet
        self.orders: list[tuple[np.ndarray, ...]] = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        for k in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            before, at, kinds = np.unique(keys >> np.uint64(_CHAR), return_inverse=True, return_counts=True)
            total = np.bincount(at, counts, len(before))
            self.orders.insert(0, (keys, np.maximum(counts - discount, 0) / total[at], before, discount * kinds / total))
            # Below the top, a run counts once for each character seen before it.
            keys, counts = np.unique(_cut(keys, k - 1), return_counts=True)
            counts = counts.astype(np.float64)

    def probability(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Chance of each key's last character after the ones before it."""
        if order == 0:
            return np.full(len(keys), self.uniform)
        lower = self.probability(_cut(keys, order - 1), order - 1)
        runs, own, before, left = self.orders[order - 1]
        place, seen = _find(runs, keys)
        context, known = _find(before, keys >> np.uint64(_CHAR))
        return np.where(seen, own[place], 0.0) + np.where(known, left[context], 1.0) * lower


class LanguageModels:
    """The models of all languages, with one table of bits for every run that any of them has seen."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        alphabet = len(np.unique(np.concatenate([_cut(k, 1) for k, _ in counts.values()]))) + 1 if counts else 1
        self.models = [CharModel(*counts[x], alphabet) for x in self.languages]
        self.keys = np.unique(np.concatenate([counts[x][0] for x in self.languages])) if counts else np.zeros(0, np.uint64)
        self.bits = self._bits(self.keys)

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        return np.array([-np.log2(m.probability(keys)) for m in self.models], np.float32).reshape(len(self.models), len(keys))

    def cross_entropy(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and the number of characters."""
        total, n = np.zeros((len(self.models), len(texts))), np.zeros(len(texts), np.int64)
        for owner, keys in char_keys(texts):
            place, seen = _find(self.keys, keys)
            n += np.bincount(owner, minlength=len(texts))
            rare, which = np.unique(keys[~seen], return_inverse=True)
            rest = self._bits(rare)
            for k, bits in enumerate(self.bits):
                cost = bits[place] if len(bits) else np.zeros(len(keys), np.float32)
                cost[~seen] = rest[k][which]
                total[k] += np.bincount(owner, cost, len(texts))
        return total / np.maximum(n, 1), n


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` documents of each language, the same ones every time.

    ``learn`` tells which of them the models count: four fifths, or all of a
    language with few.
    """
    n = F.count(F.lit(1))
    counts = labelled.groupBy("lang").agg(F.least(F.lit(1.0), per_language / n).alias("part"), (n < ENOUGH_DOCS).alias("few"))
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return labelled.join(F.broadcast(counts), "lang").where(draw < F.col("part")).withColumn("learn", F.col("few") | (draw / F.col("part") < 0.8))


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  docs_per_language: int = 2000) -> tuple[LanguageModels, dict[str, float]]:
    """Models from labelled documents, and for each language the most bits a character may cost.

    Rows without text or language are ignored.  Four fifths of the sample are
    counted, the rest sets the limits: the mean and six standard deviations.
    A language of fewer than :data:`ENOUGH_DOCS` documents is learned from all
    of them and has no limit, as none are left to tell what is usual.
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).cast("string").alias("lang"),
                           F.col(text).cast("binary").alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sample = _sample(labelled, docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, texts in text_steps(batch.column("text")):
                of = langs[first:first + len(texts)]
                for one in set(of.tolist()):
                    keys = [k for _, k in char_keys([t for t, x in zip(texts, of) if x == one])]
                    found, n = np.unique(np.concatenate(keys or [np.zeros(0, np.uint64)]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([one] * len(found), pa.string()), pa.array(found.view(np.int64)),
                                                      pa.array(n)], ["lang", "key", "n"])

    counted = (sample.where("learn").select("lang", "text").mapInArrow(count, "lang string, key bigint, n bigint")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    models = LanguageModels({x: (g["key"].to_numpy(np.int64).view(np.uint64), g["n"].to_numpy(np.int64))
                             for x, g in counted.groupby("lang")})
    unseen = score_languages(sample.where("NOT learn").select("lang", "text"), models, {}, name="found")
    usual = unseen.where("found.lang = lang").groupBy("lang").agg(F.avg("found.bits"), F.coalesce(F.stddev("found.bits"), F.lit(0.0))).collect()
    return models, {x: mean + 6 * max(spread, 0.05) for x, mean, spread in usual}


def score_languages(docs: DataFrame, models: LanguageModels, limits: dict[str, float], text: str = "text",
                    name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name``, without the column ``text``.

    ``lang`` is the language of the fewest bits per character, ``bits`` their
    number, ``score`` the confidence among the languages from 0 to 1, and
    ``rejected`` tells that the bits are above the language's limit.  A null
    text, or one without letters, has no language and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((models, limits))
    rest = [c for c in docs.columns if c not in (text, name)]
    source = docs.select(*rest, F.col(text).cast("binary").alias(text))
    schema = docs.select(*rest, F.lit(None).cast("struct<lang: string, bits: double, score: double, rejected: boolean>").alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, most = shared.value
        for batch in batches:
            found = []
            for _, texts in text_steps(batch.column(text), 1 << 20):
                bits, n = known.cross_entropy(texts)
                for k, chars in enumerate(n.tolist()):
                    if not chars or not known.languages:
                        found.append({"lang": None, "bits": None, "score": 0.0, "rejected": True})
                        continue
                    own = bits[:, k]
                    best = int(own.argmin())
                    share = float(1 / np.exp2(CONFIDENT_CHARS * (own[best] - own)).sum())
                    lang = known.languages[best]
                    found.append({"lang": lang, "bits": float(own[best]), "score": share,
                                  "rejected": bool(own[best] > most.get(lang, np.inf))})
            kind = pa.struct([("lang", pa.string()), ("bits", pa.float64()), ("score", pa.float64()), ("rejected", pa.bool_())])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, kind)], [*rest, name])

    return source.mapInArrow(run, schema)
