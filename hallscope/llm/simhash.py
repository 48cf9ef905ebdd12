"""Near-duplicate groups by SimHash fingerprints, with a generalised pigeonhole search.

Documents with equal fingerprints fold into one row first, so groups of exact
copies cost nothing later.  The 64 bits are then cut into partitions of
correlated bits.  Two fingerprints within the bit distance must agree in some
partition up to that partition's own threshold; the thresholds differ and are
chosen by dynamic programming so that the fewest candidates are expected.
Candidates are probed by equality joins and verified by their full distance.

Near copies can crowd one partition value, where candidates would grow with
the square of the crowd.  Fingerprints in such a crowd are linked over the
points half-way between them instead: two fingerprints within the distance
share such a point, and all that share one hang on its smallest.  That is
exact as well and grows with the number of fingerprints.  Those whose probes
lead into a crowd are linked with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallscope.llm.batches import text_steps
from hallscope.llm.columns import matched
from hallscope.llm.components import connected_components

BITS = 64
_MASK = (1 << BITS) - 1


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is in over half the shingle hashes.

    Shingles are runs of ``shingle`` words, repeats included; a text of fewer
    words is one shingle, a text without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [tuple(words)]
    else:
        runs = zip(*(words[i:] for i in range(shingle)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(r), seed) for r in runs), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                 seed: int = 42) -> DataFrame:
    """``(id, version, fp)`` of every row: the fingerprint as a signed 64-bit number, and a hash of the text."""
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle, seed) for _, texts in text_steps(batch.column("text")) for t in texts]
            prints = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), prints], ["id", "version", "fp"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {kind}, version bigint, fp bigint")


def _bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of any two bits set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS), np.int64), 0
        for batch in batches:
            octets = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += np.rint(bits.T @ bits).astype(np.int64)
            n += len(bits)
        cells = np.append(total.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    flat = np.zeros(BITS * BITS + 1, np.int64)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` partitions, each grown by its most correlated bit."""
    p = both / max(n, 1)
    one = np.diag(p)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    alike = np.abs(p - np.outer(one, one)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        width = (BITS - k + parts - 1) // parts
        group = [max(free, key=lambda b: alike[b, free].sum())]
        free.remove(group[0])
        while len(group) < width:
            nearest = max(free, key=lambda b: alike[b, group].sum())
            group.append(nearest)
            free.remove(nearest)
        groups.append(sorted(group))
    return groups


def _within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chance that two fingerprints differ in at most 0..most of these bits."""
    exact = np.zeros(most + 1)
    exact[0] = 1.0
    for d in differ:
        exact[1:] = exact[1:] * (1 - d) + exact[:-1] * d
        exact[0] *= 1 - d
    return exact.cumsum()


def allocate_thresholds(n: int, both: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that miss no pair, and their expected cost.

    Thresholds run from -1 (a partition never probed) and add up to
    ``distance - len(groups) + 1``.  The cost is the probes sent plus the
    candidates expected, from how often each bit is set.
    """
    one = np.diag(both) / max(n, 1)
    best = {0: (0.0, [])}  # by the sum of (threshold + 1) so far
    for group in groups:
        chance = _within(2 * one[group] * (1 - one[group]), distance)
        probes = np.cumsum([comb(len(group), t) for t in range(distance + 1)])
        cost = [0.0] + [n * (1.0 + float(probes[t])) + n * n / 2 * float(chance[t]) for t in range(distance + 1)]
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for more in range(min(distance + 1 - used, distance + 1) + 1):
                option = (spent + cost[more], [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[distance + 1]


def plan_search(n: int, both: np.ndarray, distance: int) -> tuple[list[list[int]], list[int]]:
    """Partitions and thresholds with the least expected cost over all partition counts."""
    options = []
    for parts in range(1, distance + 2):
        groups = group_bits(n, both, parts)
        cost, thresholds = allocate_thresholds(n, both, groups, distance)
        options.append((cost, groups, thresholds))
    _, groups, thresholds = min(options)
    return groups, thresholds


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(bits: list[int], most: int) -> list[int]:
    """Every mask that flips at most ``most`` of these bits."""
    return [_signed(sum(1 << b for b in some)) for k in range(most + 1) for some in combinations(bits, k)]


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints over the points half-way between them."""
    near, far = distance // 2, distance - distance // 2
    masks = F.array(*[F.lit(m) for m in _flips(list(range(BITS)), far)])
    points = (crowd.select("fp", F.explode(masks).alias("mask"))
              .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"),
                      (F.bit_count("mask") <= near).alias("inner")))
    # With an odd distance only one side may stand a step further off.
    hubs = points.groupBy("point").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("hub"), F.count(F.lit(1)).alias("n"))
    return (points.join(hubs.where("n > 1 AND hub IS NOT NULL"), "point").where("fp != hub")
            .select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct())


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` within ``distance`` bits.

    Each link is within the distance.  In a crowd not every pair gets a link
    of its own, but each is joined by links.
    """
    n, both = _bit_pairs(prints)
    groups, thresholds = plan_search(n, both, distance)
    probed = [(k, _signed(sum(1 << b for b in bits)), _flips(bits, t))
              for k, (bits, t) in enumerate(zip(groups, thresholds)) if t >= 0]
    entries = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"), F.col("fp").bitwiseAND(F.lit(mask)).alias("value")) for k, mask, _ in probed])).alias("e")).select("fp", "e.*")
    limit = sum(comb(BITS, k) for k in range(distance - distance // 2 + 1))
    crowded = entries.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).drop("n").checkpoint()
    flips = F.array(*[F.array(*[F.lit(m) for m in masks]) for _, _, masks in probed])
    order = F.create_map(*[x for i, (k, _, _) in enumerate(probed) for x in (F.lit(k), F.lit(i))])
    own_flips = F.explode(F.get(flips, order[F.col("part")])).alias("flip")
    # A flip leads both ways, so the few crowded values are flipped here and not all fingerprints.
    around = (crowded.select("part", "value", own_flips)
              .select("part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    crowd = entries.join(around, ["part", "value"], "left_semi").select("fp").distinct()
    sparse = entries.join(crowded, ["part", "value"], "left_anti")
    probes = (sparse.select(F.col("fp").alias("other"), "part", "value", own_flips)
              .select("other", "part", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    found = (sparse.join(probes, ["part", "value"])
             .where((F.col("fp") < F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= distance))
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    return found.union(_crowd_links(crowd, distance))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          distance: int = 2, seed: int = 42) -> DataFrame:
    """``(id, version, fp, root, component)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``root`` is the smallest fingerprint reachable over links and
    ``component`` the smallest id.  Null, empty
    and blank texts have fingerprint zero and are linked like any other.  A
    row with a null id gets its component like the others; the component is
    null only where no document of the group has an id.
    """
    prints = fingerprints(docs, doc_id, text, shingle, seed).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(near_links(distinct, distance), "a", "b").withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return prints.join(rooted.join(smallest, "root"), "fp").select("id", "version", "fp", "root", "component")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id.

    ``options`` are those of :func:`near_duplicate_groups`.  Of rows that
    repeat an id, one stays as well; a null id stays only in a group without ids.
    """
    groups = near_duplicate_groups(docs, doc_id, text, **options)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "version")).alias("first"))
    keep = first.select("first.id", "first.version")
    return matched(docs, keep, doc_id, text, "inner").dropDuplicates(["found"]).select("row.*")
