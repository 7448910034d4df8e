"""Exact similarity join of texts by the Jaccard index of their word shingles.

Texts with the same shingles form one class, and only classes are compared.
Each class sorts its shingles, rare ones first, in an order that all share.
Two classes that are similar enough must share a shingle within a short
prefix of that order, so they are joined on the shingles of their prefixes.
Lengths and positions rule out most pairs before any set is read; the rest
are verified on whole sets, once a pair.

Groups are found without comparing all their pairs.  First every shingle's
classes are compared with the most typical one of them.  Then only classes
that still lie in different groups are compared with each other.  Where links
are counted, the classes of a group are then compared block by block, and only
sums leave a task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.bucket_counts import SLICE, hash_filter, passes, summed_buckets
from stormledger.llm.text_arrays import hash_words, text_blocks, window_hashes
from stormledger.llm.text_rows import rows_of
from stormledger.operators.components import components
from stormledger.session import stored

WORDS = 5
#: Least similarity of a link, in percent.
SIMILARITY = 80
#: Shingles are ranked by the frequency of their hash bucket; so many bits name the bucket.
RANK_BITS = 24
#: Shingles in a block of classes that one task compares with another block; a class counts as ``CLASS`` more.
BLOCK = 1 << 18
CLASS = 256
#: Texts of a batch that are Python strings at once.
ROWS = 256
#: So many smaller shared shingles of a class tell whether a pair was found before.
BEFORE = 8


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """``texts`` in encoded blocks; few of them are Python strings at any time."""
    for low in range(0, len(texts), ROWS):
        for _, block in text_blocks(texts.slice(low, ROWS).to_pylist()):
            yield block


def _block_sets(block: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted; one shingle of all words if there are fewer than ``words``."""
    hashes, bounds, _, _ = hash_words(block, lower=True)
    shingles = window_hashes(hashes, words)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= words:
            found = np.sort(shingles[low : high - words + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield window_hashes(hashes[low:high], high - low) if high > low else hashes[:0]


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for block in _blocks(texts):
        yield from _block_sets(block, words)


def _class(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    parts = np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64), len(shingles)], dtype=np.uint64)
    return int(window_hashes(parts, 3).view(np.int64)[0])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RANK_BITS)).astype(np.int64)


def shingle_ranks(texts: DataFrame, words: int = WORDS) -> np.ndarray:
    """A rank from 0 (rare) for each bucket of shingles, from the counts over all texts of ``text``."""

    def indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        found, size = [], 0
        for shingles in _sets(batch.column(0), words):
            found.append(_bucket(shingles))
            size += len(shingles)
            if size > SLICE:
                yield np.concatenate(found)
                found, size = [], 0
        if found:
            yield np.concatenate(found)

    def finish(n: np.ndarray) -> np.ndarray:
        return np.where(n < 32, n, np.minimum(255, 8 * np.log2(np.maximum(n, 1)) - 8)).astype(np.uint8)

    return summed_buckets(texts.select("text"), 1 << RANK_BITS, indices, finish)


def _profiles(texts: DataFrame, ranks, words: int, similarity: int) -> DataFrame:
    """(doc_id, text_hash, n, class, order, prefix) for every row: its set's size, name and typicality, and its rarest shingles."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a class hands on its shingles once a task, however many copies it has
        for batch in batches:
            n, classes, orders, prefixes = [], [], [], []
            for shingles in _sets(batch.column(2), words):
                size = len(shingles)
                n.append(size)
                name = _class(shingles) if size else None
                classes.append(name)
                if not size or name in seen:
                    orders.append(None)
                    prefixes.append(shingles[:0])
                    continue
                seen.add(name)
                rank = ranks.value[_bucket(shingles)]
                least = -(-similarity * size // 100)
                order = np.argsort(rank, kind="stable")[: size - least + 1]
                prefixes.append(shingles[order])
                # The more common the shingles, the more typical the text; ties go by the class.
                orders.append((65535 - int(256 * rank.mean())) << 46 | (name >> 18) % (1 << 46))
            offsets = np.cumsum([0] + [len(p) for p in prefixes], dtype=np.int32)
            values = np.concatenate(prefixes).view(np.int64) if prefixes else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(classes, pa.int64()), pa.array(orders, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc_id", "text_hash", "n", "class", "order", "prefix"])

    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(profile, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text_hash long, n long, class long, order long, prefix array<long>")


def _possible(similarity: int) -> str:
    """Whether two classes that share a shingle at these places of their orders can be similar enough."""
    overlap = "least(x.place, y.place) + 1 + least(x.n - x.place, y.n - y.place) - 1"
    return f"100 * least(x.n, y.n) >= {similarity} * greatest(x.n, y.n) and {100 + similarity} * ({overlap}) >= {similarity} * (x.n + y.n)"


def _places(profiles: DataFrame) -> DataFrame:
    """(class, order, n, place, shingle) for the prefix shingles that several classes share."""
    shingles = profiles.select("class", F.explode("prefix").alias("shingle"))
    shared = stored(shingles.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("shingle"))
    passing = profiles.sparkSession.sparkContext.broadcast(hash_filter(shared))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(3).offsets.to_numpy())
            found = batch.column(3).flatten().to_numpy()
            keep = np.flatnonzero(passes(passing.value, found))
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes)[keep])
            place = (np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[keep]
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(row) for k in range(3)), pa.array(place), pa.array(found[keep])], ["class", "order", "n", "place", "shingle"])

    rows = profiles.where("order is not null").select("class", "order", "n", "prefix")
    return rows.mapInArrow(spread, "class long, order long, n long, place long, shingle long").join(shared, "shingle").distinct()


def _whole_sets(classes: DataFrame, texts: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """(class, shingles) for ``classes``, each read from the text of one of its members."""
    wanted = members.join(classes, "class")
    passing = classes.sparkSession.sparkContext.broadcast(hash_filter(wanted.select(F.xxhash64("doc_id"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            mask = passes(passing.value, batch.column(0).to_numpy())
            for block in _blocks(batch.column(1).filter(pa.array(mask))):
                sets = {_class(x): x.tobytes() for x in _block_sets(block, words) if len(x)}
                new = sorted(sets.keys() - seen)
                seen.update(new)
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), pa.array([sets[c] for c in new], pa.binary())], ["class", "shingles"])

    # Sets go under their own names, since an id may stand for several texts.
    sets = texts.select(F.xxhash64("doc_id"), "text").mapInArrow(read, "class long, shingles binary")
    return sets.join(wanted.select("class"), "class").dropDuplicates(["class"])


def _links(pairs: DataFrame, texts: DataFrame, members: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of classes whose whole sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(s.as_py(), dtype=np.uint64) for s in (x, y))
                least = -(-similarity * (len(x) + len(y)) // (100 + similarity))
                # Cut at the same values, the parts of two sets cannot share more than the smaller part has.
                cuts = x[:: max(1, len(x) // 16)]
                parts = (np.diff(np.concatenate(([0], np.searchsorted(s, cuts), [len(s)]))) for s in (x, y))
                keep.append(np.minimum(*parts).sum() >= least and len(np.intersect1d(x, y, assume_unique=True)) >= least)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), texts, members, words)
    x, y = (sets.select(F.col("class").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    return pairs.join(x, "a").join(y, "b").select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long")


def _with_typical(places: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) of each shingle's most typical class with its other classes, across parts."""
    found = places.select(F.col("typical").alias("x"), F.struct("class", "order", "n", "place", "part").alias("y"))
    return _pairs(found.where(f"x.class <> y.class and x.part <> y.part and {_possible(similarity)}"))


def _across_parts(places: DataFrame, similarity: int) -> DataFrame:
    """All pairs (a, b) of classes that share a shingle and lie in different parts.

    Similar classes share many shingles, but one is enough to find them.  So
    every class knows the last shared shingles before each of its own, and a
    pair that has one of those in common is left to it.  Within a shingle's
    largest part nothing is compared.
    """
    last = Window.partitionBy("class").orderBy("place").rowsBetween(-BEFORE, -1)
    places = stored(places.select("shingle", "class", "order", "n", "place", "part", "largest", F.collect_list("shingle").over(last).alias("before")))
    x, y = places.where("part <> largest").alias("x"), places.alias("y")
    once = "(y.part = y.largest or x.order < y.order) and not arrays_overlap(x.before, y.before)"
    return _pairs(x.join(y, F.expr(f"x.shingle = y.shingle and x.part <> y.part and {_possible(similarity)} and {once}")))


def _pairs(found: DataFrame) -> DataFrame:
    return found.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()


def _linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """A table of which sets are similar enough; none is linked with itself."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Only shingles of several sets add to what two have in common.
    several = times > 1
    keep = several[column]
    row, column = row[keep], (np.cumsum(several) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for low in range(0, int(several.sum()), width):
        of = slice(*np.searchsorted(column, (low, low + width)))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[row[of], column[of] - low] = 1
        common += has @ has.T
    linked = (100 + similarity) * common.astype(np.int64) >= similarity * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, False)
    return linked


def _compared_blocks(classes: DataFrame, similarity: int) -> DataFrame:
    """``classes`` (class, part, n, rows) with ``pair``, once for each pair of blocks that a class is compared in.

    Linked sets lie in one part and differ little in size.  So a large part is
    cut by size, where only neighbouring sizes can be linked, and then into
    blocks of about equal weight.
    """
    weight = F.sum(F.col("n") + CLASS)
    step = math.log(100 / similarity) + 1e-6  # a little wide, for rounding
    size = F.when(F.col("weight") > BLOCK, F.floor(F.log("n") / step)).otherwise(0)
    sized = classes.join(classes.groupBy("part").agg(weight.alias("weight")), "part").withColumn("size", size)
    blocks = sized.groupBy("part", "size").agg((1 + F.floor(weight / BLOCK)).alias("blocks"))
    for name, shift in (("above", 1), ("below", -1)):
        blocks = blocks.join(blocks.select("part", (F.col("size") - shift).alias("size"), F.col("blocks").alias(name)), ["part", "size"], "left")
    placed = sized.join(blocks, ["part", "size"]).withColumn("block", F.expr("pmod(xxhash64(class), blocks)"))
    pairs = """explode(concat(
        transform(sequence(0, blocks - 1), o -> struct(size as low, least(block, o) as x, size as high, greatest(block, o) as y)),
        if(above is null, array(), transform(sequence(0, above - 1), o -> struct(size as low, block as x, size + 1 as high, o as y))),
        if(below is null, array(), transform(sequence(0, below - 1), o -> struct(size - 1 as low, o as x, size as high, block as y)))))"""
    return placed.select("class", "part", "n", "rows", "size", "block", F.expr(pairs).alias("pair"))


def _other_rows(classes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """(class, others): how many rows lie in the other classes that each of ``classes`` is linked with."""

    def total(pair: list[list]) -> pa.RecordBatch:
        names, rows, sides, found = zip(*pair, strict=True)
        linked = _linked([np.frombuffer(s, dtype=np.uint64) for s in found], similarity)
        side = np.array(sides)
        if side.any():  # two blocks: what lies within one of them is counted elsewhere
            linked &= side[:, None] != side
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(linked @ np.array(rows, dtype=np.int64))], ["class", "others"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, pair = None, []
        for batch in batches:
            for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != name and pair:
                    yield total(pair)
                    pair = []
                name = key
                pair.append(row)
        if pair:
            yield total(pair)

    compared = _compared_blocks(classes, similarity)
    side = F.expr("case when pair.low = pair.high and pair.x = pair.y then 0 when size = pair.low and block = pair.x then 1 else 2 end")
    key = F.concat_ws(" ", "part", "pair.low", "pair.x", "pair.high", "pair.y")
    rows = compared.select("class", "rows", side.alias("side"), key.alias("key")).join(sets, "class").select("key", "class", "rows", "side", "shingles")
    sums = rows.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "class long, others long")
    return sums.groupBy("class").agg(F.sum("others").alias("others"))


def _link_counts(profiles: DataFrame, others: DataFrame | None) -> DataFrame:
    """(class, text_hash, links): how many rows with another text each text is linked with."""
    texts = profiles.where("class is not null").groupBy("class", "text_hash").agg(F.count("*").alias("copies"))
    classes = texts.groupBy("class").agg(F.sum("copies").alias("rows"))
    found = texts.join(classes, "class")
    found = found.withColumn("others", F.lit(0)) if others is None else found.join(others, "class", "left")
    return found.select("class", "text_hash", (F.col("rows") - F.col("copies") + F.coalesce("others", F.lit(0))).alias("links"))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, similarity: int = SIMILARITY, count: str | None = None) -> DataFrame:
    """The group of near duplicates that each row of ``documents`` lies in.

    Two texts are linked if at least ``similarity`` percent of the distinct
    shingles (runs of ``words`` words, A-Z in lower case) of both are common to
    both.  A text with fewer words has all of them as its one shingle; a null
    or blank text has none and is linked with nothing.

    Returns (doc_id, n_shingles, component_id, text_hash, representative).
    ``component_id`` is the smallest doc_id that links lead to.  One text of
    each group, told by doc_id and text_hash, is its representative.  ``count``
    names an added column with the number of rows of another text that a row is
    linked with; it takes comparing the texts of each group with each other.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(texts, words))
    profiles = stored(_profiles(texts, ranks, words, similarity))
    members = profiles.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    places = stored(_places(profiles).withColumn("part", F.col("class")))
    links = parts = tested = None
    exhaustive, open_pairs = False, None
    while not exhaustive:
        # Classes of one part are known to be connected; only pairs across parts are open.
        open_parts = places.groupBy("shingle", "part").agg(F.count("*").alias("k"), F.min(F.struct("order", "class", "n", "place", "part")).alias("typical"))
        shingles = open_parts.groupBy("shingle").agg(F.sum("k").alias("k"), F.sum(F.col("k").cast("double") * F.col("k")).alias("within"), F.count("*").alias("parts"), F.min("typical").alias("typical"), F.max_by("part", "k").alias("largest")).where("parts > 1")
        places = stored(places.join(shingles.drop("parts"), "shingle"))
        # Each class of a shingle adds its share of the shingle's open pairs.
        size = places.agg(F.count("*").alias("rows"), F.sum((F.col("k") - F.col("within") / F.col("k")) / 2).alias("pairs")).first()
        if not size.rows:
            break
        # Typical classes are asked first, and again as long as that settles most of what is open.
        exhaustive = open_pairs is not None and (size.pairs <= 100 * size.rows or size.pairs > open_pairs / 2)
        open_pairs = size.pairs
        pairs = _across_parts(places, similarity) if exhaustive else _with_typical(places, similarity)
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"))
        tested = pairs if tested is None else tested.union(pairs)
        new = stored(_links(pairs, texts, members, words, similarity))
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            parts = stored(components(links).toDF("class", "part"))
        if not exhaustive:
            places = places.where("class <> typical.class").select("shingle", "class", "order", "n", "place", "part")
            if parts is not None:
                places = places.drop("part").join(parts, "class", "left").withColumn("part", F.coalesce("part", "class"))
            places = stored(places)

    rows = profiles.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "class")
    if count:
        others = None
        if parts is not None:
            classes = profiles.where("class is not null").groupBy("class").agg(F.max("n").alias("n"), F.count("*").alias("rows")).join(parts, "class")
            others = _other_rows(classes, _whole_sets(parts.select("class"), texts, members, words), similarity)
        rows = rows.join(_link_counts(profiles, others), ["class", "text_hash"], "left")
    if parts is not None:
        rows = rows.join(parts, "class", "left").withColumn("class", F.coalesce("part", "class"))
    first = rows.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    representative = F.col("first").isNull() | (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")))
    component = F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    counted = [F.coalesce("links", F.lit(0)).alias(count)] if count else []
    return rows.join(first, "class", "left").select("doc_id", "n_shingles", component.alias("component_id"), "text_hash", representative.alias("representative"), *counted)


def without_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; rows without words all stay."""
    groups = near_duplicate_groups(documents, doc_id, text, words, similarity)
    kept = groups.where("representative").groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    kept = kept.agg(((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("_once"))
    return rows_of(documents, stored(kept), doc_id, text)
