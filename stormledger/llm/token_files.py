"""Token ids of a corpus in compressed files that can be read from any position.

Documents are written in ascending order of their id, in shards.  A shard holds
a grammar made from its own ids (see ``pair_grammar``), the symbols that give
the ids, and the bounds of its documents.  The files are Parquet, so Spark
commits them as a whole and a lost executor repeats only its own shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormledger.llm.byte_encoding import default_tokenizer, encoder
from stormledger.llm.pair_grammar import Grammar, compress

#: Characters of text in a shard; one longer text makes a shard of its own.
SHARD = 5_000_000
END_ID = 2

_GRAMMAR = ["left", "right", "sizes", "symbols"]
_SHARD_COLUMNS = "part int, start long, n_tokens long, vocabulary int, doc_tokens array<long>, doc_ends array<long>, " + ", ".join(f"{c} binary" for c in _GRAMMAR)


def write_token_files(documents: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Writes the ids of every text, each followed by ``end_id``, to the new folder ``path``.

    A null or empty text has only ``end_id``.  Documents without an id come
    first; those with the same id are ordered by their texts.  Other columns
    of ``documents`` are not written.  The tokenizer file must lie at the same
    path on every executor.
    """
    tokenizer = tokenizer or default_tokenizer()
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def shard(texts: list[str | None]) -> tuple[int, dict]:
        encode = encoder(tokenizer)
        found, counts = encode.encode(texts)
        ends = np.cumsum(counts + 1)
        ids = np.full(ends[-1], end_id, dtype=np.int32)
        inner = np.ones(len(ids), dtype=bool)
        inner[ends - 1] = False
        ids[inner] = found
        grammar, symbols, symbol_ends = compress(ids, ends, encode.size)
        arrays = {"left": grammar.left, "right": grammar.right, "sizes": grammar.sizes, "symbols": symbols}
        fields = {c: [x.astype("<u4").tobytes()] for c, x in arrays.items()}
        return len(ids), {"vocabulary": pa.array([encode.size], pa.int32()), "doc_tokens": [counts + 1], "doc_ends": [symbol_ends], **fields}

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, size = 0, 0
        texts: list[str | None] = []
        doc_ids: list[pa.Array] = []

        def flush() -> pa.RecordBatch:
            nonlocal start, size
            n, fields = shard(texts)
            ids = pa.concat_arrays(doc_ids)
            own = {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "start": [start], "n_tokens": [n]}
            listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
            start, size = start + n, 0
            texts.clear()
            doc_ids.clear()
            return pa.RecordBatch.from_pydict({**own, **fields, "doc_ids": listed})

        for batch in batches:
            low = 0
            for i, value in enumerate(batch.column(1)):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= SHARD:
                    doc_ids.append(batch.column(0).slice(low, i + 1 - low))
                    low = i + 1
                    yield flush()
            if low < len(batch):
                doc_ids.append(batch.column(0).slice(low))
        if texts:
            yield flush()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(write, f"{_SHARD_COLUMNS}, doc_ids array<{kind}>").write.option("compression", "zstd").parquet(path)


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards with their place among all ids of the corpus."""
    shards = spark.read.parquet(path)
    # One row for each writing task: these few are numbered through together.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return shards.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))


def _grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    left, right, sizes, symbols = (np.frombuffer(row[c], dtype="<u4").astype(np.int64) for c in _GRAMMAR)
    return Grammar(row["vocabulary"], left, right, sizes), symbols


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) for every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds each
    id as a little-endian unsigned 32-bit integer.
    """
    shards = _shards(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, row in enumerate(batch.drop_columns(["doc_ids"]).to_pylist()):
                grammar, symbols = _grammar(row)
                ids = grammar.expand(symbols).astype("<u4")
                sizes = np.array(row["doc_tokens"])
                ends = np.cumsum(sizes)
                data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][k].values, pa.array(row["start"] + ends - sizes), pa.array(sizes), data], ["doc_id", "start", "n_tokens", "ids"])

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    columns = ["start", "vocabulary", "doc_tokens", *_GRAMMAR, "doc_ids"]
    return shards.select(columns).mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_token_span(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """(start, ids) of the ids at the places from ``start`` up to ``stop`` of the whole corpus, a row for each shard.

    Other shards are not read, and of these only the symbols asked for are expanded.
    """
    wanted = _shards(spark, path).where((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low = max(start, row["start"])
                ids = _grammar(row)
                found = ids[0].slice(ids[1], low - row["start"], min(stop - row["start"], row["n_tokens"]))
                yield pa.RecordBatch.from_pydict({"start": pa.array([low], pa.int64()), "ids": [found]})

    return wanted.select("start", "n_tokens", "vocabulary", *_GRAMMAR).mapInArrow(read, "start long, ids array<long>")
