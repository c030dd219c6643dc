"""Documents packed into blocks that can ask questions about all other blocks.

A block is one row that holds the bytes of some documents. Blocks are stored
bucketed by their id, so that joining answers to them moves the answers only. To
learn what the corpus knows of a key, a block sends its distinct keys to the ranges
of the key space that they fall in; each range is answered for all blocks at once.
A key counts once per block there, however frequent it is.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaclim.session import run_dir, shuffles_dropped

BLOCK_BYTES = 2 << 20
#: Blocks whose keys one range gathers; bounds its memory, and keeps the rows between blocks and ranges few.
RANGE_BLOCKS = 8


def pack(docs: DataFrame, name: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs(doc_id, text)`` as stored blocks ``block, ids, ends, data``.

    ``ids`` are the documents' ids in ascending order, ``ends`` where each ends in ``data``, the
    joined UTF-8 texts; a NULL text is empty. A document is never split: one of more than
    ``block_bytes`` fills a block of its own. If ``docs`` have a third column ``other``, a string,
    the blocks have its values in ``others``, in the order of ``ids``.
    """
    schema = "block long, ids binary, ends binary, data binary" + ", others array<string>" * ("other" in docs.columns)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            for doc_id, text, *other in batch.itertuples(index=False, name=None):
                data = text.encode("utf-8", "replace") if text else b""
                if held and size + len(data) > block_bytes:
                    yield block(number, held)
                    held, size, number = [], 0, number + 1
                held.append((doc_id, data, *other))
                size += len(data) + 64
        if held:
            yield block(number, held)

    def block(number: int, held: list[tuple]) -> pd.DataFrame:
        held.sort(key=lambda x: x[:2])
        ids, data, *others = zip(*held)
        ends = np.cumsum([len(x) for x in data], dtype=np.int64)
        return pd.DataFrame({"block": [number], "ids": [np.array(ids, np.int64).tobytes()], "ends": [ends.tobytes()],
                             "data": [b"".join(data)]} | {"others": [list(x)] for x in others})

    spark = docs.sparkSession
    packed = docs.mapInPandas(blocks, schema)
    table = f"{name}_{uuid.uuid4().hex}"
    with shuffles_dropped(spark):
        (packed.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
         .option("compression", "zstd").option("path", run_dir(spark, name)).saveAsTable(table))
    stored = spark.table(table)
    # The files and what is read from them stay; only the catalogue forgets the name.
    spark.sql(f"DROP TABLE {table}")
    return stored


def split(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The ranges that ascending 64-bit ``keys`` fall in, and where each range's keys begin."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    begin = np.flatnonzero(np.diff(of, prepend=np.uint64(ranges)))
    return of[begin].astype(np.int64), begin


def joined(values: pd.Series, dtype: type) -> np.ndarray:
    """The arrays stored as bytes in ``values``, end to end."""
    return np.frombuffer(b"".join(values), dtype)


def n_ranges(blocks: DataFrame) -> int:
    """A range for every few blocks, so that what a range gathers does not grow with the corpus."""
    return max(1, -(-blocks.select(F.count("*")).first()[0] // RANGE_BLOCKS))


def corpus_counts(blocks: DataFrame, count: Callable, ranges: int) -> DataFrame:
    """For each block, the corpus-wide sums of its keys' counts, as ``block, range, total``.

    ``count(ids, ends, data)`` gives a block's distinct 64-bit keys, ascending, and a count for each.
    ``total`` holds 64-bit sums; joined by ascending range they stand in the keys' order.
    Rows of block -1 tell in ``odd`` how many distinct odd keys of the range have a positive sum.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, n = count(*arrays(row))
                if len(keys):
                    of, begin = split(keys, ranges)
                    yield pd.DataFrame({"range": of, "block": row.block,
                                        "keys": [x.tobytes() for x in np.split(keys, begin[1:])],
                                        "n": [x.tobytes() for x in np.split(n.astype(np.uint32), begin[1:])]})

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        keys, of = np.unique(joined(group["keys"], np.uint64), return_inverse=True)
        total = np.bincount(of, joined(group["n"], np.uint32), minlength=len(keys))
        odd = int(((keys & np.uint64(1) > 0) & (total > 0)).sum())
        parts = np.split(total.astype(np.int64)[of], np.cumsum([len(x) // 4 for x in group["n"]])[:-1])
        out = pd.DataFrame({"block": group["block"], "range": group["range"], "total": [x.tobytes() for x in parts], "odd": 0})
        return pd.concat([out, pd.DataFrame({"block": [-1], "range": group["range"][:1], "total": [b""], "odd": [odd]})])

    return (blocks.mapInPandas(ask, "range long, block long, keys binary, n binary").groupBy("range")
            .applyInPandas(answer, "block long, range long, total binary, odd long"))


def arrays(row) -> tuple[np.ndarray, np.ndarray, bytes]:
    """The ids, ends and data of a block."""
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64), row.data


def totals(answers: pd.DataFrame) -> np.ndarray:
    """The sums that ``corpus_counts`` gives for one block, in the order of the block's keys."""
    return joined(answers.sort_values("range")["total"], np.int64)
