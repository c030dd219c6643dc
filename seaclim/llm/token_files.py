"""Token ids stored in compressed files that can be read from any place.

The ids of neighbouring documents form a shard. Re-Pair compresses it: frequent pairs of neighbouring
symbols are replaced by new symbols again and again. The rules and the number of ids that each new
symbol stands for are stored with the shard, so a piece of a document is decoded without the ids before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.llm.tables import read
from seaclim.llm.word_tokens import WordEncoder, spans, word_tokenizer_json
from seaclim.session import run_dir

END_ID = 2
#: A shard is closed when it holds so many ids; bounds a task's memory.
SHARD_IDS = 2_000_000
#: The fewest places for which a pair gets a rule.
LEAST_PLACES = 2


def compress(ids: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the rules as rows of two symbols, the symbols that are left, and how many each document has.

    ``documents`` holds the number of ids of each document; no pair reaches across two of them. Rule ``i``
    is symbol ``first + i``, where ``first`` is one more than the largest id. A pass replaces all pairs that
    occur twice or more; where places overlap, the more frequent pair goes first. Passes go on until no pair is left
    that occurs twice.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(documents)[documents > 0] - 1] = True
    top = int(symbols.max(initial=-1)) + 1
    rules = [np.empty((0, 2), np.int64)]
    # Where a pair begins that may occur twice. One that does not never will, so only pairs with new symbols join later.
    fresh = ~last
    while True:
        at = np.flatnonzero(fresh[:-1])
        pairs, of = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True)
        # Of equal pairs in a row, which overlap, every other one counts.
        begins = (np.diff(at, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0)
        begin = np.flatnonzero(begins)
        counts = (np.arange(len(at)) - begin[np.cumsum(begins) - 1]) % 2 == 0
        places = np.bincount(of[counts], minlength=len(pairs))
        fresh[at] = places[of] >= LEAST_PLACES
        counts &= fresh[at]
        at, of = at[counts], of[counts]
        if not len(at):
            break
        rank = np.empty(len(pairs), np.int64)
        rank[np.argsort(-places, kind="stable")] = np.arange(len(pairs))
        rank, touch = rank[of], np.diff(at) == 1
        wins = np.ones(len(at), bool)
        wins[1:] &= ~touch | (rank[1:] < rank[:-1])
        wins[:-1] &= ~touch | (rank[:-1] < rank[1:])
        chosen = np.bincount(of[wins], minlength=len(pairs)) >= LEAST_PLACES
        wins &= chosen[of]
        at, of = at[wins], of[wins]
        number = top + np.cumsum(chosen) - 1
        rules.append(np.stack([pairs[chosen] >> 32, pairs[chosen] & 0xFFFFFFFF], 1))
        symbols[at] = number[of]
        last[at] = last[at + 1]
        fresh[at], fresh[at - 1] = ~last[at], ~last[at - 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last, fresh = symbols[stays], last[stays], fresh[stays]
        top += int(chosen.sum())
    sizes = np.zeros(len(documents), np.int64)
    sizes[documents > 0] = np.diff(np.flatnonzero(last), prepend=-1)
    return np.concatenate(rules), symbols, sizes


def expansions(rules: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids that each symbol stands for: all in one array, where each symbol's begin, and how many it has."""
    ids, begin, size = np.arange(first), np.arange(first), np.ones(first, np.int64)
    done = 0
    while done < len(rules):
        # All following rules that need only symbols known by now.
        unknown = np.flatnonzero(rules[done:].max(1) >= len(begin))
        own = rules[done:done + (unknown[0] if len(unknown) else len(rules))]
        grown = size[own].sum(1)
        ids = np.append(ids, ids[spans(begin[own].ravel(), size[own].ravel())])
        begin = np.append(begin, len(ids) - grown.sum() + np.cumsum(grown) - grown)
        size = np.append(size, grown)
        done += len(own)
    return ids, begin, size


def expand(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    ids, begin, size = table
    return ids[spans(begin[symbols], size[symbols])]


def decode_piece(shard: dict, document: int, start: int, length: int) -> np.ndarray:
    """Ids ``start .. start + length - 1`` of a shard's document, from the symbols that hold them alone."""
    rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2).astype(np.int64)
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}")
    begin = sum(shard["document_symbols"][:document])
    symbols = symbols[begin:begin + shard["document_symbols"][document]].astype(np.int64)
    first = shard["first_rule"]
    size = np.ones(len(symbols), np.int64)
    size[symbols >= first] = np.frombuffer(shard["expansion_ids"], "<u4")[symbols[symbols >= first] - first]
    until = np.cumsum(size)
    a, b = np.searchsorted(until, [start, start + length - 1], "right")
    out: list[int] = []
    stack = symbols[a:b + 1][::-1].tolist()
    while stack:
        if (symbol := stack.pop()) < first:
            out.append(symbol)
        else:
            left, right = rules[symbol - first].tolist()
            stack += (right, left)
    skipped = start - (int(until[a - 1]) if a else 0)
    return np.array(out[skipped:skipped + length], np.uint32)


def _shard_schema(id_type: pa.DataType) -> pa.Schema:
    return pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(id_type)), ("document_ids", pa.list_(pa.int64())),
        ("document_symbols", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("rules", pa.binary()),
        ("expansion_ids", pa.binary()), ("symbol_bytes", pa.int32()), ("symbols", pa.binary())])


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all documents to Parquet files in folder ``path``, in ascending order of their ids.

    A row is a shard of neighbouring documents. Shard ``shard`` of file ``part`` has ``doc_ids``, for each
    document the number of its ids (``document_ids``) and of its symbols (``document_symbols``), the
    symbols themselves, and for each symbol from ``first_rule`` on the two that it replaces (``rules``) and the
    number of ids that it stands for (``expansion_ids``). Numbers in binary columns are unsigned and
    little-endian; ``ids_before`` counts the ids before the shard in its file.

    A document is its text's ids and ``end_id``; a NULL or empty text is ``end_id`` alone. Rows without an
    id come first. Repeated rows are written as often as they occur.
    """
    definition = word_tokenizer_json(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        part, number, before = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[pa.Array] = []
        ids: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held, schema = 0, None

        def shard() -> pa.RecordBatch:
            nonlocal number, before, doc_ids, ids, sizes, held
            documents, tokens = np.concatenate(sizes), np.concatenate(ids)
            rules, symbols, left = compress(tokens, documents)
            first = int(tokens.max()) + 1
            _, _, expanded = expansions(rules, first)
            width = 2 if first + len(rules) <= 1 << 16 else 4
            values = [part, number, before, held, pa.concat_arrays(doc_ids), documents, left, first,
                      rules.astype("<u4").tobytes(), expanded[first:].astype("<u4").tobytes(), width,
                      symbols.astype(f"<u{width}").tobytes()]
            number, before, doc_ids, ids, sizes, held = number + 1, before + held, [], [], [], 0
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for batch in batches:
            schema = schema or _shard_schema(batch.schema.field(0).type)
            for at in range(0, len(batch), 256):
                keys, texts = (batch.column(i).slice(at, 256) for i in (0, 1))
                found, size = encoder.encode(texts.to_pylist())
                ids.append(np.insert(found, np.cumsum(size), end_id))
                sizes.append(size + 1)
                doc_ids.append(keys)
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield shard()
        if held:
            yield shard()

    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, f"part int, shard int, ids_before long, n_ids long, doc_ids array<{kind}>, "
                         "document_ids array<long>, document_symbols array<long>, first_rule long, rules binary, "
                         "expansion_ids binary, symbol_bytes int, symbols binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the files in ``path``: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens``, ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name).slice(i, 1) for name in batch.schema.names}
                one = {name: row[name][0].as_py() for name in ("part", "ids_before", "first_rule", "symbol_bytes")}
                rules = np.frombuffer(row["rules"][0].as_buffer(), "<u4").reshape(-1, 2).astype(np.int64)
                symbols = np.frombuffer(row["symbols"][0].as_buffer(), f"<u{one['symbol_bytes']}")
                ids = expand(symbols, expansions(rules, one["first_rule"])).astype("<u4")
                sizes = row["document_ids"].flatten().to_numpy()
                until = np.cumsum(sizes)
                data = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.append(0, until * 4).astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].flatten(), pa.array(np.full(len(sizes), one["part"], np.int32)),
                     pa.array(one["ids_before"] + until - sizes), pa.array(sizes), data.cast(pa.binary())],
                    names=["doc_id", "part", "start_in_file", "n_tokens", "token_ids"])

    found = (files.select("part", "ids_before", "doc_ids", "document_ids", "first_rule", "rules", "symbol_bytes", "symbols")
             .mapInArrow(documents, f"doc_id {kind}, part int, start_in_file long, n_tokens long, token_ids binary"))
    # One row a file, each with the ids of all files before it; so few that the documents need not be shuffled.
    before = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return found.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"),
                                             "n_tokens", "token_ids")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, read them back and return a checksum for each document."""
    path = run_dir(spark, "token_files")
    write_token_files(read(spark, root, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
