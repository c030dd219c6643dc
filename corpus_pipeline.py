"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written as Parquet, and all
but the last return documents again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.llm.contamination import contained_items
from seaclim.llm.languages import UNKNOWN, fit, language_column
from seaclim.llm.near_duplicates import near_duplicates
from seaclim.llm.packing import pack_documents
from seaclim.llm.repeated_text import without_repeats
from seaclim.llm.tables import read, stored

#: Shorter repeated passages stay: single sentences and phrases recur in texts of their own.
LEAST_WORDS = 50
#: Scripts without blanks between words; each of their letters counts as a word.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
WORD = re.compile(rf"{UNSPACED}|(?!{UNSPACED})\w(?:(?!{UNSPACED})[\w'\u2019-])*")


def numbered(docs: DataFrame) -> DataFrame:
    """The distinct rows with a unique ``row_id`` that follows ``doc_id``; rows without a ``doc_id`` come last."""
    order = [F.asc_nulls_last("doc_id"), F.asc("__hash")]
    return (docs.withColumn("__hash", F.xxhash64(*docs.columns)).repartitionByRange(*order).distinct()
            .sortWithinPartitions(*order).drop("__hash").withColumn("row_id", F.monotonically_increasing_id()))


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter or in which no language holds half; name the language where it is NULL.

    Repeated rows are reduced to one, and each row gets the ``row_id`` that later stages know it by.
    """
    found = numbered(docs).withColumn("__found", language_column(fit(docs))("text"))
    return (found.filter((F.col("__found.lang") != UNKNOWN) & (F.col("__found.score") >= 0.5))
            .withColumn("lang", F.coalesce("lang", "__found.lang")).drop("__found"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the first by ``row_id``."""
    return docs.join(near_duplicates(docs, id_col="row_id").filter("kept").select(F.col("doc_id").alias("row_id")), "row_id", "left_semi")


def without_passages(text: str, starts: Sequence[int], lengths: Sequence[int]) -> str:
    """``text`` without those of its UTF-8 byte spans that hold ``LEAST_WORDS`` whole words. No word is split."""
    data = np.frombuffer(text.encode(), np.uint8)
    places = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    begins, ends = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2).T
    kept, at = [], 0
    for start, length in zip(starts, lengths):
        begin, end = np.searchsorted(places, start), np.searchsorted(places, start + length, "right") - 1
        first, behind = np.searchsorted(begins, begin), np.searchsorted(ends, end, "right")
        if behind - first >= LEAST_WORDS:
            if first:
                begin = max(begin, ends[first - 1])
            if behind < len(begins):
                end = min(end, begins[behind])
            # The white space before the passage stays if there is none behind it to part the words.
            if text[end:end + 1].strip():
                begin += len(text[begin:end]) - len(text[begin:end].lstrip())
            kept.append(text[at:begin])
            at = end
    return "".join(kept) + text[at:]


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of ``LEAST_WORDS`` words that an earlier document already has; drop documents of which nothing is left."""
    # So many words take up a byte each and one between them at least.
    least = 2 * LEAST_WORDS - 1

    def rest(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> bytes:
        return without_passages(data.decode(), starts, lengths).encode() if lengths.max() >= least else data

    # The other columns travel with the texts: a join would shuffle all texts once more.
    left = (without_repeats(docs.withColumn("__null", F.isnull("text")), id_col="row_id", cut=rest,
                            others=[*(c for c in docs.columns if c != "text"), "__null"])
            .select("other.*", F.when(~F.col("other.__null"), F.col("kept").cast("string")).alias("text"),
                    F.exists("lengths", lambda n: n >= least).alias("__cut")))
    return (left.filter("not __cut or trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = contained_items(docs, read(spark, root, "benchmark"), id_col="row_id").select(F.col("doc_id").alias("row_id"))
    return docs.join(leaks, "row_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``; returns the packed pieces."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name}")
    return docs
