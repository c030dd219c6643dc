"""Benchmark items found inside documents by size-partitioned MinHash containment search.

An item of q shingles of which a share t must occur in a document may miss at most
(1 - t) * q of them. So of any floor((1 - t) * q) + 1 of its shingles one occurs in
every document that contains it. The operator keeps that many with the smallest
hashes: a bottom-k MinHash sketch whose size follows the item's, so that it misses
nothing whatever the document's length. Items are partitioned by size, and a
document is searched for a partition only if it is long enough to hold its items.
Candidates are confirmed by exact containment of all shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.llm.tables import read, stored

WHITE_SPACE = " \t\n\r\v\f"
#: Items searched for at a time; bounds the sketches that every task holds.
ITEMS_PER_BLOCK = 20_000


def words(text: str) -> Column:
    """The lower-case words of a text column, parted by ASCII white space; none for NULL."""
    trimmed = F.btrim(F.lower(text), F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def shingles(word: str, width: int) -> Column:
    """Hashes of all ``width``-word shingles of an array of words, repeats included."""
    w = F.col(word)
    starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(w, i + j) for j in range(1, width))))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, width: int = 5,
                    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """Pairs ``doc_id, item_id, n_shingles, n_found, containment`` of documents and the items they contain.

    An item is contained if at least the share ``containment`` of its distinct ``width``-word
    shingles occurs in the document. An item of fewer words is one shingle of all its words. Texts that
    are NULL or empty contain nothing and are contained nowhere. Repeated rows count once; other columns are ignored.
    """
    percent = round(containment * 10_000)

    def own_shingles(widths: Iterable[int]) -> Column:
        """The shingles of an item, as wide as it allows."""
        return F.coalesce(*(F.when(F.col("width") == n, shingles("w", n)) for n in widths))

    item = (items.select(F.col(item_id_col).alias("item_id"), words(item_text_col).alias("w"))
            .withColumn("width", F.least(F.size("w"), F.lit(width))).withColumn("s", own_shingles(range(1, width + 1)))
            .select("item_id", "width", F.explode("s").alias("h")).distinct())
    smallest = Window.partitionBy("item_id").orderBy("h")
    item = (item.withColumn("q", F.count("*").over(Window.partitionBy("item_id")))
            .withColumn("place", F.row_number().over(smallest))
            .withColumn("sketched", F.col("place") <= F.floor(F.expr(f"(10000 - {percent}) * q / 10000")) + 1)
            .withColumn("size_class", F.floor(F.log2("q")).cast("int")))
    item = stored(item, "benchmark_shingles")
    n_items, widths = item.agg(F.count_distinct("item_id"), F.collect_set("width")).first()
    blocks = max(1, math.ceil(n_items / ITEMS_PER_BLOCK))

    texts = (docs.select(F.col(id_col).alias("doc_id"), words(text_col).alias("w"))
             .select("doc_id", F.concat(shingles("w", width), *(shingles("w", n) for n in widths if n < width)).alias("s")))
    found = None
    for block in range(blocks):
        own = item.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        classes = [r[0] for r in own.select("size_class").distinct().orderBy("size_class").collect()]
        # One sketch per size class; a document needs the share of the smallest item in it.
        hit = F.lit(False)
        for c in classes:
            sketch = own.filter((F.col("size_class") == c) & F.col("sketched")).agg(F.collect_set("h")).scalar()
            hit |= (F.size("s") * 10_000 >= percent * 2 ** c) & F.arrays_overlap("s", sketch)
        # The condition sits inside explode(): as a filter, Spark would compute the shingles anew for each use.
        part = (texts.select("doc_id", F.explode(F.when(hit, F.array_distinct("s"))).alias("h"))
                .join(own.select("item_id", "h", "q"), "h").groupBy("doc_id", "item_id")
                .agg(F.first("q").alias("n_shingles"), F.count_distinct("h").alias("n_found"))
                .filter(F.col("n_found") * 10_000 >= F.col("n_shingles") * percent))
        found = part if found is None else found.union(part)
    return found.withColumn("containment", F.col("n_found") / F.col("n_shingles"))


def corpus_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in the documents, with the share of each that was found."""
    return contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
