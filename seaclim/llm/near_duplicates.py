"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidates.

Each text's set of word shingles is hashed once. The hash range is cut into bins,
each bin keeps its smallest hash, and an empty bin borrows the value of another
bin chosen by a fixed random order (optimal densification). Rows of bins make
bands; texts that agree in a band share a bucket.

Within a bucket only a hub is compared with the others, so that a bucket of n
texts costs n comparisons. Links are confirmed on the full shingle sets. A bucket
whose texts still lie in several components goes on with further hubs until every
two of them are either connected or have been compared: no link is lost, however
large the bucket.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seaclim.llm.components import connected_components
from seaclim.llm.shingles import MULTIPLIER, mixed, shingle_set
from seaclim.llm.tables import read, stored

BANDS = 40
MISS = 1e-6
SKETCH = 8  # 64-bit words


def rows_per_band(similarity: float, bands: int = BANDS, miss: float = MISS) -> int:
    """The most rows with which two texts of this similarity share no band less often than ``miss``."""
    rows = 1
    while (1 - similarity ** (rows + 1)) ** bands < miss:
        rows += 1
    return rows


def donors(bins: int) -> np.ndarray:
    """For each bin, all bins in the random order in which it looks for a value when empty."""
    cells = np.arange(bins * bins, dtype=np.uint64).reshape(bins, bins)
    return np.argsort(mixed(cells + MULTIPLIER), axis=1).astype(np.uint16)


def band_hashes(shingles: np.ndarray, bands: int, lenders: np.ndarray) -> np.ndarray:
    """One bucket key per band from a non-empty ascending array of shingle hashes; ``lenders``: see ``donors``."""
    bins = len(lenders)
    at = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(at, prepend=np.uint64(bins)))
    filled, value = np.zeros(bins, bool), np.zeros(bins, np.uint64)
    filled[at[first]] = True
    value[at[first]] = shingles[first]
    empty = np.flatnonzero(~filled)
    order = lenders[empty]
    value[empty] = value[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    key = np.arange(bands, dtype=np.uint64)
    for column in value.reshape(bands, -1).T:
        key = key * MULTIPLIER + column
    return mixed(key).view(np.int64)


def signature(width: int, bands: int, rows: int):
    """Column function: ``n_shingles``, ``set_hash`` and ``buckets`` of a text."""
    lenders = donors(bands * rows)

    @F.pandas_udf("n_shingles long, set_hash long, buckets array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            s = shingle_set(text, width)
            out.append((len(s), xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63, band_hashes(s, bands, lenders))
                       if len(s) else (0, None, None))
        out = pd.DataFrame(out, columns=["n_shingles", "set_hash", "buckets"])
        return out.astype({"set_hash": "Int64"})

    return sign


def shingle_column(width: int):
    """Column function: the shingle set of a text as an array of hashes, and its odd sketch.

    Bit i of the sketch tells whether an odd number of hashes end in i. Each member that only one of two
    sets has changes one bit, so sketches never differ in more bits than the sets do in members.
    """

    @F.pandas_udf("shingles array<long>, sketch array<long>")
    def shingles(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            s = shingle_set(text, width)
            odd = np.bincount((s & np.uint64(64 * SKETCH - 1)).astype(int), minlength=64 * SKETCH) & 1
            out.append((s.view(np.int64), np.packbits(odd.astype(bool)).view(np.int64)))
        return pd.DataFrame(out, columns=["shingles", "sketch"])

    return shingles


def similar(similarity: float, common: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` members reach the Jaccard similarity, in whole numbers."""
    return common * 10_000 >= (a + b - common) * round(similarity * 10_000)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = BANDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns ``doc_id, n_shingles, component_id, kept``: the size of the document's set of
    distinct ``width``-word shingles, the smallest id that it reaches through such links, and
    whether that is its own. Rows with a NULL id are left out; rows with the same id are one
    document with several texts, and each gets a row. Texts that are NULL, empty or
    without words have no shingles and are linked with nothing; shorter texts than a shingle
    are one shingle. An empty table gives an empty result; other columns are ignored.
    """
    docs = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sign = signature(width, bands, rows_per_band(similarity, bands))
    signed = stored(docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")

    # Equal sets are one class, stood for by its smallest id.
    classes = (signed.filter("set_hash is not null").groupBy("set_hash", "n_shingles")
               .agg(F.min("doc_id").alias("class_id")))
    own = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    rows = own.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    rows = stored(rows.join(sizes, "bucket"), "buckets")

    # The text that shares buckets with most others is the likeliest original: it makes the best hub.
    rank = rows.groupBy("doc_id").agg(F.sum("n").alias("rank"))
    sets = stored(docs.join(rank, "doc_id").select("doc_id", "rank", shingle_column(width)("text").alias("s"))
                  .select("doc_id", "rank", "s.*"), "shingle_sets")
    found = _connected(rows.select("bucket", "doc_id").join(sets.select(
        "doc_id", "rank", F.size("shingles").alias("size"), *(F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(SKETCH))), "doc_id"),
                   sets, similarity)

    return (signed.select("doc_id", "n_shingles", "set_hash")
            .join(classes, ["set_hash", "n_shingles"], "left").join(found, "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def _connected(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Components ``(class_id, component)`` of the texts that share a bucket and are similar.

    Texts of one component need no comparison, nor do those whose sketches differ in more bits than
    similar sets of their sizes differ in members.
    """
    rows = rows.withColumn("component", F.col("doc_id"))
    links, hubs = None, 1
    best = Window.partitionBy("bucket").orderBy(F.desc("rank"), "doc_id")
    own = ["component", "size", *(f"s{i}" for i in range(SKETCH))]
    apart = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"hub_s{i}"))) for i in range(SKETCH)), F.lit(0))
    percent = round(similarity * 10_000)
    close = apart * (10_000 + percent) <= (F.col("size") + F.col("hub_size")) * (10_000 - percent)
    while True:
        hub = (rows.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= hubs)
               .select(F.col("bucket").alias("hub_bucket"), F.col("doc_id").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in own)))
        pairs = (rows.join(hub, (F.col("bucket") == F.col("hub_bucket")) & (F.col("component") != F.col("hub_component")) & close)
                 .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
        a, b = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        common = F.size(F.array_intersect("set_a", "set_b"))
        new = stored(pairs.join(a, "a").join(b, "b")
                     .filter(similar(similarity, common, F.size("set_a"), F.size("set_b")))
                     .select("a", "b"), "links")
        links = new if links is None else links.union(new)
        # A hub has been compared with its whole bucket; the others go on while they lie in several components.
        found = connected_components(links).withColumnRenamed("node", "doc_id")
        rest = (rows.drop("component").join(hub.select(F.col("hub_bucket").alias("bucket"), F.col("hub").alias("doc_id")), ["bucket", "doc_id"], "left_anti")
                .join(found, "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
        several = (rest.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
                   .filter("lo < hi").select("bucket"))
        rows = stored(rest.join(several, "bucket"), "open_buckets")
        if rows.isEmpty():
            return found.withColumnRenamed("doc_id", "class_id")
        hubs *= 32


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of at least 0.85."""
    return near_duplicates(read(spark, root, "documents"), similarity=0.85, width=3)
