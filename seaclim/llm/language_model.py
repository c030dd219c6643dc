"""A word bigram model with deleted interpolation, trained on and applied to a whole corpus.

The probability of a word mixes its share after the word before it, its share in all
of the text, and a uniform share. The weights depend on how often the word before was
seen. They are learned by expectation-maximisation on held-out counts: each training
word in turn is left out of the counts that predict it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.llm.blocks import arrays, corpus_counts, n_ranges, pack, totals
from seaclim.llm.shingles import MULTIPLIER, mixed
from seaclim.llm.tables import read, stored

ONE = np.uint64(1)
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Held-out probabilities are told apart in steps of this size of their natural logarithm.
STEP = 0.1
BUCKETS = 40


def tokens(ids: np.ndarray, ends: np.ndarray, data: bytes, classes: int, held_out: int) -> tuple[np.ndarray, ...]:
    """For each token of a block its own key (odd), the key of it and the one before (even), and whether to learn from it;
    and how many tokens each document has."""
    words, n, begin = [], np.empty(len(ids), np.int64), 0
    for i, end in enumerate(ends):
        own = data[begin:end].lower().split()
        words += [np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own)), np.array([END])]
        n[i], begin = len(own) + 1, end
    word = np.concatenate(words)
    before = np.roll(word, 1)
    train = np.array([zlib.crc32(str(i).encode()) % classes != held_out for i in ids])
    return mixed(word) | ONE, mixed(before * MULTIPLIER + word) & ~ONE, np.repeat(train, n), n


def mix(found: pd.DataFrame, floor: float, steps: int = 50) -> np.ndarray:
    """Weights of the bigram, unigram and uniform share for each bucket, from a histogram of held-out tokens.

    ``found`` has ``bucket, two, one, n``: of n tokens, the steps of their bigram and unigram shares, -1 for none.
    """
    weights = np.tile([0.0, 0.5, 0.5], (BUCKETS, 1))
    for bucket, part in found.groupby("bucket"):
        p = np.stack([*(np.where(part[c] < 0, 0, np.exp(-part[c] * STEP)) for c in ("two", "one")),
                      np.full(len(part), floor)])
        w = np.full(3, 1 / 3)
        for _ in range(steps):
            w = w * (p @ (part["n"].to_numpy() / (w @ p)))
            w /= w.sum()
        weights[int(bucket)] = w
    return weights


def score_texts(docs: DataFrame, classes: int, held_out: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learned from those whose CRC-32 of the id, modulo ``classes``, is not ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are words
    (A-Z lower-cased, parted by ASCII white space) and one end per text; known ones occur in the training
    texts, which have ``train_tokens``. ``base_score`` is the log10 probability of the text under add-one
    unigrams, ``score`` that under the interpolated model. A NULL text is empty: its end alone is scored.
    Rows with a NULL id are left out, repeated rows count as often as they occur, other columns are ignored.
    """
    blocks = pack(docs.filter(F.col(id_col).isNotNull())
                  .select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "text_blocks")

    def count(ids: np.ndarray, ends: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        word, pair, train, _ = tokens(ids, ends, data, classes, held_out)
        keys, of = np.unique(np.concatenate([word, pair]), return_inverse=True)
        return keys, np.bincount(of, np.concatenate([train, train]))

    def looked_up(row, answers: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Training counts of each token, the one before and both, whether to learn from it, tokens per document."""
        word, pair, train, n = tokens(*arrays(row), classes, held_out)
        _, of = np.unique(np.concatenate([word, pair]), return_inverse=True)
        total = totals(answers)[of]
        one, two = total[:len(word)], total[len(word):]
        return one, np.roll(one, 1), two, train, n

    answers = stored(corpus_counts(blocks, count, n_ranges(blocks)), "ngram_counts")
    types = answers.filter("block < 0").agg(F.sum("odd")).first()[0] or 0
    answers = answers.filter("block >= 0").drop("odd")

    def learned_from(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                _, _, train, n = tokens(*arrays(row), classes, held_out)
                yield pd.DataFrame({"n": [int(train.sum())]})

    size = blocks.mapInPandas(learned_from, "n long").agg(F.sum("n")).first()[0] or 0

    def steps(count: np.ndarray, of: np.ndarray | int) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(count > 0, np.rint(-np.log(count / of) / STEP), -1).astype(np.int64)

    def leave_one_out(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in blocks.itertuples():
            one, before, two, train, _ = (x for x in looked_up(row, answers))
            one, before, two = (x[train] - 1 for x in (one, before, two))
            out.append(pd.DataFrame({"bucket": np.log2(before + 1).astype(int), "two": steps(two, before),
                                     "one": steps(one, size - 1)}))
        return pd.concat(out).value_counts(["bucket", "two", "one"]).rename("n").reset_index()

    own = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    found = (own.applyInPandas(leave_one_out, "bucket long, two long, one long, n long")
             .groupBy("bucket", "two", "one").agg(F.sum("n").alias("n")).toPandas())
    weights = mix(found, 1 / (types + 1))

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in blocks.itertuples():
            one, before, two, _, n = looked_up(row, answers)
            w = weights[np.log2(before + 1).astype(int)]
            p = w[:, 0] * two / np.maximum(before, 1) + w[:, 1] * one / max(size, 1) + w[:, 2] / (types + 1)
            begin = np.cumsum(n) - n
            ids = np.frombuffer(row.ids, np.int64)
            out.append(pd.DataFrame({
                "doc_id": ids, "held_out": [zlib.crc32(str(i).encode()) % classes == held_out for i in ids], "n_tokens": n,
                "n_known": np.add.reduceat((one > 0).astype(int), begin), "train_tokens": size,
                "base_score": np.add.reduceat(np.log10((one + 1) / (size + types + 1)), begin),
                "score": np.add.reduceat(np.log10(p), begin)}))
        return pd.concat(out)

    return own.applyInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                    "base_score double, score double")


def corpus_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of them."""
    return score_texts(read(spark, root, "documents"), classes=7, held_out=2)
