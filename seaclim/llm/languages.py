"""Language identification of texts that may mix several languages.

A language is a distribution over hashed four-byte sequences. A text is taken as a
mixture of languages: expectation-maximisation finds the proportions that make its
sequences likeliest, and a language joins the set only if it raises the
log-likelihood by more than a penalty that grows with the text's length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.llm.tables import hash_class, read

GRAM_BITS = 15
UNKNOWN = "und"
# Everything but ASCII letters and the bytes of non-ASCII characters counts as a blank.
LETTERS = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


@dataclass
class LanguageModel:
    """``probability[i, g]``: how likely language ``languages[i]`` shows sequence ``g``."""

    languages: list[str]
    probability: np.ndarray


def grams(text: str) -> np.ndarray:
    """Counts of the hashed four-byte sequences of ``text``, lower-cased, blanks only left out."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS) + b" ", np.uint8)
    if len(data) < 4:
        return np.zeros(1 << GRAM_BITS, np.int64)
    x = data.astype(np.uint32)
    x = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    x = x[x != 0x20202020] * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
    return np.bincount(x, minlength=1 << GRAM_BITS)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn one distribution per value of ``lang_col``; rows with a NULL text or language are left out.

    Every task counts its own texts; at most ``2**GRAM_BITS`` sums per language reach the driver.
    Without any labelled row the model knows no language, and every text is ``und``.
    """

    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total[lang] = total.get(lang, 0) + grams(text)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": at, "n": n[at]})

    found = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
             .mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
             .toPandas())
    languages = sorted(found["lang"].unique())
    n = np.zeros((len(languages), 1 << GRAM_BITS))
    n[[languages.index(x) for x in found["lang"]], found["gram"].to_numpy(int)] = found["n"]
    # A tenth of a count for sequences that a language has not shown.
    n += 0.1
    return LanguageModel(languages, (n / n.sum(axis=1, keepdims=True)).astype(np.float32))


def _mixture(p: np.ndarray, n: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Proportions after some steps of expectation-maximisation, and their log-likelihood."""
    for _ in range(steps):
        share = share * (p @ (n / (share @ p)))
        share /= share.sum()
    return share, float(n @ np.log(share @ p))


def infer(model: LanguageModel, text: str | None, steps: int = 12, penalty: float = 2.0) -> tuple:
    """``(language, score, languages, shares)`` of one text, languages by falling share."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, [], []
    n = grams(text)
    at = np.flatnonzero(n)
    n = n[at].astype(np.float32)
    p = model.probability[:, at]
    first = int(np.argmax(np.log(p) @ n))
    best, fit_best = (np.ones(1), [first]), float(n @ np.log(p[first]))
    if len(p) > 1:
        share, _ = _mixture(p, n, np.full(len(p), 1 / len(p), np.float32), steps)
        order = [first, *(int(i) for i in np.argsort(-share, kind="stable") if i != first)]
        for size in range(2, len(order) + 1):
            chosen = order[:size]
            start = np.maximum(share[chosen], 0.01)
            now, likelihood = _mixture(p[chosen], n, start / start.sum(), steps)
            if likelihood - fit_best <= penalty * np.log(n.sum() + 1):
                break
            best, fit_best = (now, chosen), likelihood
    shares, chosen = best
    rank = np.argsort(-shares, kind="stable")
    names = [model.languages[chosen[i]] for i in rank]
    return names[0], min(1.0, float(shares[rank[0]])), names, [float(shares[i]) for i in rank]


def language_column(model: LanguageModel):
    """Column function from a text to ``lang, score, languages, shares``.

    ``lang`` is the language with the largest share and ``score`` that share. A text that is
    NULL, empty or without a letter is ``und`` with score 0 and no languages.
    """

    @F.pandas_udf("lang string, score double, languages array<string>, shares array<double>")
    def languages(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([infer(model, t) for t in texts], columns=["lang", "score", "languages", "shares"])

    return languages


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled documents.

    ``held_out`` marks the third that was not learned from, on which accuracy can be measured.
    """
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = hash_class("doc_id", 3) == 1
    model = fit(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_column(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.languages", "found.shares"))
