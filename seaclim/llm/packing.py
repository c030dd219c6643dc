"""Hierarchical packing of tokenised documents into training sequences of several lengths.

A document's full windows stand alone; what remains goes to the shortest tier that
holds it. Tiers are packed from the longest down. The gap that a piece leaves in its
window is filled from the shorter tiers, largest fitting piece first, and closed by
cutting one, so that every window but a task's last is full. Sequences of a tier are
then dealt into step groups of equal token counts and near-equal attention cost.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.llm.tables import read
from seaclim.llm.tokens import Encoder, tokenizer_json

WINDOWS = (1024, 512, 256)
#: Tokens that a task packs at a time; bounds its memory.
POOL = 1_000_000
STEP_TOKENS = 16 * 1024

Piece = tuple[int, int, int]  # length, document's place, start


def fill(pieces: list[Piece], windows: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack ``pieces``, each at most as long as the first window, into ``(window, pieces)``.

    Returns the sequences and the pieces left over because they fill no window; with ``last``
    these become a final sequence that is padded.
    """
    rest, out = sorted(pieces), []
    for window, shorter in zip(windows, (*windows[1:], 0)):
        while rest and rest[-1][0] > shorter:
            own = [rest.pop()]
            gap = window - own[0][0]
            while gap and rest:
                at = bisect.bisect_right(rest, (gap, math.inf, 0)) - 1
                length, doc, start = rest.pop(max(at, 0))
                if length > gap:
                    bisect.insort(rest, (length - gap, doc, start + gap))
                    length = gap
                own.append((length, doc, start))
                gap -= length
            if gap and not last:
                return out, own
            out.append((window, own))
    return out, []


def step_groups(sequences: list[tuple[int, list[Piece]]], first: int) -> list[int]:
    """A step group per sequence, from ``first``: one window length and about ``STEP_TOKENS`` tokens a group.

    Sequences are dealt back and forth by falling attention cost (the sum of squared piece lengths).
    """
    group = [0] * len(sequences)
    for window in sorted({w for w, _ in sequences}):
        own = [i for i, (w, _) in enumerate(sequences) if w == window]
        own.sort(key=lambda i: -sum(p[0] ** 2 for p in sequences[i][1]))
        n = -(-len(own) * window // STEP_TOKENS)
        for place, i in enumerate(own):
            turn, at = divmod(place, n)
            group[i] = first + (at if turn % 2 == 0 else n - 1 - at)
        first += n
    return group


def pack_documents(docs: DataFrame, windows: tuple[int, ...] = WINDOWS, tokenizer: str | None = None,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``windows[0]`` tokens.

    Returns one row per piece of a document: ``doc_id, start, length, token_ids, doc_tokens,
    sequence_id, offset, window, step_group``. A document is its text's ids and ``end_id``; each of
    them lies in exactly one piece. ``token_ids`` holds the piece's ids as little-endian unsigned
    32-bit numbers; ``offset`` is its place in the sequence, which is to be padded to ``window``.
    A NULL or empty text is ``end_id`` alone. Repeated rows are packed as often as they occur, and so are
    rows with a NULL id. The string of a special token within a text becomes that token.
    """
    definition = tokenizer_json(tokenizer)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition, special=True)
        number = group = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[int, np.ndarray]] = {}
        pieces: list[Piece] = []
        places = tokens = 0

        def packed(last: bool) -> pd.DataFrame:
            nonlocal number, group, held, pieces, tokens
            sequences, rest = fill(pieces, windows, last)
            rows = []
            for step, (window, own) in zip(step_groups(sequences, group), sequences):
                offset = 0
                for length, doc, start in own:
                    doc_id, ids = held[doc]
                    rows.append((doc_id, start, length, ids[start:start + length].tobytes(), len(ids), number, offset,
                                 window, step))
                    offset += length
                number += 1
            group = max([group - 1, *(r[-1] for r in rows)]) + 1
            pieces, tokens = rest, sum(p[0] for p in rest)
            held = {p[1]: held[p[1]] for p in rest}
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id",
                                               "offset", "window", "step_group"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                for doc_id, ids in zip(part["doc_id"], encoder.encode(part["text"])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    held[places] = doc_id, ids
                    pieces += [(min(windows[0], len(ids) - x), places, x) for x in range(0, len(ids), windows[0])]
                    places += 1
                    tokens += len(ids)
                if tokens >= POOL:
                    yield packed(False)
        if pieces:
            yield packed(True)

    # Ids travel as text, since pandas turns whole numbers beside NULLs into floats.
    packed = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        pack, "doc_id string, start long, length long, token_ids binary, doc_tokens long, sequence_id long, "
              "offset long, window long, step_group long")
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def corpus_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens, each piece with a checksum of its ids."""
    return pack_documents(read(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group")
