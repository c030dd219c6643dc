"""Conversations merged into prefix trees of training tokens.

Conversations that begin with the same turns share them: the shared tokens are
emitted once. The trees are laid out depth-first as branches. A branch holds the
turns that its conversation adds to the ones before it, the position of its first
token in the conversation, and the intervals of earlier branches that its tokens
attend to. A conversation is read back by joining these intervals and its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaclim.functions.sizing import positions
from seaclim.llm.tables import stored
from seaclim.llm.tokens import Encoder, token_bytes, tokenizer_json

#: Strings that steer a chat model; a backslash after their first character makes them plain text.
CONTROL = r"\|(?:turn|text|end)\||/?s>|/?INST\]|<SYS>>|</SYS>>|\|im_start\||\|im_end\||\|endoftext\|"
ESCAPE = re.compile(rf"([<\[])(\\*)(?={CONTROL})")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={CONTROL})")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
KEY = 16  # bytes of a turn's key: a hash of all turns up to it


def escaped(text: str) -> str:
    """``text`` without control strings; ``unescaped`` gives it back."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def chat_branches(conversations: DataFrame, tokenizer: str | None = None, trained_role: str = "assistant") -> tuple[DataFrame, DataFrame]:
    """Format ``conversations(conv_id, turn, role, text)`` as prefix trees.

    Returns the branches and the members. A branch has ``branch`` (its place in depth-first order),
    ``token_ids`` (little-endian unsigned 32-bit), ``position`` (of its first token), ``ancestors`` (array of
    ``branch, begin, end``: token intervals that it attends to, in order) and ``loss`` (``begin, end`` of the
    texts of ``trained_role``). Members map each ``conv_id`` to the branch that ends it.
    Turns are ordered by ``turn``, then role and text, NULL first; a NULL role or text is empty. Rows with a
    NULL ``conv_id`` are left out; other columns are ignored.
    """
    definition = tokenizer_json(tokenizer)

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition)
        for batch in batches:
            for at in range(0, len(batch), 64):
                part, out = batch[at:at + 64], []
                texts = [x for turns in part["turns"] for t in turns
                         for x in (f"<|turn|>{escaped(t['role'])}<|text|>", escaped(t["text"]), "<|end|>")]
                ids = iter(encoder.encode(texts))
                for conv_id, turns in zip(part["conv_id"], part["turns"]):
                    key, path, ends, loss, tokens = b"", [], [0], [], []
                    for t in turns:
                        role, text = t["role"].encode(), t["text"].encode()
                        key = hashlib.blake2b(b"%s%d:%s%s" % (key, len(role), role, text), digest_size=KEY).digest()
                        path.append(key)
                        own = [next(ids), next(ids), next(ids)]
                        tokens += own
                        begin = ends[-1] + len(own[0])
                        loss.append([begin, begin + len(own[1])] if t["role"] == trained_role else [0, 0])
                        ends.append(ends[-1] + sum(map(len, own)))
                    out.append((conv_id, b"".join(path), path, ends, loss, np.concatenate(tokens).astype("<u4").tobytes()))
                yield pd.DataFrame(out, columns=["conv_id", "path", "keys", "ends", "loss", "token_ids"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    own = stored(conversations.filter("conv_id is not null").groupBy("conv_id")
                 .agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInPandas(
        tokenise, f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}, path binary, keys array<binary>, "
                  "ends array<int>, loss array<array<int>>, token_ids binary"), "formatted")

    # Equal conversations are one path. In the order of paths, a turn belongs to the first that passes it.
    leaf = F.element_at("keys", -1)
    first = own.groupBy(leaf.alias("leaf")).agg(F.min("conv_id").alias("conv_id"))
    ranked = stored(positions(own.join(first, "conv_id").select("conv_id", "leaf", "path"), "path", "branch").drop("path"), "branches")
    turns = (own.select("conv_id", "ends", F.posexplode("keys").alias("depth", "key")).join(ranked, "conv_id")
             .select("branch", "depth", "key", F.get("ends", F.col("depth")).alias("begin"),
                     F.get("ends", F.col("depth") + 1).alias("end")))
    owner = turns.groupBy("key").agg(F.min("branch").alias("owner"))
    taken = (turns.join(owner, "key").filter("owner <> branch").groupBy("branch", "owner")
             .agg(F.min("begin").alias("begin"), F.max("end").alias("end")))
    # What a branch takes from an earlier one, counted from that one's first own token.
    shared = taken.groupBy("branch").agg(F.max("end").alias("position"))
    taken = (taken.join(shared.select(F.col("branch").alias("owner"), F.col("position").alias("skip")), "owner", "left")
             .select("branch", F.struct(F.col("begin").alias("at"), F.col("owner").alias("branch"),
                                        (F.col("begin") - F.coalesce("skip", F.lit(0))).alias("begin"),
                                        (F.col("end") - F.coalesce("skip", F.lit(0))).alias("end")).alias("part")))
    taken = taken.groupBy("branch").agg(F.sort_array(F.collect_list("part")).alias("ancestors"))
    position = F.coalesce("position", F.lit(0))
    branches = (own.join(ranked, "conv_id").join(shared, "branch", "left").join(taken, "branch", "left").select(
        "branch", F.substring("token_ids", position * 4 + 1, F.octet_length("token_ids")).alias("token_ids"),
        position.alias("position"),
        F.transform(F.coalesce("ancestors", F.array().cast("array<struct<at:int,branch:int,begin:int,end:int>>")),
                    lambda x: F.struct(x["branch"].alias("branch"), x["begin"].alias("begin"), x["end"].alias("end")))
        .alias("ancestors"),
        F.transform(F.filter("loss", lambda x: (x[1] > x[0]) & (x[0] >= position)),
                    lambda x: F.struct((x[0] - position).alias("begin"), (x[1] - position).alias("end"))).alias("loss")))
    members = own.select("conv_id", leaf.alias("leaf")).join(ranked.select("leaf", "branch"), "leaf").select("conv_id", "branch")
    return branches, members


def read_back(branches: DataFrame, members: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each conversation as the trees hold it: ``conv_id, turns (role, text), loss_text, formatted_chars``.

    ``loss_text`` joins all text under the loss mask, in order.
    """
    table = token_bytes(tokenizer_json(tokenizer))
    whole = F.struct(F.lit(2**31 - 1).alias("place"), "branch", F.lit(0).alias("begin"),
                     (F.octet_length("token_ids") / 4).cast("int").alias("end"))
    parts = branches.select("branch", F.explode(F.concat(
        F.transform("ancestors", lambda x, i: F.struct(i.alias("place"), x["branch"].alias("branch"),
                                                       x["begin"].alias("begin"), x["end"].alias("end"))),
        F.array(whole))).alias("part"))
    source = branches.select(F.col("branch").alias("of"), "token_ids", "loss")
    pieces = (parts.join(source, F.col("part.branch") == F.col("of")).groupBy("branch").agg(F.sort_array(F.collect_list(F.struct(
        "part.place", F.expr("substring(token_ids, part.begin * 4 + 1, (part.end - part.begin) * 4)").alias("ids"),
        F.expr("transform(filter(loss, x -> x.begin >= part.begin and x.end <= part.end), "
               "x -> array(x.begin - part.begin, x.end - part.begin))").alias("loss")))).alias("pieces")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def text(ids: np.ndarray) -> str:
            return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")

        for batch in batches:
            out = []
            for branch, pieces in zip(batch["branch"], batch["pieces"]):
                ids = [np.frombuffer(p["ids"], "<u4") for p in pieces]
                formatted = text(np.concatenate(ids))
                loss = [unescaped(text(x[a:b])) for x, p in zip(ids, pieces) for a, b in p["loss"]]
                out.append((branch, [{"role": unescaped(r), "text": unescaped(t)} for r, t in TURN.findall(formatted)],
                            "".join(loss), len(formatted)))
            yield pd.DataFrame(out, columns=["branch", "turns", "loss_text", "formatted_chars"])

    read = pieces.mapInPandas(decode, "branch int, turns array<struct<role string, text string>>, loss_text string, "
                                      "formatted_chars long")
    return members.join(read, "branch").drop("branch")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back from the trees and digest what was read."""
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read_back(*(stored(x, "chat_trees") for x in chat_branches(conversations))).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars")
