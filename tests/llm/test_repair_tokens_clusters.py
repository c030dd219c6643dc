"""Conversation repair, token files and clusters against brute force and round trips, on small made-up rows."""

import hashlib
import heapq
import math
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from seaclim.llm import conversation_repair, token_files
from seaclim.llm.clusters import cluster_vectors
from seaclim.llm.conversation_repair import repair_conversations
from seaclim.llm.token_files import compress, decode_piece, expand, expansions, read_token_files, write_token_files
from seaclim.llm.word_tokens import WordEncoder, word_tokenizer_json

TURNS = "conv_id long, turn long, role string, text string, key string, fault string, report string"


def cheapest(rows):
    """Cheapest and then alphabetically least edits, found by search over (cost, audit)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        state = roles[:1] if len(roles) == 1 else roles[-1:] + str(len(roles) > 1)
        if at == len(rows) and (not roles or roles[-1] == "a"):
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        following = "a" if roles[-1:] == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", at, roles + following))
        if at < len(rows):
            initial, fault = rows[at]
            extra = 5 if fault == "truncated" else 0
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + following))
                if initial == following or initial == "s" and not roles:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + initial))


def expected_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, found = set(), []
    for _, role, text in rows:
        role, text = role or "", text or ""
        ending = text.rstrip(" \t\n\x0b\f\r")
        found.append((role, text, "blank" if not ending else "duplicate" if (role, text) in seen else
                      "truncated" if ending[-1] not in ".!?" else None))
        seen.add((role, text))
    cost, audit = cheapest([(r[:1], f) for r, _, f in found])
    lines, at, state = [], 0, ""
    for edit in audit:
        role, text, _ = found[at] if at < len(found) else ("", "", None)
        following = "assistant" if state == "u" else "user"
        at += edit != "I"
        if edit != "D":
            role = role if edit == "K" else following
            state = role[0]
            lines.append(f"{role}:{'' if edit == 'I' else text}")
    turns = {r[0] for r in rows} - {None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(found, found[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *[sum(f == kind for *_, f in found) for kind in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("held, batch", [(16 << 20, 10_000), (64, 3)])
def test_repairs_are_the_cheapest_also_when_they_go_to_disk(spark, monkeypatch, held, batch):
    monkeypatch.setattr(conversation_repair, "HELD", held)
    monkeypatch.setattr(conversation_repair, "BATCH_ROWS", batch)
    rng = random.Random(3)
    # Made-up chat turns, some of them damaged.
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "éß.", "end. \t"]
    talks = {i: [(rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
                  rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.randrange(99)}.")
                 for _ in range(rng.choice([1, 2, 3, 5, 9, 40]))] for i in [None, 2**60 + 1, *range(60)]}
    rows = [(i, *row, "a", "b", "c") for i, own in talks.items() for row in own]
    rng.shuffle(rows)
    out = repair_conversations(spark.createDataFrame(rows, TURNS)).collect()
    reports = {r.conv_id: tuple(r.report) for r in out if r.report}
    assert reports == {i: expected_report(own) for i, own in talks.items()}
    for i in talks:
        turns = sorted((r for r in out if r.conv_id == i and r.place is not None), key=lambda r: r.place)
        assert [r.place for r in turns] == list(range(len(turns)))
        assert "".join(r.edit for r in turns) == reports[i][6].replace("D", "")
        digest = hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in turns).encode()).hexdigest()
        assert digest == reports[i][7]


def test_no_conversations_give_no_repairs(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


ODD_TEXTS = [None, "", " \n\t", "a\x1cb c\x1d d", "it's 'sample' ''s don't<|endoftext|>x", "3.14 ½ x² İstanbul",
             "ΑΣ é. ün.́ x y z...,, a.,b '. 's word'' #", "한국어 \U0001f44d", "x" * 3000]


def test_words_have_the_tokenizers_own_ids(monkeypatch):
    monkeypatch.setattr("seaclim.llm.word_tokens.LINE", 3)
    own = Tokenizer.from_str(word_tokenizer_json())
    encoder = WordEncoder(word_tokenizer_json())
    for texts in (ODD_TEXTS, ODD_TEXTS[::-1], ["one two, one. two!", None], []):
        ids, sizes = encoder.encode(texts)
        pieces = np.split(ids, np.cumsum(sizes)[:-1]) if texts else []
        assert [p.tolist() for p in pieces] == [own.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("largest", [1, 2, 4, 300])
def test_compressed_ids_expand_to_themselves(monkeypatch, largest):
    monkeypatch.setattr(token_files, "LEAST_PLACES", 2)
    rng = np.random.default_rng(largest)
    for _ in range(40):
        documents = rng.integers(0, 60, rng.integers(1, 30))
        ids = rng.integers(0, largest, documents.sum())
        rules, symbols, left = compress(ids, documents)
        table = expansions(rules, int(ids.max(initial=-1)) + 1)
        pieces = np.split(symbols, np.cumsum(left)[:-1])
        assert [len(expand(p, table)) for p in pieces] == documents.tolist()
        assert (expand(symbols, table) == ids).all()
    assert largest == 300 or len(rules)


def test_no_pair_that_occurs_twice_is_left():
    rng = np.random.default_rng(3)
    documents = rng.integers(1, 60, 50)
    rules, symbols, left = compress(rng.integers(0, 12, documents.sum()), documents)
    pieces = np.split(symbols, np.cumsum(left)[:-1])
    # Three equal symbols in a row hold their pair twice, but not side by side.
    seen = [pair for p in pieces for i, pair in enumerate(zip(p[:-1], p[1:])) if i == 0 or pair != (p[i - 1], p[i])]
    assert len(seen) == len(set(seen)) and len(rules)


def test_token_files_read_back_whole_and_from_any_place(spark, monkeypatch, tmp_path):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choice(["red", "green", "blue fish", "Sun."]) for _ in range(rng.randrange(300)))
                         for _ in range(300)]
    rows = [(i * 7 - 50, t, "a") for i, t in enumerate(texts)] + [(None, "no id", "a"), (2**60 + 1, "large", "a"), (-50, None, "a")]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, symbols string")
    path = str(tmp_path / "tokens")
    write_token_files(docs.repartition(5), path)
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    own = Tokenizer.from_str(word_tokenizer_json())
    want = sorted(((i is not None, i or 0, [*own.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows))
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in got]
    assert [r.doc_id for r in got] == [i if known else None for known, i, _ in want]
    assert sorted(ids) == sorted(x for *_, x in want)
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.n_tokens for r in got] == [*map(len, ids)]
    by_id = {r.doc_id: x for r, x in zip(got, ids)}
    for shard in spark.read.parquet(path).collect():
        for _ in range(20):
            at = rng.randrange(len(shard.doc_ids))
            if shard.doc_ids[at] == -50:
                continue
            whole = by_id[shard.doc_ids[at]]
            start = rng.randrange(len(whole))
            length = rng.randint(1, len(whole) - start)
            assert decode_piece(shard.asDict(), at, start, length).tolist() == whole[start:start + length]


def test_no_documents_give_empty_token_files(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def brute_clusters(points, k, moves, seed):
    first = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)[:k]
    centroids = [p for _, p in first]

    def nearest():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)) for _, p in points]

    for _ in range(moves):
        own = nearest()
        for j in range(len(centroids)):
            mine = [p for (_, p), (_, c) in zip(points, own) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i is not None, i or 0, c, d) for (i, _), (d, c) in zip(points, nearest())), centroids


@pytest.mark.parametrize("k, size", [(5, 1.0), (1, 1.0), (400, 1.0), (6, 100_000.0)])
def test_clusters_are_those_of_plain_k_means(spark, k, size):
    rng = random.Random(k)
    middles = [[rng.gauss(0, size) for _ in range(4)] for _ in range(6)]
    vectors = [(i, [m + rng.gauss(0, size / 5) for m in rng.choice(middles)]) for i in range(300)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(50)] + [(None, vectors[1][1]), (7, vectors[2][1])]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0]), (2003, [math.nan] * 4), (2004, [math.inf] * 4), (2005, [])]
    rows = [(i, v, 1, 2) for i, v in vectors + odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int, distance int").repartition(3)
    got, centroids = cluster_vectors(table, k=k, moves=4, width=4)
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors if max(map(abs, v)) * 256 < 1 << 26]
    want, last = brute_clusters(whole, k, 4, "2")
    assert sorted((r.vec_id is not None, r.vec_id or 0, r.cluster, r.distance) for r in got.collect()) == want
    assert centroids.tolist() == last


def test_bounds_spare_most_comparisons_and_hold(spark):
    rng = np.random.default_rng(2)
    points = (rng.integers(0, 8, 4000)[:, None] * 3.0 + rng.normal(0, 0.3, (4000, 16))).tolist()
    got, centroids = cluster_vectors(spark.createDataFrame(enumerate(points), "vec_id long, embedding array<double>"), k=8, width=16)
    rows = got.collect()
    assert sum(r.scanned for r in rows) < len(rows) / 2
    for r in rows:
        others = np.sqrt(((np.delete(centroids, r.cluster, 0) - r.vector) ** 2).sum(1))
        assert r.bound <= others.min()


def test_no_vectors_give_no_clusters(spark):
    got, centroids = cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert got.count() == 0 and len(centroids) == 0
