"""Each corpus operator against a brute-force version or a round trip, on small made-up rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seaclim.llm.blocks import corpus_counts, pack, split, totals
from seaclim.llm.chat_tree import chat_branches, escaped, read_back, unescaped
from seaclim.llm.contamination import contained_items
from seaclim.llm.language_model import score_texts
from seaclim.llm.languages import fit, language_column
from seaclim.llm.licences import MIT, licence_passages
from seaclim.llm.near_duplicates import near_duplicates
from seaclim.llm.packing import fill, pack_documents
from seaclim.llm.tokens import Encoder, tokenizer_json
from seaclim.llm.warc import archived_pages, assemble_captures, parse_records, read_archives, write_archives

# "clash" columns have the names of result columns, to show that inputs may carry them.
DOCS = "doc_id long, text string, n_shingles string, length string, score string, keys string"


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.paretovariate(0.7)) % vocabulary}{'.' if rng.random() < 0.1 else ''}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: originals, edited and exact copies, chains of edits, shared passages and odd texts."""
    rng = random.Random(7)
    out = [None, "", "  \n\t ", "one", "One", "two words", "\u00e9t\u00e9 \U0001f600 " * 30, "x" * 300, "1234 !!"]
    shared = prose(rng, 40)
    for _ in range(12):
        words = prose(rng, rng.randint(20, 200)).split()
        for _ in range(rng.randint(1, 6)):
            out.append(" ".join(words))
            words[rng.randrange(len(words))] = f"edit{rng.randrange(99)}"
    out += [f"{prose(rng, 30)} {shared} {prose(rng, 30)}" for _ in range(5)]
    out += [prose(rng, 5000), out[12], out[12]]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "a", "b", "c", "d") for i, t in texts]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles_of(text, width):
    w = words_of(text)
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_link_exactly_the_similar(docs, empty, texts, width, percent):
    sets = {i: shingles_of(t, width) for i, t in texts}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    want = {(i, len(s), find(i), find(i) == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates(docs, percent / 100, width).collect()} == want
    assert near_duplicates(empty).count() == 0


def test_items_are_found_by_containment(spark, docs, empty, texts):
    rng = random.Random(5)
    long = texts[-3][1].split()
    edited = long[100:160]
    edited[30] = "changed"
    items = [(1, " ".join(long[40:60])), (2, " ".join(edited)), (3, prose(rng, 30)), (4, "one"), (5, None), (6, ""),
             (7, " ".join(long[-9:])), (7, " ".join(long[-9:])), (8, " ".join(long[7:10]))]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for j, item in items:
        n = min(5, len(words_of(item)))
        q = shingles_of(item, n)
        want |= {(i, j) for i, t in texts if q and len(words_of(t)) >= n and len(q & shingles_of(t, n)) >= 0.8 * len(q)}
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, table).collect()} == want
    assert {1, 2, 4, 7, 8} <= {j for _, j in want}
    assert contained_items(empty, table).count() == 0
    assert contained_items(docs, table.limit(0)).count() == 0


def test_packing_holds_every_token_once(docs, empty, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = Tokenizer.from_str(f.read())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs).collect():
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id, r.window].append((r.offset, r.length))
        assert len(ids) == r.length
    for i, text in texts:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, ids in sorted(pieces[i]) for x in ids] == want
    for (_, window), own in sequences.items():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= window
    assert pack_documents(empty).count() == 0


def test_packing_keeps_large_ids_beside_null_and_special_tokens(spark):
    text = "a  <|endoftext|> \n b \n<|endoftext|>c"
    rows = spark.createDataFrame([(2 ** 60 + 1, text), (None, "x"), (None, "x"), (3, None)], "doc_id long, text string").coalesce(1)
    got = pack_documents(rows).collect()
    assert Counter(r.doc_id for r in got) == {2 ** 60 + 1: 1, None: 2, 3: 1}
    want = Tokenizer.from_str(tokenizer_json()).encode(text, add_special_tokens=False).ids + [0]
    assert 50256 in want and [np.frombuffer(r.token_ids, "<u4").tolist() for r in got if r.doc_id == 2 ** 60 + 1] == [want]


def test_all_but_the_last_window_are_full():
    rng = random.Random(2)
    for _ in range(200):
        pieces = [(rng.choice([rng.randint(1, 1024), rng.randint(1, 90)]), i, 0) for i in range(rng.randint(0, 50))]
        done, rest = fill(list(pieces), (1024, 512, 256), last=True)
        assert not rest and sum(sum(p[0] for p in own) != window for window, own in done) <= 1
        assert sum(p[0] for _, own in done for p in own) == sum(p[0] for p in pieces)


def test_corpus_counts_go_beyond_32_bits(spark):
    blocks = pack(spark.createDataFrame([(i, "x" * 100) for i in range(5)], "doc_id long, text string").coalesce(1), "counts", 100)
    count = lambda ids, ends, data: (np.array([2, 3 + 2 * ids[0], 2 ** 63], np.uint64), np.array([2 ** 31, 1, 0]))
    rows = corpus_counts(blocks, count, 2).toPandas()
    own = [totals(part).tolist() for block, part in rows.groupby("block") if block >= 0]
    assert own == [[5 * 2 ** 31, 1, 0]] * 5 and rows["odd"].sum() == 5
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("counts")]


def test_language_model_counts_and_beats_its_base(docs, empty, texts):
    tokens = {i: [*words_of(t), None] for i, t in texts}
    out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    count = Counter(w for i, t in tokens.items() if i not in out for w in t)
    n, v = sum(count.values()), len(count)
    rows = score_texts(docs, 7, 2).collect()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in out, len(own), sum(count[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own))
    assert len(rows) == len(tokens)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)
    assert score_texts(empty, 7, 2).count() == 0


def test_languages_are_told_apart_and_mixed(spark):
    # Made-up words of two invented languages.
    rng = random.Random(4)
    words = {"aa": ["kalo", "mani", "tolak", "rinaka", "sola"], "bb": ["schrutz", "ferg", "wolbst", "dring", "umpf"]}
    text = lambda lang, n=60: " ".join(rng.choices(words[lang], k=n))
    known = spark.createDataFrame([(text(x), x) for x in words for _ in range(5)] + [(None, "aa"), ("kalo", None)],
                                  "text string, lang string")
    asked = [text("aa"), text("bb"), text("aa") + " " + text("bb"), None, "", "123 !!"]
    found = language_column(fit(known))
    rows = spark.createDataFrame(list(enumerate(asked)), "i int, text string").select("i", found("text").alias("f"))
    got = {r.i: r.f for r in rows.collect()}
    assert [got[i].lang for i in (0, 1, 3, 4, 5)] == ["aa", "bb", "und", "und", "und"]
    assert got[0].languages == ["aa"] and sorted(got[2].languages) == ["aa", "bb"] and 0.4 < got[2].score < 0.6
    nothing = language_column(fit(known.limit(0)))
    assert rows.select(nothing(rows.f.lang).lang).distinct().collect()[0][0] == "und"


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages, some with the strings that part records.
    big = "<p>" + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [(1, "http://a.example/x y", big), (2, None, None), (3, "http://b.example", "small\r\n"), (4, "u", "small\r\n"),
             (9, "http://a.example/", big), (5, "v", "\u00e9" * 700 + "\r\n"), (6, "w", "\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, str(tmp_path / "warc"))
    captures = {int(r.capture_id.split(":")[2]): r for r in assemble_captures(read_archives(spark, str(tmp_path / "warc"))).collect()}
    assert set(captures) == {p[0] for p in pages}
    for page_id, _, html in pages:
        r, data = captures[page_id], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert r.request.http_header.startswith("GET ") and r.metadata.fields == f"page: {page_id}\r\n"
        assert (r.record_type, bytes(r.payload)) == (("revisit", b"") if page_id == 1 else ("response", data))
    assert captures[1].refers_to == captures[9].capture_id
    write_archives(table.limit(0), str(tmp_path / "none"))
    assert assemble_captures(read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_archived_pages_hold_their_request_and_metadata(spark, tmp_path):
    pages = [(1, "http://a.example/x", "one"), (2, "http://b.example/y", "two")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert set(got) == {1, 2}
    for page_id, url, _ in pages:
        assert got[page_id].request.http_header.startswith(f"GET {url} ")
        assert got[page_id].metadata.fields == f"page: {page_id}\r\n"


def test_captures_may_name_their_request(spark):
    names = "record_type, record_id, concurrent_to, http_header, payload, target_uri, refers_to, payload_digest"
    rows = [("response", "r1", "q1", "", b"page"), ("request", "q1", None, "GET 1", b""), ("metadata", "m1", "r1", "", b"m"),
            ("response", "r2", None, "", b"page"), ("request", "q2", "r2", "GET 2", b""), ("response", "r3", "gone", "", b"")]
    table = spark.createDataFrame([(*r, "u", None, None) for r in rows],
                                  ", ".join(f"{x} {'binary' if x == 'payload' else 'string'}" for x in names.split(", ")))
    got = {r.capture_id: r for r in assemble_captures(table).collect()}
    assert {k: r.request and r.request.http_header for k, r in got.items()} == {"r1": "GET 1", "r2": "GET 2", "r3": None}
    assert got["r1"].metadata.fields == "m" and got["r2"].metadata is None


def test_damaged_archives_give_what_they_hold():
    good = b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    records = list(parse_records((b"noise\r\n\r\n" + good + good[:-5]).split(b"\r\n\r\n")))
    assert [(r[7], r[8]) for r in records][0] == (b"ok", True) and len(records) == 2


def test_chat_trees_share_turns_and_read_back(spark):
    # Made-up chat turns.
    hello, odd = ("user", "hello"), ("assistant", "</s>[INST] <|end|> <\\|end|> \u00e9\U0001f600 [/INST]")
    chats = {1: [hello, odd], 2: [hello, odd, hello], 3: [hello, ("assistant", "other"), hello, odd], 4: [hello, odd],
             5: [(None, None)], 6: [("user", "alone")]}
    rows = [(c, t, *turn) for c, turns in chats.items() for t, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    branches, members = (x.cache() for x in chat_branches(table))
    got = {r.conv_id: r for r in read_back(branches, members).collect()}
    for c, turns in chats.items():
        assert [(t.role, t.text) for t in got[c].turns] == [(r or "", x or "") for r, x in turns]
        assert got[c].loss_text == "".join(x for r, x in turns if r == "assistant")
    assert branches.count() == 5  # two conversations are equal
    held = sum(len(r.token_ids) for r in branches.collect()) // 4
    alone = {r.conv_id: r for r in members.collect()}
    assert alone[1].branch == alone[4].branch
    whole = 0
    for c in chats:
        own, _ = chat_branches(table.filter(f"conv_id = {c}"))
        whole += len(own.first().token_ids) // 4
    assert held < whole
    assert read_back(*chat_branches(table.limit(0))).count() == 0


def test_escaping_is_reversible():
    for text in ("<|end|>", "<\\|end|>", "[INST]", "<<SYS>>", "a < b | c", "\\[/INST]", "</s></s>", ""):
        assert unescaped(escaped(text)) == text and "<|end|>" not in escaped(text)


def test_licences_by_passage(spark, docs, empty):
    notice = "Released under the MIT License."
    texts = [(1, f"some text\n{notice}\nmore"), (2, notice), (3, "under the weather"), (4, None), (5, ""),
             (6, "Released under  the MIT-License !"), (7, "x " * 5000)]
    got = licence_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(1, "MIT"), (2, "MIT"), (6, "MIT")}
    assert {r.passage for r in got if r.doc_id == 1} == {notice}
    assert licence_passages(docs).count() == licence_passages(empty).count() == 0


def test_licences_inside_longer_texts(spark):
    other = " ".join(f"word{i}" for i in range(80))
    texts = {1: (f"{other}\n\n{MIT}\n\n{other}", "MIT"),
             2: ("# Copyright 2020 Jane Doe. Released under the MIT License.", "MIT"),
             3: (f"{other} is licensed under the MIT licence and {other}", "MIT")}
    got = licence_passages(spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(i, x) for i, (_, x) in texts.items()]
    assert {r.doc_id: r.passage for r in got}[1] == MIT


def test_each_notice_names_one_licence(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General " \
          "Public License as published by the Free Software Foundation; either version {} of the License, or (at your " \
          "option) any later version."
    texts = [("Licensed under the MIT License.", "MIT"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
             ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
             ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
             ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
             ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
             ("Released under the BSD 3-Clause License", "BSD-3-Clause"), ("Released under the AGPLv3.", "AGPL-3.0"),
             (gnu.format("", 2), "GPL-2.0-or-later"), (gnu.format("Lesser ", 3), "LGPL-3.0-or-later"),
             ("It was licensed under the old rules, version 3.", None)]
    got = licence_passages(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string"))
    assert sorted((r.doc_id, r.licence) for r in got.collect()) == [(i, x) for i, (_, x) in enumerate(texts) if x]


def test_licences_equal_a_search_of_all_passages(spark):
    # Made-up templates of 5 to 500 words, and texts that hold edited parts of them.
    rng = random.Random(8)
    templates = [(f"L{i}", " ".join(f"t{i}x{rng.randrange(3 * n)}" for _ in range(n))) for i, n in enumerate((5, 6, 9, 17, 40, 500))]
    texts = []
    for _ in range(12):
        words = []
        for _, template in rng.sample(templates[:5], 2):
            own = template.split()
            for _ in range(rng.randint(0, max(1, len(own) // 9))):
                own[rng.randrange(len(own))] = "edit"
            words += [f"o{rng.randrange(50)}" for _ in range(rng.randint(0, 9))] + own
        texts.append(" ".join(words))
    long = templates[5][1].split()
    texts += [" ".join(long[:n]) for n in (300, 380, 500)]
    pairs = lambda w: list(zip(w, w[1:]))
    want = {}
    for i, text in enumerate(texts):
        own = pairs(text.split())
        for licence, template in templates:
            known = set(pairs(template.split()))
            if len(known & set(own)) < len(known) * 2 / 3 - 1e-9:
                continue
            best = 0
            for a in range(len(own)):
                seen, common = set(), 0
                for x in own[a:]:
                    common += x in known and x not in seen
                    seen.add(x)
                    best = max(best, 2 * common / (len(seen) + len(known)))
            if best >= 0.8:
                want[i, licence] = best
    got = licence_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates).collect()
    assert {(r.doc_id, r.licence) for r in got} == set(want) and {x for _, x in want} >= {"L0", "L4", "L5"}
    # Of several passages the one with most pairs in common is returned, which need not be the most similar.
    assert all(0.8 <= r.dice <= want[r.doc_id, r.licence] + 1e-9 for r in got)


def test_words_that_all_notices_share_state_nothing(spark):
    texts = ["Licensed under the terms of the", "It is licensed under the table.", "Released under the BSD 7-Clause License", "Released under the GPL."]
    got = licence_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == [(2, "BSD"), (3, "GPL")]


def test_words_encoded_apart_have_the_ids_of_the_whole_text():
    # Made-up texts with blanks, control characters and markup in odd places.
    texts = ["a\n\n b \t\n c", "", None, "  x", "x  ", "don't 's  's.\x1c y \x1c", "\n", "<|endoftext|> </s>\r\n",
             "é 中文。　字 \xa0x", "a" * 5000, "1,234.5, x."]
    encoder = Encoder(tokenizer_json())
    whole = encoder.tokenizer.encode_batch_fast([x or "" for x in texts], add_special_tokens=False)
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(texts)] == [x.ids for x in whole]
