"""The stages from documents to packed sequences, on small made-up rows."""

import random
import time

from corpus_pipeline import STAGES, drop_repeated_passages, numbered, without_passages
from seaclim.llm.tables import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij\u00e9", k=7)) for _ in range(n))


def test_only_long_repeated_passages_are_cut(spark, tmp_path):
    sentence, passage = prose(1, 20), prose(2, 60)
    texts = [f"{sentence} {passage}", f"{prose(3, 30)} {sentence} {prose(4, 30)}", f"{prose(5, 30)} {passage} {prose(6, 30)}", passage]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), i) for i, t in enumerate(texts)], COLUMNS + ", row_id long")
    got = {r.doc_id: r.text for r in drop_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert got == {0: texts[0], 1: texts[1], 2: f"{prose(5, 30)} {prose(6, 30)}"}


def test_passages_are_cut_at_words():
    text = "\u00e9t\u00e9 " + prose(7, 52) + " end"
    size = len(text.encode())
    assert without_passages(text, [1], [size - 3]) == "\u00e9t\u00e9 end"
    assert without_passages(text, [8], [200]) == text
    assert without_passages("\u5b57" * 60, [0], [180]) == ""


def test_rows_without_or_with_repeated_ids_are_kept_once(spark, tmp_path):
    a, b, c, d, leak = (prose(i, 80) for i in range(10, 15))
    large = 2**60 + 1
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, a), (large, d), (None, leak), (1, leak)]
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = stored(numbered(spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], COLUMNS)), "rows")
    assert docs.count() == docs.select("row_id").distinct().count() == 7
    for name, stage in STAGES[1:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
    assert {(r.doc_id, r.text) for r in docs.collect()} == {(1, a), (1, b), (None, c), (large, d)} and docs.count() == 4
    packed = STAGES[-1][1](spark, docs, str(tmp_path)).filter("start = 0").collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 1, 1, large]


def test_other_columns_stay_exact_and_texts_are_not_shuffled_again(spark, tmp_path):
    passage = prose(20, 60)
    rows = [(2**60 + 1, passage, None, "a \"b\"\n", None, 0), (None, passage + " end", "en", None, 2**60 + 3, 1), (3, None, "en", "", 4, 2)]
    docs = stored(spark.createDataFrame(rows, COLUMNS + ", row_id long"), "rows")
    left = drop_repeated_passages(spark, docs, str(tmp_path))
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in left.collect()} == {(*rows[0][:4], len(passage), 0), (None, " end", "en", None, 4, 1), (3, None, "en", "", None, 2)}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        files = disk.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}

    before = shuffled()
    stored(spark.range(1000).repartition(3, "id"), "rows")
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
