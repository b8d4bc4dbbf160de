"""What the stages of the corpus pipeline keep of unusual documents."""

from __future__ import annotations

import random
import re

import corpus_pipeline
import pytest


@pytest.mark.parametrize("lang", [None, "en"])
def test_language_stage_drops_only_texts_without_a_letter(spark, scratch, lang):
    rows = [(1, "plain words"), (2, "12 34 !"), (3, None), (4, "中文"), (5, "")]
    docs = spark.createDataFrame([(i, t, lang) for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, scratch)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_near_duplicate_stage_decides_per_row(spark, scratch):
    draw = random.Random(3)
    a, b, c, d, e = (" ".join(str(draw.randrange(10**6)) for _ in range(80)) for _ in range(5))
    rows = [(1, a), (2, b), (2, b), (2, b), (None, c), (None, c), (None, f"{c} more"), (3, a), (3, d), (None, b), (4, e), (4, f"{e} more"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()]
    texts = [t and t.removesuffix(" more") for _, t in kept]
    assert sorted(filter(None, texts)) == sorted([a, b, c, d, e]) and texts.count(None) == 2
    assert {(1, a), (2, b), (3, d)} <= set(kept)


def test_language_stage_names_the_language_of_unlabelled_texts(spark, scratch):
    rows = [(1, "the cat and the dog went home with them", "en"), (2, "die Katze und der Hund gingen nach Hause", "de"), (3, "the dog and the cat", None), (4, "der Hund und die Katze", None), (5, "½ ② ³", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = lambda **options: {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, scratch, **options).collect()}
    assert named() == {1: "en", 2: "de", 3: "en", 4: "de"}
    assert named(wanted={"de"}) == {2: "de", 4: "de"}


# Made up for the test: a word list's worth of prose, and a credential that opens nothing.
SECRET = "password = hunter2hunter2"


def test_all_stages_with_clashing_columns(spark, tmp_path):
    """Columns named like those used inside come out unchanged, and each stage does its work on the rows left."""
    draw = random.Random(4)
    prose = [" ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(60)) for _ in range(5)]
    names = ["language", "missing", "hash", "row", "hits", "path", "blob", "blob_id", "findings", "spans", "_id", "_good", "_blob", "_text", "class_id"]
    rows = [(1, prose[0], "xx"), (2, f"{prose[0]} more", None), (3, f"{prose[1]} {SECRET} {prose[2]}", None), (4, prose[3], None), (5, "12 34", None), (6, prose[4], None), (7, None, None)]
    docs = spark.createDataFrame([(*r, *[f"{name} of {r[0]}" for name in names]) for r in rows], ", ".join(["doc_id long, text string, lang string", *[f"`{n}` string" for n in names]]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose[3][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
        got = left.collect()
        assert all(r[name] == f"{name} of {r.doc_id}" for r in got for name in names)
        kept.append(sorted(r.doc_id for r in got))
    assert kept == [[1, 2, 3, 4, 6], [1, 3, 4, 6], [1, 3, 6], [1, 3, 6]]
    texts = {r.doc_id: r.text for r in got}
    assert texts[1] == prose[0] and "hunter2" not in texts[3] and re.sub(r"\S*\[secret\]", SECRET, texts[3]).endswith(prose[2])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 3, 6] and len({r.sequence_id for r in packed}) == 1
