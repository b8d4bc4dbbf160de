"""Words' near words, forms and roots against comparing all words with each other."""

import random

import pytest

from stagecheck.llm import spelling

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(counts, times=5):
    near = {w: [x for x in counts if one_edit(w, x) and max(len(w), len(x)) > 1] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= times * counts[w]:
            form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


def found(frame):
    return {tuple(r[c] for c in COLUMNS) for r in frame.collect()}


def test_forms_equal_comparing_all_words(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(300)}
    counts = {w: draw.choice([1, 2, 5, 10, 50, 250, 1250]) for w in sorted(words)}
    got = found(spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")))
    assert got == brute(counts)


def test_forms_are_followed_to_the_last(spark):
    counts = {"colours": 5, "colour": 30, "color": 200, "dolor": 2000, "xylophone": 7}
    got = {w: root for w, _, root, *_ in found(spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long")))}
    assert got == {"colours": "dolor", "colour": "dolor", "color": "dolor", "dolor": "dolor", "xylophone": "xylophone"}


def test_among_equal_forms_the_first_in_order_counts(spark):
    got = found(spelling.variants(spark.createDataFrame([("bat", 1), ("cat", 9), ("éat", 9), ("aat", 9)], "word string, n long")))
    assert ("bat", "aat", "aat", 1, 3, 9) in got


def test_words_are_counted_over_all_texts(spark):
    rows = [(1, "Été été ÉTÉ don't\n3rd"), (2, None), (3, ""), (3, "don don"), (4, "x" * 100_000)]
    docs = spark.createDataFrame([(a, b, "mine", 7) for a, b in rows], "id int, text string, word string, n int")
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert got == {"Été": 1, "été": 1, "ÉtÉ": 1, "don": 3, "t": 1, "rd": 1, "x" * 100_000: 1}


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.variants(spelling.word_counts(empty)).count() == 0


def test_a_form_must_be_more_frequent(spark):
    with pytest.raises(ValueError):
        spelling.variants(spark.createDataFrame([("a", 1)], "word string, n long"), times=1)
