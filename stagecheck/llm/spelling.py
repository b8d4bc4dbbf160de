"""Group the spelling variants of a corpus's words, with asymmetric q-chunks.

Two words are near if one character inserted, deleted or replaced turns one into
the other. One word of a pair is cut into two disjoint chunks, its halves, and
posted under each. One edit touches at most one of them, so the other word has
the untouched chunk among its positional grams: at the same place after a
replacement, and at most one place off after an insertion or deletion. Grams at
other places can't match and aren't posted. An equality join on chunk and place
therefore finds every near pair, and the edit distance verifies it within the
join.

Variants are then led to their common form, a near word that is much more
frequent, and from form to form to a root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import utf8
from stagecheck.sources.storage import stored

WORD = re.compile("[a-zÀ-ÿ]+")
HELD = 500_000  # distinct words that a task adds up before it passes them on


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every word of all texts: how often it occurs.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z count
    as their small letters. NULL and empty texts have none. Tasks add up their
    own texts' words, so a frequent word is a few rows in the shuffle.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        flushed = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for own in utf8(batch.column(0)):
                held.update(WORD.findall(own.lower().decode()))  # bytes: lower() changes A-Z alone
                if len(held) >= HELD:
                    yield flushed()
                    held.clear()
        yield flushed()

    return docs.select(F.col(text).alias("text")).mapInArrow(add_up, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every pair of words that are one edit apart, once.

    ``a`` is the longer one, or of equally long ones the first in order. It
    contributes the chunks, and ``b`` the grams. One character can't be cut in
    two, so words of one are paired with longer ones only.
    """
    sized = words.withColumn("size", F.length("word"))
    half = lambda size: F.floor(size / 2).cast("int")
    post = lambda size, place, chunk: F.struct(size.alias("size"), F.lit(place).alias("place"), chunk.alias("chunk"))
    cut = lambda start, size: F.substring(F.col("word"), start, half(size))  # start counts from 1

    own, longer = F.col("size"), F.col("size") + 1
    chunks = F.array(post(own, 0, cut(F.lit(1), own)), post(own, 1, cut(half(own) + 1, own)))
    # Against equally long words grams stay in place. Against words longer by one, the second chunk has moved by one.
    grams = F.array(
        post(own, 0, cut(F.lit(1), own)), post(own, 1, cut(half(own) + 1, own)),
        post(longer, 0, cut(F.lit(1), longer)), post(longer, 1, cut(half(longer), longer)),
    )
    left = sized.where("size > 1").select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(chunks).alias("post"))
    right = sized.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(grams).alias("post"))
    ordered = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    # Both chunks can survive, in a word longer by a last character that no chunk holds: such a pair counts where it meets first.
    size = F.col("post.size")
    both = (F.substring(F.col("a"), F.lit(1), half(size)) == F.substring(F.col("b"), F.lit(1), half(size))) & (F.col("post.place") == 1)
    return left.join(right, "post").where(ordered & ~both & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the last word that forms lead to.

    Every round doubles the steps taken. A form is more frequent than its word,
    so there are no circles.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = step.select("word", "root")
        if step.where("moved").isEmpty():
            return reached


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """One row per word of ``word, n``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it occurs at least ``times`` as often as the word (2 or more);
    else NULL, as is ``form_n``. ``root`` is where forms lead in the end, the word
    itself if it has none. ``n_near`` counts all near words. Words are expected
    once each; further columns are left out.
    """
    if times < 2:
        raise ValueError("a form has to be at least twice as frequent as its word")
    words = stored(words.select("word", "n"), "spelling-words")
    pairs = near_pairs(words)
    ends = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")),
    )
    best = pairs.select(F.inline(ends)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near"))
    enough = -F.col("near.n") >= times * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("near.word")).alias("form"), F.when(enough, -F.col("near.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = followed(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
