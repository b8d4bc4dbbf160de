"""Language identification with hyperdimensional profiles.

After Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing"
(2016). Every letter has a fixed random vector of +1 and -1. An n-gram's vector
binds its letters' vectors, each permuted by its place, by multiplication. A
text's profile bundles (adds) its n-grams' vectors, and a language's prototype
bundles its texts' profiles. A text belongs to the language whose prototype has
the largest cosine with its profile. What all languages share is taken off the
prototypes first, since common n-grams would otherwise drown the differences.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecheck.llm.common import utf8

WIDTH = 512
LETTERS = 2048  # letters whose code points agree modulo this share a vector
SIZE = 3
TRAINING_ROWS = 5_000
UNKNOWN = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")


@cache
def letter_vectors() -> list[np.ndarray]:
    """Letters' vectors, permuted for each place in an n-gram."""
    drawn = np.random.default_rng(2016).integers(0, 2, (LETTERS, WIDTH), np.int8) * 2 - 1
    return [np.roll(drawn, place, axis=1).astype(np.float32) for place in range(SIZE)]


def profile(text: bytes) -> np.ndarray | None:
    """A text's unit vector; None without any letter. Words are bounded by a blank."""
    words = NOT_LETTERS.sub(" ", text.decode().lower()).strip()
    if not words:
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le"), np.uint32).astype(np.int64) % LETTERS
    grams = codes[:-2] * LETTERS**2 + codes[1:-1] * LETTERS + codes[2:]
    grams.sort()
    begins = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    times, grams = np.diff(np.r_[begins, len(grams)]).astype(np.float32), grams[begins]
    first, second, third = letter_vectors()
    total = np.zeros(WIDTH, np.float32)
    for i in range(0, len(grams), 4096):
        g = grams[i : i + 4096]
        total += times[i : i + 4096] @ (first[g // LETTERS**2] * second[g // LETTERS % LETTERS] * third[g % LETTERS])
    return total / max(float(np.linalg.norm(total)), 1e-9)


@dataclass
class Prototypes:
    """One unit vector per language, ``common`` being what they share."""

    languages: list[str]
    vectors: np.ndarray
    common: np.ndarray

    def closest(self, own: np.ndarray | None) -> tuple[str, float]:
        """The best language and its cosine, from 0 to 1; ``und`` and 0 for a text without letters, or without languages."""
        if own is None or not self.languages:
            return UNKNOWN, 0.0
        own = own - self.common
        cosines = self.vectors @ own / max(float(np.linalg.norm(own)), 1e-9)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1))


def train(docs: DataFrame, rows: int = TRAINING_ROWS, lang: str = "lang", text: str = "text") -> Prototypes:
    """Bundle about ``rows`` documents of each language, chosen by a hash of their text, into prototypes.

    A language with fewer than twice as many contributes them all. Tasks add up their own texts' profiles per language, so the driver receives
    one vector per language.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    every = {r["lang"]: r["count"] // rows for r in known.groupBy("lang").count().collect() if r["count"] >= 2 * rows}
    rate = F.coalesce(*[F.when(F.col("lang") == k, F.lit(v)) for k, v in every.items()], F.lit(1))

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                if (own := profile(text)) is not None:
                    sums[language] = sums.get(language, 0) + own.astype(np.float64)
        for language, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([language] * WIDTH), pa.array(range(WIDTH), pa.int32()), pa.array(total)], ["lang", "at", "v"])

    some = known.where(F.pmod(F.xxhash64("text"), rate) == 0)
    parts = some.mapInArrow(bundle, "lang string, at int, v double").groupBy("lang", "at").agg(F.sum("v").alias("v"))
    bundled = {r["lang"]: [x["v"] for x in sorted(r["vs"], key=lambda x: x["at"])] for r in parts.groupBy("lang").agg(F.collect_list(F.struct("at", "v")).alias("vs")).collect()}
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=-1, keepdims=True), 1e-9)
    vectors = unit(np.array([bundled[k] for k in sorted(bundled)]).reshape(-1, WIDTH))
    common = vectors.mean(axis=0) if len(vectors) > 1 else np.zeros(WIDTH)
    return Prototypes(sorted(bundled), unit(vectors - common), common)


def identify(text: Column | str, prototypes: Prototypes) -> Column:
    """A struct of ``lang``, the language whose prototype is closest, ``score``, its cosine from 0 to 1, and ``letters``.

    NULL text and text without a letter get ``und`` and 0, as does every text if
    there is no prototype. ``letters`` tells whether a text has any letter.
    """

    @F.arrow_udf("struct<lang:string,score:double,letters:boolean>")
    def closest(texts: pa.Array) -> pa.Array:
        found = [(*prototypes.closest(own), own is not None) for own in map(profile, utf8(texts))]
        kinds = {"lang": pa.string(), "score": pa.float64(), "letters": pa.bool_()}
        return pa.StructArray.from_arrays([pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    # Called so, Spark doesn't compute it a second time for a filter on its result.
    return closest.asNondeterministic()(text)
