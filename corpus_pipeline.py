"""Prepare a training corpus: five stages from raw documents to packed sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run``
stores each stage's result in the session's shared folder and hands it to the
next, so a stage works on all that its predecessor kept and a lost executor
repeats one stage at most. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.llm import decontaminate, language, near_duplicates, packing, secrets
from stagecheck.llm.common import small_batches, unused
from stagecheck.llm.queries import table, tokenizer_file
from stagecheck.sources.storage import shared_folder, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None) -> DataFrame:
    """Give documents without a ``lang`` the language of their text, and drop those that are in no language or in none of ``wanted``.

    A text without a letter, or NULL, is in no language. If no document has a
    label to learn from, ``lang`` stays NULL and all texts with letters are kept.
    """
    small_batches(spark)
    found = unused(docs, "language")
    marked = docs.withColumn(found, language.identify(F.col("text"), language.train(docs)))
    learned = F.when(F.col(f"{found}.lang") != language.UNKNOWN, F.col(f"{found}.lang"))
    named = marked.where(f"{found}.letters").withColumn("lang", F.coalesce("lang", learned))
    return (named if wanted is None else named.where(F.col("lang").isin(list(wanted)))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles, the one with the smallest id.

    Every row counts by itself, so ids may repeat or be missing. Rows without an
    id come last, and among equal ids a hash of the text decides.
    """
    small_batches(spark)
    missing, text_hash, row = (unused(docs, name) for name in ("missing", "hash", "row"))
    # Numbered in that order, a group's first row has its smallest number. The last key lets many equal rows be dealt out.
    # Stored, the numbers stay the same however often they are read.
    keyed = docs.withColumns({missing: F.col("doc_id").isNull(), text_hash: F.xxhash64("text"), row: F.monotonically_increasing_id()})
    ordered = keyed.orderBy(missing, "doc_id", text_hash, row).select(*docs.columns, F.monotonically_increasing_id().alias(row))
    rows = stored(ordered, "numbered-documents")
    groups = near_duplicates.near_duplicates(rows, size=5, percent=80, doc_id=row)
    return rows.join(groups.where(~F.col("kept")).select(F.col("doc_id").alias(row)), row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    small_batches(spark)
    hits = unused(docs, "hits")
    marked = decontaminate.benchmark_hits(docs, table(spark, folder, "benchmark"), size=10, into=hits)
    return marked.where(F.col(f"{hits}.n_hit") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mask; every document stays."""
    path, blob, spans = (unused(docs, name) for name in ("path", "blob", "spans"))
    scanned = secrets.scan(docs, shared_folder(spark, "ledger")).where(F.size("findings") > 0)
    found = scanned.dropDuplicates(["path", "blob_id"]).select(F.col("path").alias(path), F.col("blob_id").alias(blob), F.col("findings").alias(spans))
    same = F.col("doc_id").eqNullSafe(F.col(path)) & (F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)) == F.col(blob))
    joined = docs.join(found, same, "left")
    clean = joined.withColumn("text", F.when(F.col(spans).isNotNull(), secrets.redacted(F.col("text"), F.col(spans))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col(spans).isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    small_batches(spark)
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
