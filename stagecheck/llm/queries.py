"""The corpus operators applied to the tables of a folder.

Each function takes a session and a folder with ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings`` (``<name>.parquet``) and returns one
row per document, page or vector, or per part of one. Texts are reduced to digests, so
that results of different runs can be compared without carrying the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecheck.llm import (
    decontaminate, embedding_duplicates, language, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, secrets,
    token_counts, warc, whitening,
)
from stagecheck.sources.storage import shared_folder, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; documents without an id are in none."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % folds


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of ten words from a benchmark item."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    hits = decontaminate.benchmark_hits(docs, table(spark, folder, "benchmark"), size=10)
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        sha256(F.array_join("hits.items", ",")).alias("items_sha256"), (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether rules and trees keep it."""
    docs = table(spark, folder, "documents")
    model = quality_rules.train(docs, table(spark, folder, "labels"))
    return quality_rules.apply_rules(docs, model)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), size=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    prototypes = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), prototypes).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, equal payloads once, and read the records' headers back."""
    archive = shared_folder(spark, "archives")
    warc.write_archives(warc.as_records(table(spark, folder, "pages"), least=0), archive)
    headers = warc.read_archives(spark, archive, "record_type string, record_id string, refers_to string, payload_digest string, payload_length long")
    return headers.select(
        warc.page_of(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by a scan on a new ledger."""
    found = secrets.scan(table(spark, folder, "documents"), shared_folder(spark, "ledger"))
    base = [r.kind for r in (secrets.ASSIGNMENT, secrets.ACCESS_KEY, secrets.HEX_KEY)]
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias("doc_id"), *[count(kind).alias(f"n_{kind}") for kind in base],
        sha256(secrets.as_text(F.filter("findings", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        secrets.as_text(F.col("findings")).alias("spans"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that start earlier in the corpus."""
    left = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"), size=20)
    return left.select("doc_id", "n_words", "n_removed", sha256(F.col("kept")).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four of five folds."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = quality_classifier.train(docs, table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading principal components of the distinct ones, each with unit variance.

    Entries are counted in steps of 1/256. Vectors that are NULL, hold a NULL or
    non-finite entry, or have another length than most are left out.
    """
    rows = table(spark, folder, "embeddings").where(whitening.finite("embedding"))
    length, _ = whitening.usual_length(rows, "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    rows = rows.where(F.size("embedding") == length).select("vec_id", steps.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-embeddings")
    model = whitening.fit(distinct, "x", components=4)
    error = whitening.identity_error(distinct, "x", model)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.values]).cast("array<double>")
    projected = rows.select("vec_id", whitening.deviation("x", model).alias("deviation"), F.posexplode(whitening.whitened("x", model)).alias("at", "whitened"))
    return projected.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equally labelled embeddings with a cosine of 0.98 or more."""
    return embedding_duplicates.embedding_duplicates(table(spark, folder, "embeddings"), cosine=0.98)
