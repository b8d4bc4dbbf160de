"""Secret scans with an incremental ledger of scanned content.

Texts are addressed by their SHA-256. The ledger remembers which content was
scanned under which version of the rules, and what was found. A scan reads only
content that the ledger does not know under the current rules, once however
many paths or versions hold it, and joins the findings back to all of them.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "blob_id binary, rules string, findings array<struct<start:int,rule:int,kind:string,end:int>>"
FINDINGS = "array<struct<start:int,rule:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long its ``group`` must be to count."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


ASSIGNMENT = Rule(
    "assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=6, group=2
)
# Of shorter runs none would count, so the patterns ask for the whole length at once.
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}")
HEX_KEY = Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}")
# A private key reaches to its END line. Without one it reaches over its headers, all long runs of base64 text behind
# them, and a short one that fills the rest of its line. Nothing here backtracks into a body, however long it is.
TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-{5,}+END [A-Z ]*PRIVATE KEY-----"
BREAK = r"""(?:[\s"'>|#*,-]|\\[nrt]?)*+"""  # line breaks, also escaped ones, and marks of quoted or commented lines
LAST_LINE = r"[A-Za-z0-9+/=]++(?=[^A-Za-z0-9\n\\]*+(?:[\n\\]|\z))"
TO_LAST_LINE = rf"(?:{BREAK}(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:{BREAK}[A-Za-z0-9+/=]{{24,}}+)*+(?:{BREAK}{LAST_LINE})?+"
PRIVATE_KEY = Rule("pem", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{TO_END}|{TO_LAST_LINE})")
WEB_TOKEN = Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY, PRIVATE_KEY, WEB_TOKEN)
RULES_VERSION = "2"


def spans(text: Column, matches: Column, rule: Rule, number: int) -> Column:
    """Where a rule's matches stand: behind the text between them and the matches before."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(matches, lambda m: F.length(m["whole"]))
    ends = F.aggregate(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), sizes.alias("size")),
        F.array(F.lit(0)),
        lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x["gap"] + x["size"])),
    )
    placed = F.transform(
        matches,
        lambda m, i: F.struct(
            (F.get(ends, i + 1) - F.length(m["whole"])).alias("start"), F.lit(number).alias("rule"),
            F.lit(rule.kind).alias("kind"), F.get(ends, i + 1).alias("end"), F.length(m["part"]).alias("size"),
        ),
    )
    counted = F.filter(placed, lambda s: s["size"] >= rule.least)
    return F.transform(counted, lambda s: F.struct(s["start"].alias("start"), s["rule"].alias("rule"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", into: str = "findings") -> DataFrame:
    """Add ``into``: every finding of every rule, by start and then in the rules' order.

    Matches of a rule are leftmost and do not overlap; ``start`` and ``end``
    (exclusive) count code points. NULL text has no findings.
    """
    whole = texts.select("*", *[F.regexp_extract_all(text, F.lit(r.pattern), F.lit(0)).alias(f"_whole{i}") for i, r in enumerate(rules)])
    found = []
    for i, rule in enumerate(rules):
        matches = F.col(f"_whole{i}")
        parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
        pairs = F.arrays_zip(matches.alias("whole"), parts.alias("part"))
        found.append(F.when(F.size(matches) > 0, spans(F.col(text), pairs, rule, i)).otherwise(F.array().cast(FINDINGS)))
    return whole.withColumn(into, F.array_sort(F.concat(*found))).drop(*[f"_whole{i}" for i in range(len(rules))])


def open_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger kept in a folder; an empty one is begun where there is none."""
    names = [c.split()[0] for c in LEDGER.split(", ")]
    types = [c.split(maxsplit=1)[1] for c in LEDGER.split(", ")]
    spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in zip(names, types)]).write.mode("append").parquet(folder)
    return spark.read.schema(LEDGER).parquet(folder)


def scan(
    docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION, path: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Scan content that the ledger in folder ``ledger`` does not know yet; return findings per path.

    One row per row of ``docs``: ``path, blob_id, findings``. NULL text counts
    as empty. A scan that was stopped before its results were committed is done
    again by the next. ``version`` names the rules: change it with them.
    """
    spark = docs.sparkSession
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    versions = docs.select(F.col(path).alias("path"), blob.alias("blob_id"))
    known = open_ledger(spark, ledger).where(F.col("rules") == version)
    # One path stands for each unseen content. Rows meet it by path and content, so copies do not pile up.
    unseen = versions.groupBy("blob_id").agg(F.min("path").alias("path")).join(known.select("blob_id"), "blob_id", "left_anti")
    rows = docs.select(F.col(path).alias("_path"), blob.alias("_blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    fresh = rows.join(unseen, (F.col("_blob") == F.col("blob_id")) & F.col("_path").eqNullSafe(F.col("path")), "left_semi")
    scanned = find_secrets(fresh, rules).select(F.col("_blob").alias("blob_id"), F.lit(version).alias("rules"), "findings")
    scanned.dropDuplicates(["blob_id"]).write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version).select("blob_id", "findings")
    return versions.join(findings, "blob_id", "left").select("path", "blob_id", "findings")


def as_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """A text with every finding replaced by ``mask``; overlapping findings share one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(
        findings, start,
        lambda acc, s: F.struct(
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).alias("out"),
            F.greatest(acc["at"], s["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(findings) > 0, done).otherwise(text)
