"""Secret scanning over versioned files with an incremental ledger.

Each version's content is addressed by its SHA-256.  The ledger, a Parquet
table, records which content was scanned with which version of which rule, and
what matched.  A scan reads only content and rule versions that the ledger
lacks, appends its findings, and joins the findings of every content back to
all paths that hold it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER_SCHEMA = "blob binary, rules array<string>, matches array<struct<rule:string,gap:int,width:int,value:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when group ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that known content is scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNMENT = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=6,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{16,}", least=20)
HEX_STRING = Rule("hex", r"[0-9a-f]{24,}", least=24)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
RULES = (ASSIGNMENT, ACCESS_KEY, HEX_STRING, PRIVATE_KEY)


def _matches(text: Column, rule: Rule) -> Column:
    """Matches in text order: characters since the last match, of the match, and of its checked group."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    entry = lambda p: F.struct(
        F.lit(rule.key).alias("rule"),
        F.char_length(p["gap"]).alias("gap"),
        F.char_length(p["found"]).alias("width"),
        F.char_length(p["value"]).alias("value"),
    )
    return F.transform(F.filter(pieces, lambda p: p["found"].isNotNull()), entry)


def scan_unseen(contents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for the (content, rule version) pairs that ``ledger`` lacks.

    ``contents`` has ``blob`` (the address) and ``text``; copies are scanned once.
    """
    none = F.array().cast("array<string>")
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    pending = (
        contents.dropDuplicates(["blob"])
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(F.lit([r.key for r in rules]), F.coalesce("seen", none)))
        .where(F.size("rules") > 0)
    )
    empty = F.array().cast("array<struct<rule:string,gap:int,width:int,value:int>>")
    found = [
        F.when(F.array_contains("rules", rule.key) & F.col("text").rlike(rule.pattern), _matches(F.col("text"), rule)).otherwise(empty)
        for rule in rules
    ]
    return pending.select("blob", "rules", F.concat(*found).alias("matches"))


def findings(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Spans ``(blob, kind, start, end)`` of the given rule versions, in characters, ``end`` exclusive."""
    spec = ledger.sparkSession.createDataFrame([(r.key, r.kind, i, r.least) for i, r in enumerate(rules)], "rule string, kind string, kind_order int, least int")
    order = Window.partitionBy("blob", "rule").orderBy("pos")
    return (
        ledger.select("blob", F.posexplode("matches").alias("pos", "match"))
        .select("blob", "pos", "match.*")
        .withColumn("end", F.sum(F.col("gap") + F.col("width")).over(order))
        .join(F.broadcast(spec), "rule")
        .where(F.col("value") >= F.col("least"))
        .select("blob", "kind", "kind_order", (F.col("end") - F.col("width")).alias("start"), "end")
    )


def scan_versions(versions: DataFrame, content: str, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan every version's content once and report the findings of each version.

    Adds ``blob`` and ``findings``: an array of ``(start, kind_order, end, kind)``
    in text order.  ``ledger_path`` names a shared folder that this ledger
    alone uses; it is created when missing.

    * A null text counts as an empty one; a version without findings gets an empty array.
    * Repeated rows each get their findings; an empty table gives an empty result.
    * Input columns named ``blob`` or ``findings`` are replaced.
    * A scan that stops before its rows are committed leaves the ledger as it was.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(f"`{content}`"), F.lit(""))
    blob = F.unhex(F.sha2(text.cast("binary"), 256))
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_unseen(versions.select(blob.alias("blob"), text.alias("text")), known, rules).write.mode("append").parquet(ledger_path)
    by_blob = (
        findings(spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules)
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind_order", "end", "kind"))).alias("findings"))
    )
    none = F.array().cast("array<struct<start:bigint,kind_order:int,end:bigint,kind:string>>")
    kept = [name for name in versions.columns if name not in ("blob", "findings")]
    return (
        versions.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), blob.alias("blob"))
        .join(by_blob, "blob", "left")
        .select("row.*", "blob", F.coalesce("findings", none).alias("findings"))
    )
