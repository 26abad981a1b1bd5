"""Find secrets in every version of every file, scanning each content once.

Versions are addressed by the SHA-256 of their content. A ledger remembers
which contents were scanned by which version of each rule, and what was found.
A run scans only contents and rule versions that the ledger lacks, adds them
to it, and joins the findings to all versions that share a content. Everything
is made of Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quantlake.llm.tables import materialised, new_folder, read_table


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap, if their ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that old contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("host_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{20,}"),
)

_LEDGER = "blob string, rules array<string>, findings array<struct<kind:string, start:long, end:long>>"


def _likely(rule: Rule) -> Column:
    """Whether a text can hold a finding: for plain runs of characters, whether one is long enough."""
    pattern = rule.pattern
    if rule.group == 0 and pattern.endswith("]+"):
        lead = 4 if rule.kind == "access" else 0
        pattern = f"{pattern[:-1]}{{{rule.least - lead},}}"
    return F.col("content").rlike(pattern)


def scan(contents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings in ``contents`` (blob, content, rules to apply): blob, kind, start, end (excluded), in characters.

    The text between the matches and the matches themselves give the places:
    each match starts where all text before it ends.
    """
    matches = F.array(*[
        F.when(
            F.array_contains("rules", rule.key) & _likely(rule),
            F.struct(
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.least).alias("least"),
                F.arrays_zip(
                    F.transform(F.split("content", rule.pattern, -1), lambda gap: F.length(gap)).alias("gap"),
                    F.transform(F.regexp_extract_all("content", F.lit(rule.pattern), F.lit(0)), lambda m: F.length(m)).alias("size"),
                    F.transform(F.regexp_extract_all("content", F.lit(rule.pattern), F.lit(rule.group)), lambda m: F.length(m)).alias("telling"),
                ).alias("parts"),
            ),
        )
        for rule in rules
    ])
    found = contents.select("blob", F.monotonically_increasing_id().alias("row"), F.explode(F.array_compact(matches)).alias("m"))
    parts = found.select("blob", "row", "m.kind", "m.least", F.posexplode("m.parts").alias("at", "part"))
    before = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = parts.withColumn("end", F.sum(F.col("part.gap").cast("long") + F.coalesce("part.size", F.lit(0))).over(before))
    return ends.filter(F.col("part.telling") >= F.col("least")).select(
        "blob", "kind", (F.col("end") - F.col("part.size")).alias("start"), "end"
    ).distinct()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if it was never written."""
    try:
        return spark.read.schema(_LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Findings of every version in ``versions`` (key, content), using and extending the table ``ledger``.

    Returns key, blob and ``findings``, an array of (kind, start, end) that is
    empty for clean versions. A missing content counts as an empty one.
    Versions may repeat, with equal or different contents; a missing key is a
    key like others. If a run stops before its part of the ledger is written,
    the next one scans those contents again.
    """
    spark = versions.sparkSession
    texts = versions.select("key", F.coalesce("content", F.lit("")).alias("content"))
    blob = F.sha2(F.col("content").cast("binary"), 256).alias("blob")
    known = materialised(texts.select("key", blob))
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    wanted = F.array(*[F.lit(rule.key) for rule in rules])
    unseen = known.groupBy("blob").agg(F.min(F.struct("key")).alias("holder")).join(seen, "blob", "left").select(
        F.col("holder.key").alias("holder"), F.col("blob").alias("new_blob"),
        F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"),
    ).filter(F.size("rules") > 0)
    # One version of each new content is read again and scanned; a version's key may have several contents.
    fresh = texts.join(unseen, F.col("key").eqNullSafe(F.col("holder"))).withColumn("blob", blob).filter("blob = new_blob")
    findings = scan(fresh, rules).groupBy("blob").agg(F.collect_list(F.struct("kind", "start", "end")).alias("findings"))
    entries = unseen.select(F.col("new_blob").alias("blob"), "rules").join(findings, "blob", "left")
    entries.select("blob", "rules", F.coalesce("findings", F.array()).cast("array<struct<kind:string,start:long,end:long>>").alias("findings")
                   ).write.mode("append").parquet(ledger)
    current = F.array(*[F.lit(rule.key) for rule in rules])
    held = read_ledger(spark, ledger).filter(F.arrays_overlap("rules", current) & (F.size("findings") > 0))
    kinds = F.transform(F.array_intersect("rules", current), lambda key: F.split_part(key, F.lit("@"), F.lit(1)))
    held = held.select("blob", F.filter("findings", lambda f: F.array_contains(kinds, f["kind"])).alias("findings"))
    held = held.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("findings"))).alias("findings"))
    return known.join(held, "blob", "left").select(
        "key", "blob", F.coalesce("findings", F.array()).cast("array<struct<kind:string,start:long,end:long>>").alias("findings")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger.

    Counts and ``base_sha256`` cover the three basic rules; ``spans`` lists the
    findings of all rules as kind:start:end, by start and then by rule.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("key"), F.col("text").alias("content"))
    found = scan_versions(docs, new_folder(spark, "secret-ledger"))
    order = F.array(*[F.lit(rule.kind) for rule in RULES])
    ranked = found.withColumn("findings", F.array_sort(F.transform(
        "findings", lambda f: F.struct(f["start"].alias("start"), F.array_position(order, f["kind"]).alias("rank"), f["end"].alias("end"), f["kind"].alias("kind"))
    )))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda f: f["rank"] <= len(BASE_RULES))
    return ranked.select(
        F.col("key").alias("doc_id"),
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )
