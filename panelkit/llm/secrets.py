"""Secrets in texts, by a ledger of scanned contents.

Every text is addressed by its SHA-256. The ledger holds, for each content and version of the
rules, what a scan found; only pairs it lacks are scanned, each once however many documents
hold the text, and findings are joined back to all of them. DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import stored

#: Kind, pattern, the group that must have a least length, that length. A run of letters or digits
#: that is too short is left out by its pattern already, which finds the same runs.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("service", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 0, 1),
)
#: Name this set of rules anew whenever one changes.
RULES_VERSION = "2"
#: The kinds that base counts and digests cover.
BASE = 3


def _lengths(parts: Column) -> Column:
    return F.transform(parts, lambda x: F.length(x))


def _matches(text: Column, pattern: str, group: int) -> Column:
    """For each match: characters since the match before, its length, its group's length; null if none."""
    found = F.arrays_zip(
        _lengths(F.split(text, pattern, -1)).alias("gap"),
        _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
        _lengths(F.regexp_extract_all(text, F.lit(pattern), F.lit(group))).alias("held"),
    )
    return F.when(text.rlike(pattern), found)


def scan(contents: DataFrame) -> DataFrame:
    """Ledger entries (blob, version, findings) of contents (blob, text); one row for each blob.

    findings holds (start, kind, end) in order, in characters; kind is a position in RULES.
    """
    text = F.col("text")
    kinds = [F.struct(F.lit(i).alias("kind"), _matches(text, p, g).alias("found")) for i, (_, p, g, _) in enumerate(RULES)]
    some = contents.select("blob", F.filter(F.array(*kinds), lambda k: k["found"].isNotNull()).alias("kinds"))
    some = some.select("blob", F.explode_outer("kinds").alias("k"))
    some = some.select("blob", "k.kind", F.posexplode_outer("k.found").alias("i", "m"))
    end = "sum(m.gap + m.size) over (partition by blob, kind order by i rows unbounded preceding)"
    least = F.element_at(F.array(*[F.lit(n) for *_, n in RULES]), F.col("kind") + 1)
    some = some.selectExpr("blob", "kind", "m", f"{end} as end")
    span = F.struct((F.col("end") - F.col("m.size")).alias("start"), "kind", "end")
    return some.groupBy("blob").agg(
        F.lit(RULES_VERSION).alias("version"),
        F.sort_array(F.collect_list(F.when(F.col("m.held") >= least, span))).alias("findings"),
    )


def with_findings(docs: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """docs with their findings in a column `_findings`, and the ledger with what was scanned anew.

    A null text counts as empty. Equal texts have equal findings, whatever their other columns hold.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(F.sha2("text", 256).alias("blob"), "text")
    if ledger is not None:
        seen = ledger.where(F.col("version") == RULES_VERSION)
        texts = texts.join(seen, "blob", "left_anti")
    new = stored(scan(texts.dropDuplicates(["blob"])), "secrets-ledger")
    ledger = new if ledger is None else ledger.unionByName(new)
    found = ledger.where((F.col("version") == RULES_VERSION) & (F.size("findings") > 0))
    found = found.select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
    blob = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return docs.withColumn("_blob", blob).join(found, "_blob", "left").drop("_blob"), ledger


def _written(findings: Column) -> Column:
    names = F.array(*[F.lit(name) for name, *_ in RULES])
    each = F.transform(findings, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"]))
    return F.array_join(each, ",")


def secret_spans(docs: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Per row: doc_id, the number of findings of each base kind, a digest of those, all spans.

    Null and empty texts have no findings. Repeated rows are kept; other columns are ignored.
    """
    found, _ = with_findings(docs.select("doc_id", "text"), ledger)
    found = found.select("doc_id", F.coalesce("_findings", F.array()).alias("all"))
    kinds = F.transform("all", lambda s: s["kind"])
    count = [(F.size("all") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{RULES[i][0]}") for i in range(BASE)]
    base = F.filter("all", lambda s: s["kind"] < BASE)
    return found.select("doc_id", *count, F.sha2(_written(base), 256).alias("base_sha256"), _written(F.col("all")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """docs with every secret in `text` replaced by mask; overlapping spans are replaced as one."""
    found, _ = with_findings(docs)

    def step(done: Column, span: Column) -> Column:
        between = F.substr(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        more = F.when(span["start"] >= done["at"], F.concat(between, F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], more).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_findings", start, step, lambda done: F.concat(done["out"], F.substr(F.col("text"), done["at"] + 1)))
    return found.withColumn("text", F.when(F.col("_findings").isNull(), F.col("text")).otherwise(clean)).select(docs.columns)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet"))
