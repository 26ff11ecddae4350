"""Scan texts for secrets, each distinct text once for each version of a rule.

Texts are addressed by their content. A ledger of two tables keeps which text
(blob) was scanned with which version of which rule, and what was found. A run
scans only pairs that the ledger lacks, adds them to it, and joins the findings
back to every document that holds the text. New copies of known texts cost no
scan; a changed rule is a new version, which is scanned on its own.

Everything runs on built-in column functions. Positions come from the lengths of
the matches and of the text between them, in code points.

Defined results: a null text is an empty one, without findings; rows that repeat
an id, or a text, each get the findings of their text; rows with a null id do too.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table, new_output_path


@dataclass(frozen=True)
class Rule:
    """A pattern whose match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


ASSIGN = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=8,
)
ACCESS = Rule("access", r"AKIA[A-Z0-9]+", least=16)
HEX = Rule("hex", r"[0-9a-f]{32,}", least=32)
# Signed web tokens and the first lines of private keys.
WEB_TOKEN = Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----")

BASE_RULES = (ASSIGN, ACCESS, HEX)
RULES = (*BASE_RULES, WEB_TOKEN, PRIVATE_KEY)

_SCANNED = "blob string, kind string, version string"
_FINDINGS = f"{_SCANNED}, start long, end long"


def _ledger_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, made empty if there is none."""
    empty = spark.range(0).select(
        *[F.lit(None).cast(kind).alias(name) for name, kind in (c.split() for c in schema.split(", "))]
    )
    empty.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _matches(text: Column, rule: Rule) -> Column:
    """Lengths of the gaps before the matches, of the matches, and of the part that counts; null if none."""
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("part"),
    )
    return F.when(text.rlike(rule.pattern), found)


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in texts with the columns blob, text and todo (the kinds to scan for)."""
    each = F.array(
        *[
            F.struct(
                F.lit(r.kind).alias("kind"),
                F.lit(r.version).alias("version"),
                F.lit(r.least).alias("least"),
                F.when(F.array_contains("todo", r.kind), _matches(F.col("text"), r)).alias("found"),
            )
            for r in rules
        ]
    )
    # A text can come twice if its document does, so its matches are summed up by row.
    hits = texts.select("blob", F.monotonically_increasing_id().alias("row"), F.explode(each).alias("rule"))
    pieces = hits.select("blob", "row", "rule.kind", "rule.version", "rule.least", F.posexplode("rule.found"))
    so_far = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("col.gap") + F.coalesce("col.whole", F.lit(0))).over(so_far)
    return (
        pieces.withColumn("end", end.cast("long"))
        .where("col.part >= least")
        .select("blob", "kind", "version", (F.col("end") - F.col("col.whole")).cast("long").alias("start"), "end")
    )


def _joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def blob_findings(rows: DataFrame, versions: DataFrame, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Bring the ledger up to date with ``rows`` (doc_id, text), then list the spans of each blob that has any.

    ``versions`` holds the rows' doc_id and blob. Spans are in order of start and rule.
    """
    spark = rows.sparkSession
    scanned = _ledger_table(spark, f"{ledger}/scanned", _SCANNED)
    _ledger_table(spark, f"{ledger}/findings", _FINDINGS)
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pairs = versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).select("*", F.explode(current).alias("r"))
    unseen = pairs.select("blob", "doc_id", "r.*").join(scanned, ["blob", "kind", "version"], "left_anti")
    unseen = checkpoint_table(unseen, "unseen-blobs")

    # The narrow side is hashed, so the texts are shuffled once and never sorted.
    todo = unseen.groupBy("doc_id", "blob").agg(F.collect_set("kind").alias("todo")).withColumnRenamed("doc_id", "id")
    texts = rows.join(todo.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")))
    texts = texts.where(_blob(F.col("text")) == F.col("blob")).select("blob", "text", "todo")
    # Findings go first: a run that is cut off here scans again, and findings that come twice count once.
    _scan(texts, rules).write.mode("append").parquet(f"{ledger}/findings")
    unseen.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned")

    findings = spark.read.schema(_FINDINGS).parquet(f"{ledger}/findings")
    valid = F.array_contains(current, F.struct("kind", "version"))
    rank = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind")).cast("int").alias("rank")
    span = F.struct("start", rank, "end", "kind")
    # Written, so that a text held by very many documents can be split in later joins.
    return checkpoint_table(
        findings.where(valid).groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("spans")), "blob-findings"
    )


def scan_secrets(
    docs: DataFrame,
    ledger: str | None = None,
    rules: tuple[Rule, ...] = RULES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's doc_id, blob and spans (start, rank of the rule, end, kind), in this order.

    ``ledger`` is the folder of an earlier ledger or of a new one; without it, a
    new folder is used, so everything is scanned.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    versions = checkpoint_table(rows.select("doc_id", _blob(F.col("text")).alias("blob")), "document-blobs")
    found = blob_findings(rows, versions, ledger or new_output_path(docs.sparkSession, "secret-ledger"), rules)
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return versions.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def _number_of(rule: Rule) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == rule.kind)).cast("long")


def secret_report(spans: DataFrame) -> DataFrame:
    """Counts and positions by document: base rules on their own, then all rules together."""
    base = F.filter("spans", lambda span: span["kind"].isin([r.kind for r in BASE_RULES]))
    return spans.select(
        "doc_id",
        _number_of(ASSIGN).alias("n_assign"),
        _number_of(ACCESS).alias("n_access"),
        _number_of(HEX).alias("n_hex"),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame, ledger: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with each secret in the text replaced by its kind in brackets; other columns stay."""
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    versions = checkpoint_table(rows.select("doc_id", _blob(F.col("text")).alias("blob")), "document-blobs")
    found = blob_findings(rows, versions, ledger or new_output_path(docs.sparkSession, "secret-ledger"), RULES)
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _blob(docs[text]).alias("blob"))
    body = F.col("row")[text]

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(body, done["at"], (span["start"] + 1 - done["at"]).cast("int"))
        new = F.concat(done["out"], between, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.greatest(done["at"], (span["end"] + 1).cast("int")).alias("at"),
            F.when(span["start"] + 1 >= done["at"], new).otherwise(done["out"]).alias("out"),
        )

    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(body, done["at"], F.length(body)))

    clean = F.when(F.col("spans").isNull(), body).otherwise(F.aggregate("spans", start, cut, rest))
    return whole.join(found.hint("shuffle_hash"), "blob", "left").select(
        *[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns]
    )
