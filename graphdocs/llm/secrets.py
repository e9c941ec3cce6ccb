"""Secrets in texts, scanned once per content and rule version.

Texts are versions of files.  Each is addressed by the hash of its content, so
copies and unchanged versions share one blob.  A ledger remembers which blobs
each version of a rule has seen; a scan reads the rest, adds its findings, and
joins them back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdocs.plans.tables import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A new ``version`` makes the next scan read all blobs again for this rule.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


# Each pattern takes the longest run, so that a run too short hides nothing that could start inside it.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    Rule("hex", r"((?<![0-9a-f])[0-9a-f]{16,})", 1, 16),
)

def spans(text: Column, rule: Rule) -> Column:
    """``start`` and ``end``, in code points, of the matches that are long enough.

    The pieces between matches, from splitting the text at them, give the places.
    """
    matches, sizes = F.regexp_extract_all(text, F.lit(rule.pattern), 1), F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    both = F.arrays_zip(F.split(text, rule.pattern).alias("gap"), matches.alias("match"), sizes.alias("secret"))

    def step(done: Column, next_one: Column) -> Column:
        start = done.at + F.length(next_one["gap"])
        end = start + F.length(next_one["match"])
        kept = F.length(next_one["secret"]) >= rule.least
        found = F.when(kept, F.concat(done.found, F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(done.found)
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(both, none, step).found)


def with_blob(versions: DataFrame) -> DataFrame:
    """Add the address of each version's content; a null content is that of an empty file."""
    return versions.withColumn("blob", F.unhex(F.sha2(F.coalesce("content", F.lit("")), 256)))


def scan(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows ``blob, kind, version, found`` for each blob and rule version that ``ledger`` lacks.

    ``versions`` has one row for each version of each file, with its
    ``content``.  A blob without secrets gets rows too, with nothing found.
    """
    blobs = with_blob(versions.select(F.coalesce("content", F.lit("")).alias("content")))
    done = F.array().cast("array<string>")
    if ledger is not None:
        current = F.array(*[F.lit(f"{r.kind} {r.version}") for r in rules])
        rows = ledger.select("blob", F.concat_ws(" ", "kind", "version").alias("rule")).where(F.array_contains(current, F.col("rule")))
        blobs = blobs.join(rows.groupBy("blob").agg(F.collect_set("rule").alias("done")), "blob", "left")
        done = F.coalesce("done", done)
    unseen = blobs.select("blob", "content", done.alias("done")).where(F.size("done") < len(rules))
    one_each = unseen.groupBy("blob").agg(F.first("content").alias("content"), F.first("done").alias("done"))
    read = [
        F.when(
            ~F.array_contains("done", f"{r.kind} {r.version}"),
            F.struct(
                F.lit(r.kind).alias("kind"),
                F.lit(r.version).alias("version"),
                F.coalesce(spans(F.col("content"), r), F.array()).alias("found"),
            ),
        )
        for r in rules
    ]
    return one_each.select("blob", F.explode(F.array(*read)).alias("row")).where("row IS NOT NULL").select("blob", "row.*")


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` without content, each with ``found``: its secrets as ``start, place, kind, end``, in that order.

    ``place`` is the rule's place in ``rules``.
    """
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind} {r.version}", i)])
    ledger = ledger.withColumn("place", place[F.concat_ws(" ", "kind", "version")]).where("place IS NOT NULL AND size(found) > 0")
    rows = ledger.select("blob", "kind", "place", F.explode("found").alias("at"))
    secrets = rows.groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("at.start", "place", "kind", "at.end"))).alias("found"))
    return with_blob(versions).drop("content").join(secrets, "blob", "left").drop("blob")


def report(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id``, a count for each kind, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end`` and ``base_sha256`` is its digest.  Null
    and empty texts hold none.  Repeated rows give repeated rows; other columns
    are ignored.
    """
    versions = documents.select("doc_id", F.col("text").alias("content"))
    found = findings(versions, stored(scan(versions, rules), "secrets-ledger"), rules)
    listed = F.transform("found", lambda x: F.concat_ws(":", x.kind, x.start, x.end))
    kinds = F.coalesce("found.kind", F.array())
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}") for r in rules]
    rows = found.select("doc_id", *counts, F.coalesce(F.concat_ws(",", listed), F.lit("")).alias("spans"))
    return rows.select("doc_id", *[f"n_{r.kind}" for r in rules], F.sha2("spans", 256).alias("base_sha256"), "spans")
