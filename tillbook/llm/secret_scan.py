"""Scanning every version of every file for secrets, each distinct content once per rule.

A version's text is a blob, addressed by its SHA-256. A ledger records which blob was scanned under
which version of which rule, and the spans found; it holds no text. A run scans only the pairs that
the ledger lacks, so new commits cost their new blobs, and an edited rule costs that rule alone.
Everything is done with built-in functions.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import carried, named
from tillbook.llm.cluster import settle
from tillbook.operators.joins import lookup
from tillbook.storage.published import PublishedTable

_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """The leftmost non-overlapping matches of a Java pattern, which must not match the empty text.

    A match is dropped afterwards unless its `group` has `min_length` characters or more.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """A name that changes with any part of the rule."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of other credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule("service_token", r"(?:gh[opsur]_|xox[abpr]-|sk_live_)[A-Za-z0-9-]{20,}"),
)


def scan_history(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """For each row of `versions`: its `carry` columns, its `blob` address and its `findings`.

    A row is one version of one file, with its `text`; carry whatever names it, such as path and
    commit. Findings are (`kind`, `start`, `end`) of whole matches, in code points with the end
    exclusive, ordered by start and then as the rules are. The ledger is brought up to date first,
    in one atomic step, so a stopped run can be repeated.

    A null text is the empty blob and has no findings; long ones are scanned whole. Every row gives
    one row, even a repeated one or one with nulls in its carried columns, and an empty table none.
    A carried column named like a result is replaced by it.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("rules must hold at least one rule, and none twice")
    ledger = PublishedTable(versions.sparkSession, ledger_dir)
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    blobs = versions.select(blob, text.alias("text"))

    if not ledger.exists():
        ledger.publish(
            _scan(
                _deduplicate_blobs(blobs).withColumn("unseen", _rule_versions(rules)),
                rules,
            )
        )
    elif not (
        pending := settle(_find_unscanned_blobs(blobs, ledger.read(), rules))
    ).isEmpty():
        ledger.append(
            _scan(_deduplicate_blobs(lookup(blobs, pending, ["blob"], "inner")), rules)
        )

    kept = carried(carry, ["blob", "findings"])
    paths = versions.select(F.struct(*map(named, kept)).alias("carried"), blob)
    return lookup(paths, _extract_findings(ledger.read(), rules), ["blob"]).select(
        "carried.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)).alias("findings"),
    )


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _deduplicate_blobs(rows: DataFrame) -> DataFrame:
    """Copies are dropped in each task before the shuffle, so a much-copied blob crowds none."""
    return rows.dropDuplicates(["blob"])


def _find_unscanned_blobs(
    blobs: DataFrame, scanned: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """The blobs that some rule has not seen, each with those rules' versions."""
    present = blobs.select("blob", F.lit(None).cast("string").alias("rule_version"))
    return (
        present.union(scanned.select("blob", "rule_version"))
        .groupBy("blob")
        .agg(
            F.bool_or(F.isnull("rule_version")).alias("present"),
            F.array_except(_rule_versions(rules), F.collect_set("rule_version")).alias(
                "unseen"
            ),
        )
        .where(F.col("present") & (F.size("unseen") > 0))
        .drop("present")
    )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A ledger row for each blob and each of its `unseen` rule versions.

    No function gives the offsets of all matches. But matches and the gaps before them tile the
    text, so a running total of their lengths does.
    """
    scans = [
        F.when(F.array_contains("unseen", rule.version), _match_rule(rule))
        for rule in rules
    ]
    matches = (
        blobs.select("blob", F.inline(F.array(*scans)))
        .where(F.isnotnull("rule_version"))
        .select(
            "blob",
            "rule_version",
            F.posexplode_outer("matches").alias("number", "match"),
        )
        .select("blob", "rule_version", "number", "match.*")
    )
    so_far = Window.partitionBy("blob", "rule_version").orderBy("number")
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end")
    return (
        matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
        .groupBy("blob", "rule_version")
        .agg(F.collect_list(F.when(F.col("passes"), span)).alias("spans"))
    )


def _match_rule(rule: Rule) -> Column:
    """The rule's version, and for each match its length, the gap before it and if it passes."""
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    tested = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        whole.alias("whole"),
        tested.alias("tested"),
    )
    measured = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["tested"]) >= rule.min_length).alias("passes"),
        ),
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.when(F.col("text").rlike(rule.pattern), measured).alias("matches"),
    )


def _extract_findings(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The findings of the current rules, for the blobs that have any."""
    place = F.array_position(_rule_versions(rules), F.col("rule_version")).cast("int")
    kinds = F.lit([rule.kind for rule in rules])
    in_order = F.sort_array(F.collect_list(F.struct("start", "place", "end")))
    findings = F.transform(
        in_order,
        lambda span: F.struct(
            F.element_at(kinds, span["place"]), span["start"], span["end"]
        ),
    )
    return (
        scanned.where(place > 0)
        .select("blob", place.alias("place"), F.inline("spans"))
        .groupBy("blob")
        .agg(findings.cast(_FINDINGS_SCHEMA).alias("findings"))
    )
