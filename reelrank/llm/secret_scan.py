"""Incremental secret scanning across all file versions, deduplicated by content hash.

Texts are identified by SHA-256 and rules by a hash of their definition. The ledger records which (blob, rule version)
pairs have been scanned and the match offsets; it never stores a secret. Each run scans only new pairs, so duplicates
and unchanged files are not rescanned with unchanged rules. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from reelrank.llm.columns import ROW, let, unpack_row, pack_row, text_or_empty
from reelrank.operators.joins import lookup_join
from reelrank.sources.files import join_path, write_table
from reelrank.sources.versions import VersionedOutput


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. Capture group ``group`` holds the secret and must extend to the end
    of the match. If the secret is shorter than ``min_length``, the match is dropped and the search resumes after it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the settings that affect what the rule matches."""
        return hashlib.sha256(
            f"{self.group}:{self.min_length}:{self.pattern}".encode()
        ).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus the published formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "vendor_token",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1),
)

_TABLE_SCHEMAS = {
    "scans": "blob binary, rules array<string>",
    "findings": "blob binary, rule string, start long, secret_start long, end long",
}


@dataclass(frozen=True)
class SecretLedger:
    """The scan ledger in ``folder``, filtered to ``rules``. Each run appends a part that is visible once committed.

    ``versions`` is any DataFrame with one ``text`` per file version, and ``keys`` are its identifying columns. Keys
    may be null or duplicated: every row is returned. Null text is treated as empty, and texts are never truncated.
    """

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = DEFAULT_RULES

    def scan(self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keys`` and matched ``spans`` of every row; other columns are ignored.

        A span has ``kind``, ``start``, ``secret_start`` and an exclusive ``end``, with offsets in code points. Spans
        are sorted by start, then by rule order. Empty input returns no rows.
        """
        self.update(versions, keys)
        sorted_spans = sort_array(
            collect_list(struct("start", "rank", "kind", "secret_start", "end"))
        )
        spans = transform(sorted_spans, lambda span: span.dropFields("rank"))
        spans_by_blob = self._findings().groupBy("blob").agg(spans.alias("spans"))
        blob_refs = versions.select(
            struct(*keys).alias(ROW), _content_hash().alias("blob")
        )
        return unpack_row(
            lookup_join(blob_refs, spans_by_blob, "blob", "left"),
            spans=coalesce("spans", array()),
        )

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        mask: str = "[REDACTED]",
    ) -> DataFrame:
        """Replace secrets with ``mask``, merging overlapping or adjacent ones. Nulls and other data are preserved."""
        self.update(versions, keys)
        preceding = (
            Window.partitionBy("blob")
            .orderBy("secret_start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        secrets = self._findings().withColumn("reach", F.max("end").over(preceding))
        starts_interval = col("reach").isNull() | (col("reach") < col("secret_start"))
        gap = struct(
            coalesce("reach", lit(0)).alias("start"), col("secret_start").alias("end")
        )
        gaps_by_blob = secrets.groupBy("blob").agg(
            sort_array(collect_list(when(starts_interval, gap))).alias("clear"),
            F.max("end").alias("tail"),
        )
        joined = lookup_join(
            pack_row(versions, blob=_content_hash()), gaps_by_blob, "blob", "left"
        )
        text = col(ROW)["text"].cast("string")
        masked = when(col("tail").isNull(), text).otherwise(
            array_join(_unmasked_spans(text), mask)
        )
        return unpack_row(joined.withColumn(ROW, col(ROW).withField("text", masked)))

    def update(
        self, versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Scan the (blob, rule version) pairs missing from the ledger and return them as ``blob`` and ``rules``."""
        hashed = versions.select(
            _content_hash().alias("blob"),
            xxhash64(*keys).alias("holder"),
            text_or_empty().alias("text"),
        )
        scanned = (
            self._read("scans")
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        rules = {rule.version: rule for rule in self.rules}
        pending = (
            hashed.groupBy("blob")
            .agg(F.min("holder").alias("holder"))
            .join(scanned, "blob", "left")
            .select(
                "blob",
                "holder",
                array_except(lit(list(rules)), coalesce("seen", array())).alias(
                    "rules"
                ),
            )
            .where(size("rules") > 0)
        )
        with VersionedOutput(self.spark, self.folder).create() as part_path:
            pending = write_table(pending, join_path(part_path, "scans"))
            # Read each blob's text from one representative row. Adding it to the join key avoids skew on hot blobs.
            blobs = hashed.join(pending.hint("shuffle_hash"), ["blob", "holder"])
            _find_matches(blobs, list(rules.values())).write.parquet(
                join_path(part_path, "findings")
            )
        return pending.drop("holder")

    def _read(self, table: str) -> DataFrame:
        paths = [
            join_path(part, table)
            for part in VersionedOutput(self.spark, self.folder).committed().values()
        ]
        return self.spark.read.schema(_TABLE_SCHEMAS[table]).parquet(*paths)

    def _findings(self) -> DataFrame:
        """Return the findings of the configured rules, with each rule's ``kind`` and ``rank``."""
        rule_metadata = (
            when(
                col("rule") == rule.version,
                struct(lit(rule.kind).alias("kind"), lit(rank).alias("rank")),
            )
            for rank, rule in enumerate(self.rules)
        )
        return self._read("findings").select(
            "*", inline(array_compact(array(*rule_metadata)))
        )


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _find_matches(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build rows of the findings table. End offsets are the cumulative sum of gap and match lengths."""

    def get_lengths(texts: Column) -> Column:
        return transform(texts, lambda text: length(text))

    def apply_rule(rule: Rule) -> Column:
        matches = arrays_zip(
            get_lengths(split("text", rule.pattern)).alias("gap"),
            get_lengths(regexp_extract_all("text", lit(rule.pattern), 0)).alias(
                "length"
            ),
            get_lengths(
                regexp_extract_all("text", lit(rule.pattern), rule.group)
            ).alias("secret"),
        )
        rule_fields = lit(rule.version).alias("rule"), lit(rule.min_length).alias(
            "least"
        )
        result = struct(*rule_fields, matches.alias("matches"))
        return when(
            array_contains("rules", rule.version) & col("text").rlike(rule.pattern),
            result,
        )

    results = blobs.select(
        "blob", inline(array_compact(array(*map(apply_rule, rules))))
    )
    matches = results.select(
        "blob", "rule", "least", posexplode("matches").alias("number", "match")
    ).distinct()
    end = F.sum(col("match.gap") + col("match.length")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    return (
        matches.withColumn("end", end)
        .where("match.secret >= least")
        .selectExpr(
            "blob",
            "rule",
            "end - match.length AS start",
            "end - match.secret AS secret_start",
            "end",
        )
    )


def _unmasked_spans(text: Column) -> Column:
    """Extract the substrings of ``text`` given by ``clear`` and ``tail``. UTF-32 allows constant-time indexing."""

    def extract_spans(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            part = substring(
                utf32_bytes,
                (4 * start + 1).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return decode(concat(lit("\ufeff".encode("utf-32-be")), part), "UTF-32")

        parts = transform(
            "clear", lambda span: decode_slice(span["start"], span["end"])
        )
        return concat(parts, array(decode_slice(col("tail"), length(text))))

    return let(encode(text, "UTF-32"), extract_spans)
