"""Secret scanning that classifies each candidate by its number of distinct owners in the corpus.

Candidates are matched by regex and immediately reduced to an offset and a hash. Distinct
repositories and owners are then counted per hash across the corpus. A value shared by many owners
is treated as an example copied from documentation; a random-looking value with few owners is
probably live.

The scan never shuffles or stores secrets in plaintext, and uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicloom.llm.rows import (
    ROW_KEY,
    encode_null_id,
    keyed_texts,
    decode_null_id,
    row_key,
    text_or_empty,
)
from topicloom.plans.layout import prepare_for_skew_join, with_pushdown_barrier
from topicloom.plans.storage import store


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        group: The capture group containing the secret. It must end where the match ends.
        min_length: Minimum secret length. Matches with a shorter secret are dropped.
        is_base: Whether candidates are always reported. Non-base candidates are reported only if
            they are classified as live and are not contained in an earlier finding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    is_base: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        is_base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", is_base=True),
    Rule("hex", r"[0-9a-f]{32,}", is_base=True),
    # Tokens with a documented service prefix, and three-part JSON Web Tokens (JWTs).
    Rule(
        "prefixed",
        r"\b(?:gh[pousr]_|glpat-|xox[abps]-|[sr]k_live_|sk-|AIza|eyJ[\w-]{8,}+\.[\w-]{8,}+\.)"
        r"[\w-]{16,}",
    ),
    Rule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1, min_length=8),
    Rule("opaque", r"(?<![\w+/-])[A-Za-z0-9+/]{24,}+={0,2}"),
)
# Substrings that mark a value as a placeholder in documentation.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|0000000|1234567"
)
MIN_DISTINCT_CHARACTERS = 7


@dataclass(frozen=True)
class OwnershipPolicy:
    """Owner and repository thresholds. A value that meets both is classified as an example."""

    min_owners: int = 3
    min_repositories: int = 5


def scan_secrets(
    documents: DataFrame,
    policy: OwnershipPolicy = OwnershipPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str | None = None,
) -> DataFrame:
    """Detect secrets in each document and distinguish copied examples from likely live values.

    Without a ``repository_column``, each distinct text of an owner counts as one repository. Null
    owners are grouped as one owner, and an owner's null repositories as one repository. Null text
    is treated as empty, and long texts are not truncated. Duplicate rows get identical results and
    count once towards ownership. Null ids are preserved, and other columns are ignored.

    Returns:
        One row per input row with its id, ``text_hash`` and ``findings``. Findings are sorted by
        start offset and then by ``RULES`` order. Each has ``start`` and ``end`` (code point
        offsets, end exclusive), ``kind``, ``is_base``, ``owners``, ``repositories`` and a
        ``verdict`` of 'example', 'live' or 'weak'. The span covers only the secret value. The full
        match, which may include a leading keyword, runs from ``match_start`` to the same ``end``.
    """
    text = text_or_empty(text_column)
    keyed_rows = documents.select(
        *row_key(id_column, text_column),
        F.xxhash64(owner_column).alias("owner"),
        F.xxhash64(text if repository_column is None else repository_column).alias(
            "repository"
        ),
        text.alias("text"),
    )
    raw_matches = F.array(
        *(F.regexp_extract_all("text", F.lit(rule.pattern), 0) for rule in RULES)
    )
    scanned = store(
        with_pushdown_barrier(keyed_rows, "found", raw_matches)
        .withColumn(
            "matches",
            F.concat(*(_find_rule_matches(index) for index in range(len(RULES)))),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .drop("text", "found")
    )
    matches = scanned.select("*", F.posexplode("matches").alias("number", "match"))
    candidates = _with_match_positions(
        matches.select("row", "owner", "repository", "number", "match.*")
    )
    with_ownership = candidates.join(
        prepare_for_skew_join(_aggregate_ownership(candidates)), "digest"
    )
    is_widely_shared = (F.col("owners") >= policy.min_owners) & (
        F.col("repositories") >= policy.min_repositories
    )
    verdict = (
        F.when(is_widely_shared | F.col("is_placeholder"), "example")
        .when(F.col("looks_random"), "live")
        .otherwise("weak")
    )
    fields = (
        "start",
        "rule",
        "end",
        "kind",
        "is_base",
        "owners",
        "repositories",
        "verdict",
    )
    span_window = Window.partitionBy("row").orderBy("start", "rule")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_by_row = (
        with_ownership.withColumn("verdict", verdict)
        .filter("is_base OR verdict = 'live'")
        .withColumn("is_new", F.col("end") > F.coalesce(prev_max_end, F.lit(0)))
        .filter("is_base OR is_new")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct(*fields, "match_start"))).alias(
                "findings"
            )
        )
    )
    findings = F.transform("findings", lambda finding: finding.dropFields("rule"))
    return scanned.join(findings_by_row, "row", "left").select(
        decode_null_id().alias(id_column),
        "text_hash",
        F.coalesce(findings, F.array()).alias("findings"),
    )


def redact(
    documents: DataFrame,
    scan_results: DataFrame,
    mask: str = "[SECRET]",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id and text, with all non-example findings replaced by ``mask``.

    Overlapping findings share one mask. ``scan_results`` is the output of ``scan_secrets`` for the
    same documents.
    """
    spans = scan_results.select(
        encode_null_id(id_column).alias("id"), "text_hash", F.inline("findings")
    )
    spans = (
        spans.filter("verdict != 'example'").select(*ROW_KEY, "start", "end").distinct()
    )
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.when(F.col("start") >= F.col("resume"), F.struct("resume", "start"))
    gaps = (
        spans.withColumn("resume", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"),
            F.max("end").alias("last_end"),
        )
    )
    text = F.col("text")
    segments = F.transform(
        "gaps", lambda g: F.substr(text, g["resume"] + 1, g["start"] - g["resume"])
    )
    redacted = F.array_join(
        F.array_append(segments, F.substr(text, F.col("last_end") + 1)), mask
    )
    return (
        keyed_texts(documents, id_column, text_column)
        .join(gaps, ROW_KEY, "left")
        .select(
            decode_null_id().alias(id_column),
            F.coalesce(redacted, text).alias(text_column),
        )
    )


def _find_rule_matches(rule_index: int) -> Column:
    """Return a rule's matches, with ``step`` as each end offset relative to the previous end."""
    rule = RULES[rule_index]
    matches = F.col("found")[rule_index]
    secrets = (
        F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )
    gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matches))
    lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.array(F.length(gap), F.length(match))
    )

    def to_match_struct(secret: Column, length_pair: Column) -> Column:
        gap_length = length_pair[0]
        match_length = length_pair[1]
        return F.struct(
            F.lit(rule_index).alias("rule"),
            (gap_length + match_length).alias("step"),
            match_length.alias("match_length"),
            F.length(secret).alias("length"),
            F.unhex(F.sha2(secret, 256)).alias("digest"),
            secret.rlike(PLACEHOLDER).alias("is_placeholder"),
            _looks_random(secret).alias("looks_random"),
        )

    return F.when(
        F.size(matches) > 0, F.zip_with(secrets, lengths, to_match_struct)
    ).otherwise(F.array())


def _looks_random(secret: Column) -> Column:
    """Check for letters, digits and character diversity, to exclude words, numbers and filler."""
    is_diverse = (
        F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return secret.rlike("[0-9]") & secret.rlike("[A-Za-z]") & is_diverse


def _with_match_positions(matches: DataFrame) -> DataFrame:
    """Compute offsets from the cumulative sum of ``step``, then drop unreportable matches."""

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in RULES])[F.col("rule")]

    match_window = Window.partitionBy("row", "rule").orderBy("number")
    return (
        matches.withColumn("end", F.sum("step").over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .withColumns(
            {"kind": get_rule_field("kind"), "is_base": get_rule_field("is_base")}
        )
        .filter(
            (F.col("length") >= get_rule_field("min_length"))
            & F.expr("is_base OR looks_random")
        )
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest.

    Three successive partial aggregations avoid a hot key even if a value is in every document.
    """
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").agg(
        F.count("*").alias("repositories")
    )
    return by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
