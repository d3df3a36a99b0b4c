"""Secret scans that judge candidates by who else has them.

A key copied from a manual appears with many owners; a live credential stays
with one.  Candidates are found by pattern, their digests counted by distinct
owners and repositories over the whole corpus, and judged by those counts.
Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.session import materialize

# Patterns by kind.  "assign" is judged by its second group, the assigned value.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Long runs without a keyword: secrets only if letters of both cases and digits mix.
BARE = r"[A-Za-z0-9_-]{32,}"
KINDS = ["assign", "access", "hex", "bare"]
MIN_ASSIGNED = 6
# Values that this many owners have are published examples.
EXAMPLE_OWNERS = 3
# So are values in this many repositories, even those of one owner.
EXAMPLE_REPOSITORIES = 20
# Assigned values that stand for a secret to be filled in.
PLACEHOLDER = r"(?i)^(x+|\*+|\.+|changeme|example.*|your[_-].*|test.*|dummy.*|placeholder.*|none|null|true|false)$"
REPLACEMENT = "[SECRET]"


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Non-overlapping matches of ``pattern``, leftmost first, as structs of
    start, order, end (code points, end exclusive), kind and value.

    The gaps between matches and the matches themselves give the positions.
    """
    between = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    order = KINDS.index(kind)

    def step(state: Column, x: Column) -> Column:
        start = state["position"] + x["gap"]
        end = start + F.length(x["match"])
        value = F.regexp_extract(x["match"], pattern, 2) if kind == "assign" else x["match"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), value.alias("value"))
        return F.struct(end.alias("position"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.from_json(F.lit("[]"), SPANS)
    found = F.aggregate(F.filter(between, lambda x: x["match"].isNotNull()),
                        F.struct(F.lit(0).alias("position"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def candidates(text: Column) -> Column:
    """All candidate spans of a whole text in order of start, then kind."""
    assigned = F.filter(matches(text, "assign", ASSIGN), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    mixed = F.filter(matches(text, "bare", BARE), lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
                     & s["value"].rlike("[0-9]"))
    return F.array_sort(F.concat(assigned, matches(text, "access", ACCESS), matches(text, "hex", HEX), mixed))


def owner_counts(found: DataFrame) -> DataFrame:
    """Distinct owners and repositories of each candidate digest of ``found``
    (columns digest, owner, repository)."""
    by_owner = found.groupBy("digest", "owner").agg(F.count_distinct("repository").alias("repositories"))
    return by_owner.groupBy("digest").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))


def judged_spans(scanned: DataFrame) -> DataFrame:
    """Spans of each row of ``scanned`` (columns row, owner, repository and
    candidates) with their corpus-wide counts and a verdict.

    Returns row and spans, for rows that have candidates.  ``live`` is true for
    values in fewer than ``EXAMPLE_REPOSITORIES`` repositories of fewer than
    ``EXAMPLE_OWNERS`` owners that are no placeholders.  Bare runs count only if live and not inside another span.
    """
    spans = scanned.select("row", "owner", "repository", F.explode("candidates").alias("span")).withColumn(
        "digest", F.sha2("span.value", 256))
    counts = owner_counts(spans)
    live = (F.col("owners") < EXAMPLE_OWNERS) & (F.col("repositories") < EXAMPLE_REPOSITORIES) & ~F.col("span.value").rlike(PLACEHOLDER)
    rows = (spans.join(counts, "digest")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                "span.start", "span.order", "span.end", "span.kind", "digest", "owners", "repositories",
                live.alias("live")))).alias("spans")))
    bare = KINDS.index("bare")
    base = F.filter("spans", lambda s: s["order"] != bare)
    return rows.withColumn("base", base).select("row", F.filter("spans", lambda s: (s["order"] != bare) | (
        s["live"] & ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))).alias("spans"))


def find_secrets(documents: DataFrame, key: str, owner: str, repository: str) -> DataFrame:
    """Secrets of every whole text of ``documents``.

    Returns ``key`` and ``spans``, an array of structs (start, order, end, kind,
    digest, owners, repositories, live), one row per input row.  Null and empty
    texts have none; repeated and null keys keep their rows; a null owner or
    repository counts as none.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = materialize(documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"), candidates(text).alias("candidates")))
    spans = judged_spans(scanned)
    return scanned.select("row", "key").join(spans, "row", "left").select(
        F.col("key").alias(key), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redact_secrets(documents: DataFrame, owner: str, repository: str) -> DataFrame:
    """``documents`` with every live secret in ``text`` replaced.

    All rows and columns stay; published examples and placeholders stay in the
    text.  Overlapping secrets are replaced as one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    suspect = text.rlike(ASSIGN) | text.rlike(ACCESS) | text.rlike(HEX) | text.rlike(BARE)
    scanned = materialize(documents.filter(suspect).select(
        F.monotonically_increasing_id().alias("row"), F.col(owner).alias("owner"),
        F.col(repository).alias("repository"), F.struct("*").alias("document"), candidates(text).alias("candidates")))
    body = F.col("document.text")

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(body, state["end"] + 1, s["start"] - state["end"])
        apart = s["start"] >= state["end"]
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"),
                        F.when(apart, F.concat(state["text"], gap, F.lit(REPLACEMENT))).otherwise(state["text"]).alias("text"))

    clean = F.aggregate(F.filter("spans", lambda s: s["live"]), F.struct(F.lit(0).alias("end"), F.lit("").alias("text")),
                        cut, lambda state: F.concat(state["text"], F.substring(body, state["end"] + 1, F.length(body))))
    redacted = scanned.join(judged_spans(scanned), "row", "left").select(
        "document", F.when(F.exists("spans", lambda s: s["live"]), clean).otherwise(body).alias("clean"))
    columns = [(F.col("clean") if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns]
    return documents.filter(~suspect).unionByName(redacted.select(columns))
