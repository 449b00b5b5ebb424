"""Detect credentials in text, including those whose parts look harmless in isolation.

A credential has up to three parts, each with its own role: identifier, secret and endpoint.
Strong patterns are always reported. Weak patterns, such as a URL or a username, are reported only
when a match with a different role is nearby in the same paragraph and one of the two is a secret.
This avoids flagging contact details, such as an email address next to a URL.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirestream.llm.arrays import let, prefix_scan
from hirestream.llm.corpus import or_empty, save_step

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Rule that selects the leftmost, non-overlapping matches of ``pattern`` that also match ``check``."""

    kind: str
    role: str | None
    pattern: str
    check: str = ""
    strong: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT = f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"{_ASSIGNMENT}{_VALUE}+",
        f"^{_ASSIGNMENT}{_VALUE}{{6}}",
        strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector(
        "short_password",
        SECRET,
        f"{_ASSIGNMENT}{_VALUE}{{3,5}}(?!{_VALUE})|(?i:pwd){_ASSIGNMENT_OPERATOR}{_VALUE}{{3,}}",
    ),
    Detector(
        "random_key",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        "^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector(
        "account",
        IDENTIFIER,
        f"(?i:user(?:_?name|_?id)?|login|(?:account|client|key)_?id){_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}",
    ),
    Detector("email", IDENTIFIER, r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"),
    Detector("url", ENDPOINT, r"""(?<![a-z])[a-z][a-z0-9+]{1,15}+://[^\s"'<>]+"""),
    Detector(
        "host",
        ENDPOINT,
        f"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR}[A-Za-z0-9.-]{{3,}}+(?!://)(?::[0-9]+)?",
    ),
)
_PARAGRAPH_BREAK = Detector("break", None, r"\n[\x20\t\r]*+\n")


def _find_matches(text: Column, detector: Detector, rank: int) -> Column:
    """Return the detector's match spans. End offsets are the prefix sums of the gap and match lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        deltas = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        spans = zip_with(
            matches,
            let(deltas, lambda lengths: prefix_scan(lengths, operator.add)),
            build_span,
        )
        return when(size(matches) > 0, array_compact(spans)).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(rank).alias("rank"),
            end.alias("end"),
        )
        return when(match.rlike(detector.check), span)

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _candidate_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, each tagged with its paragraph index as ``scope``."""

    def assign_scopes(spans: Column) -> Column:
        break_flags = transform(spans, lambda span: (span["rank"] < 0).cast("int"))
        scoped = zip_with(
            spans,
            prefix_scan(break_flags, operator.add),
            lambda span, i: span.withField("scope", i),
        )
        return F.filter(scoped, lambda span: span["rank"] >= 0)

    matches = [
        _find_matches(text, detector, rank)
        for rank, detector in enumerate([_PARAGRAPH_BREAK, *detectors], -1)
    ]
    return let(sort_array(concat(*matches)), assign_scopes)


def _with_linked_roles(spans: DataFrame, reach: int) -> DataFrame:
    """Add ``linked``, the other roles found near each span, using a binned interval join within each scope.

    Each span is extended by ``reach`` and exploded into the bins of that width that it overlaps. Spans
    with the same bin and role are first merged into a bounding interval. No extended span fits in a gap
    of that interval, so the join is exact, and a span matches at most two other-role rows per bin
    regardless of density.
    """
    bins = sequence(floor(col("start") / reach), floor(col("end") / reach) + 1)
    binned = spans.withColumn("bin", explode(bins))
    join_keys = ["row_id", "scope", "bin"]
    role_bounds = binned.groupBy(*join_keys, col("role").alias("other_role")).agg(
        F.min("start").alias("other_start"), F.max("end").alias("other_end")
    )
    is_nearby = (col("other_start") <= col("end") + reach) & (
        col("start") <= col("other_end") + reach
    )
    linked_role = when(
        is_nearby & (col("other_role") != col("role")), col("other_role")
    )
    joined = binned.join(role_bounds, join_keys)
    return joined.groupBy(spans.columns).agg(
        sort_array(collect_set(linked_role)).alias("linked")
    )


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset, then detector order.

    A finding has ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets of the full
    match, end exclusive), ``strong``, and ``linked``: the other roles with a match that starts in the
    same paragraph, at most ``reach`` code points away. The secret itself is never copied or shuffled.

    Null and empty texts have no findings, and long texts are not truncated. Rows are keyed by a
    generated row id, so null ids, duplicate ids and duplicate rows each get their own result. Other
    columns are ignored, and empty input yields no rows.
    """
    if reach < 1:
        raise ValueError("reach must be positive.")

    def get_detector_attr(name: str) -> Column:
        return lit([getattr(detector, name) for detector in detectors])[col("rank")]

    candidates = _candidate_spans(or_empty("text"), detectors).alias("candidates")
    scanned = save_step(
        docs.select(monotonically_increasing_id().alias("row_id"), "doc_id", candidates)
    )
    spans = scanned.select("row_id", inline("candidates")).withColumn(
        "role", get_detector_attr("role")
    )

    finding = struct("start", "rank", "end", "kind", "role", "strong", "linked")
    in_secret_pair = when(col("role") == SECRET, size("linked") > 0).otherwise(
        array_contains("linked", SECRET)
    )
    findings_by_row = (
        _with_linked_roles(spans, reach)
        .withColumns(
            {"kind": get_detector_attr("kind"), "strong": get_detector_attr("strong")}
        )
        .where(col("strong") | in_secret_pair)
        .groupBy("row_id")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    findings = coalesce(transform("findings", lambda x: x.dropFields("rank")), array())
    return scanned.join(findings_by_row, "row_id", "left").select(
        "doc_id", findings.alias("findings")
    )
