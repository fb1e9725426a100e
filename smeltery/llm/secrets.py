"""Detect and redact credentials, including those identifiable only by nearby related parts.

Rules match the parts of a credential: identifiers, secrets and endpoints. A strong part is always
reported. A weak part, such as a user name, a short password or a URL, is reported only if a
complementary part starts within `reach` characters of it in the same scope. Scopes are delimited by
blank lines and `[section]` headers.

Parts are paired with a range join, binned by `reach`. One side is pre-aggregated to one interval
per bin and role, which limits fan-out to a few rows per part even in credential-dense text.
Only built-in functions are used, and the join carries offsets, never the secret values. Texts with
no strong or complementary parts, such as those containing only URLs, are excluded from the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    encode,
    explode,
    floor,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from smeltery.functions.names import column, unique_column_name
from smeltery.llm.expressions import let, merge_spans, prefix_scan
from smeltery.llm.frames import (
    ROW_KEY,
    null_safe_join,
    settle,
    text_key,
    select_texts,
    text_or_empty,
    with_finding,
    with_text,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Random-looking text without a label. It is common in URLs, so an endpoint does not confirm it.
UNLABELLED = "unlabelled"
_COMPLEMENTARY_KINDS = {
    IDENTIFIER: (SECRET, UNLABELLED),
    SECRET: (IDENTIFIER, ENDPOINT),
    UNLABELLED: (IDENTIFIER,),
    ENDPOINT: (SECRET,),
}
MAX_PAIR_DISTANCE = 256


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of a Java regex.

    Group 1 captures the credential part and must end where the match ends. Parts whose length is
    outside `lengths` are dropped. `marks` is an optional substring prefilter: texts containing
    none of them cannot match and are skipped.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    lengths: tuple[int, int] = (1, 2**31 - 1)
    marks: Sequence[str] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_VALUE_PATTERN = r"([A-Za-z0-9+/_.=-]+)"
_ASSIGNMENT_OPERATORS = (":", "=")
_BASE64 = "[A-Za-z0-9+/_-]"
RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        is_strong=True,
        lengths=(6, 2**31 - 1),
        marks=_ASSIGNMENT_OPERATORS,
    ),
    Rule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})", is_strong=True, marks=["AKIA"]),
    Rule("hex", SECRET, "([0-9a-f]{24,})", is_strong=True),
    Rule(
        "login",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|uid|account|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        marks=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "password",
        SECRET,
        rf"""(?i)(?:pass(?:word|wd)?|pwd|secret|token|_key){_ASSIGNMENT_PATTERN}([^\s"',;]{{3,}})""",
        marks=_ASSIGNMENT_OPERATORS,
    ),
    Rule(
        "key",
        UNLABELLED,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*?[a-z])(?={_BASE64}*?[A-Z])"
        rf"(?={_BASE64}*?[0-9])({_BASE64}++={{0,2}})",
        lengths=(32, 128),
        marks="0123456789",
    ),
    Rule("url_login", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", marks=["://"]),
    Rule("url_password", SECRET, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", marks=["://"]),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]*+@)?|(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![\w+]++://))"
        r"([a-z0-9][a-z0-9.-]*(?<![.-])(?::[0-9]+)?)",
        marks=_ASSIGNMENT_OPERATORS,
    ),
)
_SCOPE_BREAK = Rule("scope", "scope", r"(\n[ \t\r]*+(?=\n|\[[\w .:-]++\][ \t\r]*+\n))")
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id` and `secrets`: structs of `start`, `end`, `kind` and `is_strong`.

    Offsets are in code points, end-exclusive. Secrets are sorted by start, then by rule order.
    Different kinds may overlap, but a weak match is dropped if a strong match has the same span.
    Null and empty texts yield an empty array. Each row is evaluated on its own text, even if its
    `doc_id` is null or duplicated.

    A span covers only the value. A final field, `match_start`, is the offset of the rule's full
    match, such as the keyword in `password = ...`.
    """
    findings = _resolve_secrets(
        select_texts(docs), _extract_scoped_parts(col("text"), rules), reach
    )
    joined_df, secrets_col = with_finding(select_texts(docs), findings, "secrets")
    return joined_df.select("doc_id", coalesce(secrets_col, array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    reach: int = MAX_PAIR_DISTANCE,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Return all rows with each merged span from `find_secrets` replaced by `mask`.

    Null text stays null. Rows are materialized once with their credential parts. Only the few rows
    with candidate parts are shuffled for the join, regardless of the number of findings.
    """
    parts_col = unique_column_name("parts", docs.columns)
    scanned_df = settle(
        docs.withColumn(parts_col, _extract_scoped_parts(text_or_empty(), rules)),
        "searched",
    )
    parts = column(parts_col)
    candidates = settle(scanned_df.filter(parts.isNotNull()), "suspects")
    findings = _resolve_secrets(candidates, parts, reach)
    joined_df, secrets_col = with_finding(
        candidates.drop(parts_col), findings, "secrets"
    )
    text, spans = col("text"), column(secrets_col)
    masked_text = when(spans.isNull(), text).otherwise(
        _mask_spans(text, merge_spans(spans), mask)
    )
    redacted_df = with_text(
        joined_df.withColumn(secrets_col, masked_text), column(secrets_col)
    ).drop(secrets_col)
    return scanned_df.filter(parts.isNull()).drop(parts_col).union(redacted_df)


def _resolve_secrets(docs: DataFrame, scoped_parts: Column, reach: int) -> DataFrame:
    """Collect strong and confirmed weak parts into `secrets` for each `ROW_KEY` that has any."""
    # Compute the key first: in the same select as `inline`, the text would be rehashed per part.
    keyed_df = docs.withColumns(
        {"doc_id": col("doc_id").cast("bigint"), "text_key": text_key()}
    )
    parts = settle(keyed_df.select(*ROW_KEY, inline(scoped_parts)), "parts")
    parts = parts.withColumn("bin", floor(col("start") / reach))
    intervals = (
        parts.groupBy(*ROW_KEY, "scope", "bin", col("role").alias("partner"))
        .agg(
            (F.min("start") - reach).alias("low"),
            (F.max("start") + reach).alias("high"),
        )
        .withColumn("bin", explode(sequence(col("bin") - 1, col("bin") + 1)))
    )
    role = col("role")
    partner_role = col("partner")
    pair_conditions = [
        (role == name) & partner_role.isin(*complements)
        for name, complements in _COMPLEMENTARY_KINDS.items()
    ]
    confirmed_parts = null_safe_join(
        parts.filter("NOT is_strong"), intervals, [*ROW_KEY, "scope", "bin"]
    ).filter(
        col("start").between(col("low"), col("high")) & reduce(or_, pair_conditions)
    )
    strong_parts = parts.filter("is_strong")
    weak_parts = null_safe_join(
        confirmed_parts, strong_parts, [*ROW_KEY, "start", "end"], "anti"
    ).select(parts.columns)
    finding = struct("start", "rule", "end", "kind", "is_strong", "match_start")
    sorted_findings = sort_array(collect_set(finding))
    secrets = transform(sorted_findings, lambda part: part.dropFields("rule"))
    return (
        strong_parts.union(weak_parts).groupBy(*ROW_KEY).agg(secrets.alias("secrets"))
    )


def _extract_scoped_parts(text: Column, rules: Sequence[Rule]) -> Column:
    """Extract credential parts with their `scope` ids, or null if none could be reported."""

    def add_scope_ids(events: Column) -> Column:
        is_break = transform(
            events, lambda event: (event["rule"] == len(rules)).cast("int")
        )
        scope_ids = prefix_scan(is_break, lambda acc, x: acc + x)
        scoped_events = zip_with(
            events,
            scope_ids,
            lambda event, scope_id: event.withField("scope", scope_id),
        )
        return F.filter(scoped_events, lambda event: event["rule"] < len(rules))

    def assign_scopes(parts: Column) -> Column:
        events = sort_array(
            concat(parts, _find_rule_matches(text, _SCOPE_BREAK, len(rules)))
        )
        return when(_has_candidate_secret(parts), let(events, add_scope_ids))

    parts = concat(
        *[
            _find_rule_matches(text, rule, rule_index)
            for rule_index, rule in enumerate(rules)
        ]
    )
    return let(parts, assign_scopes)


def _has_candidate_secret(parts: Column) -> Column:
    """Check for a strong part or a complementary pair, ignoring distance and scope."""
    roles = parts["role"]
    pair_conditions = [
        array_contains(roles, role) & arrays_overlap(roles, lit(list(complements)))
        for role, complements in _COMPLEMENTARY_KINDS.items()
    ]
    return reduce(or_, pair_conditions, array_contains(parts["is_strong"], True))


def _find_rule_matches(text: Column, rule: Rule, rule_index: int) -> Column:
    """Return the parts matched by a rule. Offsets are cumulative sums of match and gap lengths."""
    pattern = lit(rule.pattern)

    def build_part(value: Column, match: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"),
            end.alias("end"),
            lit(rule_index).alias("rule"),
            *[
                lit(getattr(rule, name)).alias(name)
                for name in ("kind", "role", "is_strong")
            ],
            (end - length(match)).alias("match_start"),
        )

    def locate_parts(values: Column, matches: Column) -> Column:
        segment_lengths = zip_with(
            F.slice(split(text, pattern), 1, size(values)),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return transform(ends, lambda end, i: build_part(values[i], matches[i], end))

    def extract_valid_parts(values: Column) -> Column:
        parts = let(
            regexp_extract_all(text, pattern, 0),
            lambda matches: locate_parts(values, matches),
        )
        valid_parts = F.filter(
            parts, lambda part: (part["end"] - part["start"]).between(*rule.lengths)
        )
        return when(size(values) > 0, valid_parts)

    may_match = reduce(or_, map(text.contains, rule.marks)) if rule.marks else lit(True)
    matched_parts = when(
        may_match, let(regexp_extract_all(text, pattern, 1), extract_valid_parts)
    )
    return coalesce(matched_parts, array())


def _mask_spans(text: Column, disjoint_spans: Column, mask: str) -> Column:
    """Replace each span with `mask`, slicing the text as UTF-32 for constant-time offset lookup."""

    def join_gaps(utf32_bytes: Column, spans: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], (length(utf32_bytes) / 4).cast("int"))
        return array_join(zip_with(starts, ends, extract_gap), mask)

    utf32_bytes = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32_bytes,
        lambda encoded: let(disjoint_spans, lambda spans: join_gaps(encoded, spans)),
    )
