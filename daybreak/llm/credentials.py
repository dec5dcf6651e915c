"""Secret scanning by pattern matching and proximity.

A usable credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. Matches of
*strong* rules are reported on their own. Matches of *weak* rules, such as a username, a URL or a
high-entropy string, are reported only when an interval join finds a complementary match nearby in
the same *scope*, which is a paragraph or a section of a configuration file.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from daybreak.llm.columns import text_or_empty
from daybreak.llm.tasks import with_computed_columns

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 200
MIN_ENTROPY_BITS = 3.7

_SCOPE_BREAK = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n|---)")
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_URL_SCHEME_PATTERN = r"[a-z][a-z0-9+]{1,15}://"


@dataclass(frozen=True)
class DetectionRule:
    """A rule that detects one kind of credential part.

    ``pattern`` must be valid in both ``re`` and RE2. ``accepts`` is a predicate that filters its matches.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    accepts: Callable[[re.Match], bool] = bool


def _has_long_value(match: re.Match) -> bool:
    return len(match[2]) >= 6


def _has_high_entropy(match: re.Match) -> bool:
    value = match[0]
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_classes = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_all_classes
        and -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS
    )


RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        _has_long_value,
    ),
    DetectionRule("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", SECRET, True, r"[0-9a-f]{24,}"),
    DetectionRule(
        "private_key",
        SECRET,
        True,
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*",
    ),
    DetectionRule(
        "url_login", SECRET, True, rf"{_URL_SCHEME_PATTERN}[^\s:/@]+:[^\s/@]+@[\w.-]+"
    ),
    DetectionRule(
        "login",
        IDENTIFIER,
        False,
        rf"(?i)(\b|_)(user(_?name)?|login|uid|(client|app|key|account)_?(id|sid|name)){_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    DetectionRule("url", ENDPOINT, False, rf"""{_URL_SCHEME_PATTERN}[^\s"'<>]+"""),
    DetectionRule(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(\b|_)(host(name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}",
    ),
    DetectionRule(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(\b|_)(pass(word|wd|phrase)?|pwd|pin|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
    ),
    DetectionRule(
        "opaque", SECRET, False, r"[A-Za-z0-9+/_-]{20,}={0,2}", _has_high_entropy
    ),
)


class RuleMatch(NamedTuple):
    """The span matched by a rule. Offsets are in code points, and ``end`` is exclusive."""

    start: int
    end: int
    rule: DetectionRule


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = RULES,
    *,
    reach: int = MAX_PAIR_DISTANCE,
    text_column: str = "text",
) -> DataFrame:
    """Scan each text in full and add a ``secrets`` column with all strong matches and any paired weak matches.

    Two matches are paired if exactly one is a secret, they lie in the same scope without overlapping,
    and they are at most ``reach`` characters apart. Each finding has ``kind``, ``role``, ``strong``,
    ``start``, ``end`` (code points, end exclusive) and ``partners`` (start offsets of its paired matches).
    Findings are ordered by start, then by rule; those of one kind are leftmost and non-overlapping.

    Scopes never span documents, so the join runs inside the scan with no shuffle. Duplicate rows get
    identical results, null or empty text has no findings, and empty input gives an empty result.
    An existing ``secrets`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        findings = [[] for _ in range(len(texts))]
        for row, matches in _find_matches(texts, rules).items():
            findings[row] = _build_findings(texts[row].as_py(), matches, reach)
        return [findings]

    finding_schema = "struct<kind: string, role: string, strong: boolean, start: long, end: long, partners: array<long>>"
    return with_computed_columns(
        docs, text_or_empty(text_column), scan_batch, f"secrets array<{finding_schema}>"
    )


def _find_matches(
    texts: pa.Array, rules: Sequence[DetectionRule]
) -> dict[int, list[RuleMatch]]:
    """Return the matches by row index, omitting rows with none.

    Arrow's faster regex engine prefilters the batch, so ``re`` only extracts spans from the few matching texts.
    """
    matches_by_row: dict[int, list[RuleMatch]] = {}
    for rule in rules:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            for match in filter(rule.accepts, pattern.finditer(texts[row].as_py())):
                matches_by_row.setdefault(row, []).append(
                    RuleMatch(*match.span(), rule)
                )
    return matches_by_row


def _build_findings(text: str, matches: list[RuleMatch], reach: int) -> list[tuple]:
    matches = list(_drop_nested_matches(sorted(matches, key=lambda match: match.start)))
    partners = [[] for _ in matches]
    for left, right in _interval_join(text, matches, reach):
        partners[left].append(matches[right].start)
        partners[right].append(matches[left].start)
    return [
        (rule.kind, rule.role, rule.strong, start, end, partner_starts)
        for (start, end, rule), partner_starts in zip(matches, partners)
        if rule.strong or partner_starts
    ]


def _drop_nested_matches(matches: list[RuleMatch]) -> Iterator[RuleMatch]:
    """Drop weak secrets contained in another match, such as a URL's path or an assignment's value."""
    max_end = 0
    for match in matches:
        if match.rule.strong or match.rule.role != SECRET or match.end > max_end:
            yield match
        max_end = max(max_end, match.end)


def _interval_join(
    text: str, matches: list[RuleMatch], reach: int
) -> Iterator[tuple[int, int]]:
    """Yield the indices of paired matches. ``matches`` must be sorted by start offset."""
    starts = [match.start for match in matches]
    scope_ends = [boundary.start() for boundary in _SCOPE_BREAK.finditer(text)] + [
        len(text)
    ]
    for left, match in enumerate(matches):
        max_start = min(
            match.end + reach, scope_ends[bisect_right(scope_ends, match.start)]
        )
        for right in range(
            bisect_right(starts, match.end - 1), bisect_right(starts, max_start)
        ):
            if (match.rule.role == SECRET) != (matches[right].rule.role == SECRET):
                yield left, right
