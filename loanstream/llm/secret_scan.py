"""Detect secrets in text by pattern matching and by tracing literals to sensitive names.

Three regexes match the *base* kinds ``assign``, ``access`` and ``hex``. The text is also parsed by
`parse_assignments`, and constants are propagated through references and concatenations. A value's
score is the sensitivity of its target name multiplied by its plausibility as a real secret, and
each literal takes the highest score of any value it flows into. Its kind is ``literal`` if that
score comes from its own assignment, or ``propagated`` if it comes through other variables.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from loanstream.llm.assignments import Assignment, Term, parse_assignments
from loanstream.llm.words import prefix_sums
from loanstream.llm.workers import (
    transform_isolated_columns,
    sanitise_text,
    map_text_column,
)

# Regex and minimum capture group length for each base kind.
BASE_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
KINDS = (*BASE_PATTERNS, "literal", "propagated")

# Confidence that a word in a name, or two adjacent words concatenated, indicates a secret value.
SENSITIVE_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "pwd", "secret"], 1.0),
    **dict.fromkeys(
        ["token", "credential", "credentials", "authorization", "bearer"], 0.9
    ),
    **dict.fromkeys(
        ["apikey", "accesskey", "privatekey", "secretkey", "masterkey"], 0.9
    ),
    **dict.fromkeys(["signingkey", "encryptionkey", "authtoken", "accesstoken"], 0.9),
    **dict.fromkeys(["pass", "auth"], 0.7),
    **dict.fromkeys(["key", "salt"], 0.5),
}
# Name suffixes that indicate metadata about a secret, such as its location.
DESCRIPTIVE_WORDS = frozenset(
    "count dir env expiry field file header hint id label length name path policy prompt size ttl "
    "type uri url var".split()
)
PLACEHOLDER_PATTERN = (
    r"change[-_]?me|example|placeholder|redacted|your[-_ ]|xxxx|\*\*\*|^<.*>$|^%.*[%s]$"
)
MIN_SCORE = 0.5
MASK = "<SECRET>"
FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, target: string, score: double>>"

_FULL_CONFIDENCE_BITS = 32
_UNCERTAINTY_PENALTY = 0.45
_BASE_REGEXES = {
    kind: re.compile(pattern, re.ASCII) for kind, (pattern, _) in BASE_PATTERNS.items()
}
_ANY_BASE_PATTERN = "|".join(pattern for pattern, _ in BASE_PATTERNS.values())
_ANY_SENSITIVE_PATTERN = f"(?i){'|'.join(SENSITIVE_WORDS)}|://[^/ ]*@"
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER_LIKE = re.compile(r"[A-Za-z_.]+")
_PLACEHOLDER = re.compile(PLACEHOLDER_PATTERN, re.IGNORECASE)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "target": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A secret's span in code points, with ``end`` exclusive. Base kinds have no ``target``."""

    kind: str
    start: int
    end: int
    target: str | None = None
    score: float = 1.0


class _FoldedValue(NamedTuple):
    """An assignment's literals and dependencies, with statistics of its constant-folded value."""

    target: str
    literals: list[Term]
    uses: list[int]
    length: int
    characters: frozenset[str]
    may_be_name: bool

    def score(self) -> float:
        entropy_bits = self.length * math.log2(len(self.characters) or 1)
        plausibility = min(entropy_bits / _FULL_CONFIDENCE_BITS, 1.0) * (
            _UNCERTAINTY_PENALTY if self.may_be_name else 1.0
        )
        return round(score_name_sensitivity(self.target) * plausibility, 4)


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``secrets``, a `Finding` array sorted by start and kind, in one pass without a shuffle.

    Spans of different kinds may overlap. Null or empty text has no findings. Texts are scanned in
    linear time and never truncated. Rows are scanned independently, so duplicate rows, null ids and
    empty input need no special handling.
    """
    return map_text_column(docs, partial(_scan, min_score), FINDINGS_SCHEMA)


def redact_secrets(
    docs: DataFrame, mask: str = MASK, min_score: float = MIN_SCORE
) -> DataFrame:
    """Merge overlapping `scan_secrets` spans and replace each with ``mask``, keeping other text."""

    def redact(texts_df: DataFrame) -> DataFrame:
        masked_df = map_text_column(
            texts_df, partial(_redact, mask, min_score), "masked string"
        )
        return masked_df.withColumn("text", coalesce("masked", "text"))

    return transform_isolated_columns(docs, ["text"], redact)


def filter_findings_by_kind(secrets: Column, *kinds: str) -> Column:
    """Filter an array of findings to the given kinds."""
    return F.filter(secrets, lambda finding: finding["kind"].isin(*kinds))


def format_spans(secrets: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` without exposing the secret values."""
    spans = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(spans, ",")


def score_name_sensitivity(name: str) -> float:
    """Score a snake, camel, dotted or kebab case name from 0 to 1 by its most sensitive word."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in DESCRIPTIVE_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map("".join, pairwise(words))]
    )


def find_pattern_secrets(text: str) -> Iterator[Finding]:
    """Yield the leftmost non-overlapping matches for each kind in `BASE_PATTERNS`."""
    for kind, (_, min_length) in BASE_PATTERNS.items():
        matches = _BASE_REGEXES[kind].finditer(text)
        yield from (
            Finding(kind, *match.span())
            for match in matches
            if len(match[1]) >= min_length
        )


def find_literal_secrets(text: str, min_score: float = MIN_SCORE) -> Iterator[Finding]:
    """Yield literals that flow into a value scoring at least ``min_score``.

    Ties are resolved in favour of the literal's own assignment.
    """
    values = _fold_assignments(text, parse_assignments(text))
    # Values only depend on earlier ones, so one backward pass propagates scores to all sources.
    best_scores = [(value.score(), -index) for index, value in enumerate(values)]
    for index, value in reversed(list(enumerate(values))):
        for dep in value.uses:
            best_scores[dep] = max(best_scores[dep], best_scores[index])
        score, best_index = best_scores[index][0], -best_scores[index][1]
        if score > 0 and score >= min_score:
            kind, target = "literal" if best_index == index else "propagated", values[
                best_index
            ].target
            yield from (
                Finding(kind, *term[:2], target, score) for term in value.literals
            )


def _fold_assignments(
    text: str, assignments: Iterator[Assignment]
) -> list[_FoldedValue]:
    """Fold constants, resolving each reference to the latest preceding assignment of that name."""
    values: list[_FoldedValue] = []
    index_by_name: dict[str, int] = {}
    for _, target, terms in assignments:
        deps = [
            index_by_name[term.name] for term in terms if term.name in index_by_name
        ]
        candidates = {
            t: text[t.start : t.end]
            for t in terms
            if t.literal and t.name not in index_by_name
        }
        literals = {
            term: part
            for term, part in candidates.items()
            if not _PLACEHOLDER.search(part)
        }
        length = sum(map(len, literals.values())) + sum(
            values[dep].length for dep in deps
        )
        characters = frozenset().union(
            *literals.values(), *(values[dep].characters for dep in deps)
        )
        identifier_flags = [
            bool(term.name and _IDENTIFIER_LIKE.fullmatch(part))
            for term, part in literals.items()
        ]
        may_be_name = all(
            [*identifier_flags, *(values[dep].may_be_name for dep in deps)]
        )
        # Scores saturate at these sizes, and the cap bounds growth from repeated doubling.
        length = min(length, _FULL_CONFIDENCE_BITS)
        characters = frozenset(sorted(characters)[:_FULL_CONFIDENCE_BITS])
        values.append(
            _FoldedValue(target, list(literals), deps, length, characters, may_be_name)
        )
        index_by_name[target] = len(values) - 1
    return values


def _scan_texts(
    texts: pa.Array, min_score: float
) -> Iterator[tuple[int, str, list[Finding]]]:
    """Yield the row index, text and sorted findings for each text that contains secrets.

    Texts are prefiltered in Arrow, so only those with a base pattern, a sensitive word or a URL
    with credentials are scanned in Python.
    """
    has_base_match, has_sensitive_match = (
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_ANY_BASE_PATTERN, _ANY_SENSITIVE_PATTERN)
    )
    for row in np.flatnonzero(has_base_match | has_sensitive_match):
        text = texts[row].as_py()
        findings = list(find_pattern_secrets(text)) if has_base_match[row] else []
        findings += (
            find_literal_secrets(text, min_score) if has_sensitive_match[row] else []
        )
        if findings:
            yield row, text, sorted(
                findings, key=lambda s: (s.start, KINDS.index(s.kind), s.end)
            )


def _scan(min_score: float, texts: pa.Array) -> dict[str, pa.Array]:
    all_findings = []
    counts = np.zeros(len(texts), np.int64)
    for row, _, findings in _scan_texts(texts, min_score):
        all_findings += findings
        counts[row] = len(findings)
    offsets = prefix_sums(counts).astype(np.int32)
    return {
        "secrets": pa.ListArray.from_arrays(
            offsets, pa.array(all_findings, _FINDING_TYPE)
        )
    }


def _redact(mask: str, min_score: float, texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text with its secrets masked, or null if it has none."""
    masked = [None] * len(texts)
    for row, text, findings in _scan_texts(texts, min_score):
        unmasked_parts, end = [], 0
        for finding in findings:
            if finding.start > end or not unmasked_parts:
                unmasked_parts.append(text[end : finding.start])
            end = max(end, finding.end)
        masked[row] = mask.join([*unmasked_parts, text[end:]])
    return {"masked": pa.array(masked, pa.string())}
