"""A lexer that extracts literal assignments from source code and configuration text.

The language is unknown, and code may be embedded in prose. The lexer therefore matches common
assignment syntaxes, then parses each value as a sequence of *terms*: quoted strings, unquoted
values and references to other names.
"""

import heapq
import re
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_TYPE_PATTERN = (
    r"(?:&(?:'static )?str|[Ss]tring|str|bytes|(?:Final|Optional)\[\w+\])\??"
)
_OPERATOR_PATTERN = r"(?::=|=>|[+?]=|=(?!=)|:(?!:|//))"

# Matches an assignment target and its operator. Each syntax captures the target in its own group.
_ASSIGNMENT_HEAD_RE = re.compile(
    "|".join(
        [
            rf"""\([ \t]*+["'](?P<pair>{_NAME_PATTERN})["'][ \t]*+,""",
            rf"<(?P<element>{_NAME_PATTERN})>(?=[^<>\n]++</)",
            rf"(?:#define|^ENV)[ \t]++(?P<directive>{_NAME_PATTERN})[ \t]",
            r"\b(?:set|with)(?P<setter>[A-Z_]\w*+)\(",
            rf"""(?<![\w.-])-{{0,2}}(?P<plain>{_NAME_PATTERN})["']?(?:\[\d*+)?\]?"""
            rf"(?:[ \t]*+:?[ \t]*+{_TYPE_PATTERN}(?=[ \t]*+=))?[ \t]*+{_OPERATOR_PATTERN}",
            rf"(?<![\w.-])--(?P<flag>{_NAME_PATTERN})[ \t]++(?!-)",
        ]
    ),
    re.ASCII | re.MULTILINE,
)
_STRING_RE = re.compile(
    r"[bfruBFRU]{0,2}(?:"
    r'"""((?s:.*?))"""|'
    r"'''((?s:.*?))'''|"
    r'"((?:[^"\\\n]|\\.)*+)"|'
    r"'((?:[^'\\\n]|\\.)*+)'|"
    r"`([^`]*+)`)"
)
_REFERENCE_RE = re.compile(r"\$?([A-Za-z_][\w.]*+)(?![\w(\[])", re.ASCII)
_UNQUOTED_PATTERN = r"""(?:\$\{[\w.]++\}|[^\s,;&"'`<>()\[\]{}])++"""
_BARE_VALUE_RE = re.compile(rf"{_UNQUOTED_PATTERN}(?![(\[])", re.ASCII)
_CALL_RE = re.compile(rf"{_UNQUOTED_PATTERN}(?=[(\[])", re.ASCII)
_BLOCK_SCALAR_RE = re.compile(
    r"[ \t]++[|>][+-]?[ \t]*+\r?\n( ++)([^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)"
)
_URL_PASSWORD_RE = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")
# Matches the separator between the name and value fields of an entry like {"name": "A", "value": "b"}.
_ENTRY_SEPARATOR_RE = re.compile(r"""(?:</\w++>)?[\s,"']*+""")
_INTERPOLATION_RE = re.compile(
    r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Z_][A-Z0-9_]*+)\b", re.ASCII
)
_VALUE_PREFIX_RE = re.compile(r"[ \t]*+(?:(\()\s*+|\\\n[ \t]*+)?")
# An operator on the next line continues the value only if indented, which excludes a diff's "+".
_TERM_OPERATOR_RE = re.compile(
    r"[ \t]*+(?:(?:\r?\n[ \t]++)?(?:\+|\|\||\?\?|or\b|\.(?=\s))|\\\n)\s*+"
)
_SPACES = re.compile(r"[ \t]*+")
_WHITE_SPACE = re.compile(r"\s*+")


class Term(NamedTuple):
    """A span within a value: a ``literal``, the ``name`` of a constant, or ambiguously either."""

    start: int
    end: int
    literal: bool = True
    name: str | None = None


class Assignment(NamedTuple):
    """An assignment of the concatenated ``terms`` to ``target``. Computed values have no terms."""

    start: int
    target: str
    terms: list[Term]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Return assignments in source order, including those inside comments and quoted values.

    A password in a URL is assigned to ``url password``. An entry with a ``name`` or ``key`` followed
    by a ``value``, as in manifests and XML settings, also assigns that value to that name.
    """
    url_passwords = (
        Assignment(
            match.start(),
            "url password",
            list(_parse_interpolated_terms(text, *match.span(1))),
        )
        for match in _URL_PASSWORD_RE.finditer(text)
    )
    return heapq.merge(
        _parse_bindings(text, 0, len(text)), url_passwords, key=attrgetter("start")
    )


def _parse_bindings(text: str, start: int, end: int) -> Iterator[Assignment]:
    """Yield the assignments that start with an `_ASSIGNMENT_HEAD_RE` match.

    Tracks where the last call and block scalar end, so matches inside them do not rescan them.
    """
    call_end = start
    block_end = start
    entry_name = None
    while head := _ASSIGNMENT_HEAD_RE.search(text, start, end):
        target = head[head.lastgroup]
        gap_span = (start, head.start())
        terms, string_spans, start = [], [], head.end()
        if head.lastgroup == "element":
            start = text.index("</", start)
            terms += _parse_interpolated_terms(text, head.end(), start)
        elif head.lastgroup == "flag":
            # The argument is lexed again, since it may be an assignment itself.
            terms, _, _ = _parse_value(text, start, end)
        elif start > block_end and (block := _BLOCK_SCALAR_RE.match(text, start, end)):
            terms = list(_parse_interpolated_terms(text, *block.span(2)))
            block_end = block.end()
        elif start >= call_end:
            if call := _CALL_RE.match(text, start, end):
                call_end = call.end()
            else:
                terms, string_spans, start = _parse_value(text, start, end)
        yield Assignment(head.start(), target, terms)
        if (
            entry_name
            and target.lower() == "value"
            and _ENTRY_SEPARATOR_RE.fullmatch(text, *gap_span)
        ):
            yield Assignment(
                head.start(), entry_name, [Term(*head.span(), False, target)]
            )
        is_entry_name = target.lower() in ("name", "key") and len(terms) == 1
        entry_name = text[terms[0].start : terms[0].end] if is_entry_name else None
        for span in string_spans:
            yield from _parse_bindings(text, *span)


def _parse_value(
    text: str, start: int, end: int
) -> tuple[list[Term], list[tuple[int, int]], int]:
    """Parse the value at ``start`` and return its terms, string content spans and end offset."""
    prefix = _VALUE_PREFIX_RE.match(text, start, end)
    whitespace_re = _WHITE_SPACE if prefix[1] else _SPACES
    terms = []
    string_spans = []
    value_end = start
    pos = prefix.end()
    after_operator = False
    while True:
        if match := _STRING_RE.match(text, pos, end):
            string_spans.append(match.span(match.lastindex))
            terms += _parse_interpolated_terms(text, *string_spans[-1])
        elif after_operator and (match := _REFERENCE_RE.match(text, pos, end)):
            terms.append(Term(*match.span(), False, match[1]))
        elif value_end == start and (match := _BARE_VALUE_RE.match(text, pos, end)):
            terms += _parse_bare_terms(text, match, end)
        else:
            return terms, string_spans, value_end
        value_end = match.end()
        operator = _TERM_OPERATOR_RE.match(text, value_end, end)
        pos = (operator or whitespace_re.match(text, value_end, end)).end()
        after_operator = bool(operator)


def _parse_bare_terms(text: str, match: re.Match, end: int) -> Iterator[Term]:
    """Parse an unquoted value. A single word may be a reference in code or a literal in config."""
    if reference := _REFERENCE_RE.fullmatch(match[0]):
        may_be_literal = reference[1] == match[0] and not _TERM_OPERATOR_RE.match(
            text, match.end(), end
        )
        yield Term(*match.span(), may_be_literal, reference[1])
    else:
        yield from _parse_interpolated_terms(text, *match.span())


def _parse_interpolated_terms(text: str, start: int, end: int) -> Iterator[Term]:
    for match in _INTERPOLATION_RE.finditer(text, start, end):
        if start < match.start():
            yield Term(start, match.start())
        yield Term(*match.span(), False, match[match.lastindex])
        start = match.end()
    if start < end:
        yield Term(start, end)
