"""Detect personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds the anchors for all patterns: at signs, URL schemes, digit
sequences and keywords. Each pattern then expands its anchor to the boundaries of the value and
validates it. A pattern never rescans text covered by one of its earlier matches, valid or not, so
the runtime is linear in the text length.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from string import ascii_lowercase, digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

Span = tuple[int, int]


class PiiPattern(NamedTuple):
    """A pattern that detects one type of PII in text with A-Z lowercased.

    ``expand`` takes the text, the anchor's start and end offsets, and the minimum offset it may
    scan back to. It returns the span of the match, or None.
    """

    name: str
    anchors: Sequence[str]
    expand: Callable[[str, int, int, int], Span | None]
    is_valid: Callable[[str], bool] = bool


def _expand_around_anchor(
    left_chars: str, right_pattern: str, needs_left: bool = False
) -> Callable[..., Span | None]:
    """Build an expander: match ``right_pattern`` at the anchor, extend left over ``left_chars``."""
    regex = re.compile(right_pattern)

    def expand(text: str, anchor_start: int, _: int, min_start: int) -> Span | None:
        match = regex.match(text, anchor_start)
        start = anchor_start
        while match and start > min_start and text[start - 1] in left_chars:
            start -= 1
        return (
            (start, match.end())
            if match and (start < anchor_start or not needs_left)
            else None
        )

    return expand


def _expand_after_keyword(value_pattern: str) -> Callable[..., Span | None]:
    """Build an expander: capture group 1 of ``value_pattern`` after an anchor starting a word."""
    regex = re.compile(value_pattern, re.ASCII)

    def expand(text: str, anchor_start: int, anchor_end: int, _: int) -> Span | None:
        match = not text[anchor_start - 1 : anchor_start].isalnum() and regex.match(
            text, anchor_end
        )
        return match.span(1) if match else None

    return expand


def _has_digit_count(fewest: int, most: int, datum: str) -> bool:
    return fewest <= sum(map(str.isdigit, datum)) <= most


def _is_ip_address(datum: str) -> bool:
    octets = [octet.lstrip("0") for octet in datum.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(datum: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    if not _has_digit_count(14, 19, datum):
        return False
    reversed_digits = [int(char) for char in reversed(datum) if char.isdigit()]
    doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]]
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def _is_iban(datum: str) -> bool:
    """Validate the ISO 13616 checksum: 1 mod 97 with the first four characters moved to the end."""
    compact = datum.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _digit_pairs(*separators: str) -> list[str]:
    return ["".join(parts) for parts in product(digits, separators, digits)]


_EMAIL_LOCAL_CHARS = ascii_lowercase + digits + "._%+-"
_LABEL_SUFFIX_PATTERN = r"(?: number| no\.?)?[ :#=]{1,4}"
_IBAN_PATTERN = r"[a-z]{2}\d\d(?:[a-z\d]{11,30}|(?: [a-z\d]{4})(?: (?=[a-z]{0,3}\d)[a-z\d]{1,4}){2,7})"

# PII identifiable by its format alone.
FORMAT_PATTERNS = (
    PiiPattern(
        "email",
        ["@"],
        _expand_around_anchor(
            _EMAIL_LOCAL_CHARS, r"@[a-z0-9-]++(?:\.[a-z0-9-]++)++", needs_left=True
        ),
    ),
    PiiPattern(
        "ip",
        _digit_pairs("."),
        _expand_around_anchor(digits, r"[0-9](?:\.[0-9]++){3}"),
        _is_ip_address,
    ),
    PiiPattern(
        "card",
        _digit_pairs("", " ", "-"),
        _expand_around_anchor("", r"[0-9](?:[ -]?[0-9])++"),
        _is_card_number,
    ),
    PiiPattern(
        "phone",
        [f"+{digit}" for digit in digits],
        _expand_around_anchor("", r"\+[0-9][ ().0-9-]+[0-9]"),
        partial(_has_digit_count, 10, 15),
    ),
)

# PII identifiable only from context: a URL scheme, prefix or keyword.
CONTEXT_PATTERNS = (
    PiiPattern(
        "login",
        ["://"],
        _expand_around_anchor(
            ascii_lowercase, r"://[^\s/?#@:]++:[^\s/?#@]++@[a-z0-9.-]++"
        ),
    ),
    PiiPattern(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        _expand_after_keyword(
            rf"\.?{_LABEL_SUFFIX_PATTERN}(\(?\d[ ()./\d-]{{5,20}}\d)\b"
        ),
        partial(_has_digit_count, 7, 15),
    ),
    PiiPattern(
        "iban",
        ["iban"],
        _expand_after_keyword(rf"{_LABEL_SUFFIX_PATTERN}({_IBAN_PATTERN})\b"),
        _is_iban,
    ),
    PiiPattern(
        "account",
        ["account", "acct"],
        _expand_after_keyword(rf"{_LABEL_SUFFIX_PATTERN}(\d[\d-]{{4,22}}\d)\b"),
    ),
    PiiPattern(
        "ssn",
        ["ssn", "social security"],
        _expand_after_keyword(
            rf"{_LABEL_SUFFIX_PATTERN}((?!000|666|9)\d{{3}}-(?!00)\d\d-(?!0000)\d{{4}})\b"
        ),
    ),
    PiiPattern(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ],
        _expand_after_keyword(r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)"""),
        lambda datum: not datum.rstrip(".!?").isalpha(),
    ),
    PiiPattern(
        "access_key",
        ["akia"],
        _expand_around_anchor(ascii_lowercase + digits, r"akia[a-z0-9]++"),
        lambda datum: len(datum) == 20 and datum.startswith("akia"),
    ),
)


def find_personal_data(
    docs: DataFrame, patterns: Sequence[PiiPattern] = FORMAT_PATTERNS + CONTEXT_PATTERNS
) -> DataFrame:
    """Add ``spans``: each PII match's ``kind``, ``start`` and exclusive ``end``, in code points.

    Spans of the same kind are leftmost matches and never overlap; spans of different kinds may.
    They are sorted by start offset, then by pattern order. Text is never truncated, and null or
    empty text has no spans. Rows are scanned independently, regardless of id. An existing ``spans``
    column is overwritten and all other columns are preserved. Empty input returns no rows.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for pattern_idx, pattern in enumerate(patterns):
            for anchor in pattern.anchors:
                automaton.add_word(
                    anchor, [*automaton.get(anchor, []), (pattern_idx, len(anchor))]
                )
        automaton.make_automaton()
        lowercased = pc.ascii_lower(texts.fill_null(""))
        return pa.array(
            [_find_spans(text.as_py(), automaton, patterns) for text in lowercased],
            SPANS_TYPE,
        )

    return docs.withColumn("spans", detect_spans(make_valid_utf8("text")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with placeholders for their kind, such as ``<email>``.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                _mask_spans(text, row_spans) if row_spans else text
                for text, row_spans in rows
            ],
            pa.string(),
        )

    return docs.withColumn("text", redact_texts(make_valid_utf8("text"), "spans"))


def _find_spans(
    text: str, automaton: ahocorasick.Automaton, patterns: Sequence[PiiPattern]
) -> list[tuple]:
    scan_offsets, matches = [0] * len(patterns), []
    for last_idx, anchors in automaton.iter(text):
        for pattern_idx, length in anchors:
            pattern = patterns[pattern_idx]
            anchor_start = last_idx + 1 - length
            if anchor_start < scan_offsets[pattern_idx]:
                continue
            if span := pattern.expand(
                text, anchor_start, last_idx + 1, scan_offsets[pattern_idx]
            ):
                start, scan_offsets[pattern_idx] = span
                if pattern.is_valid(text[start : scan_offsets[pattern_idx]]):
                    matches.append((start, pattern_idx, scan_offsets[pattern_idx]))
    return [
        (patterns[pattern_idx].name, start, end)
        for start, pattern_idx, end in sorted(matches)
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += text[offset : span["start"]], f"<{span['kind']}>"
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
