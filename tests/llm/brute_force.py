"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def tokenize(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles_of(text: str | None) -> set[tuple]:
    words = tokenize(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def near_duplicate_groups(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles = {doc_id: shingles_of(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b]) if group[a] != group[b] else 0
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((group[a], group[b]))
            group = {
                doc_id: low if label == high else label
                for doc_id, label in group.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), group[doc_id], group[doc_id] == doc_id)
        for doc_id in shingles
    ]


def repeated_spans(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    """Return each text's duplicate spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + window] for data in encoded for n in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for n in range(len(data) - window + 1):
            if counts[data[n : n + window]] > 1:
                mask[n : n + window] = b"\1" * window
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets, budget = {}, sum(sizes.values())
    while weights:
        shares = {
            s: Fraction(budget * w, sum(weights.values())) for s, w in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {source: float(share) for source, share in shares.items()}
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def _digits(candidate: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", candidate)]


def _passes_luhn(candidate: str) -> bool:
    scaled = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(_digits(candidate)))
    ]
    return sum(value - 9 * (value > 9) for value in scaled) % 10 == 0


PII_FORMAT_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(float, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 14 <= len(_digits(card)) <= 19 and _passes_luhn(card),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 10 <= len(_digits(phone)) <= 15,
    ),
}


def find_pii_spans(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in PII_FORMAT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span["start"])
