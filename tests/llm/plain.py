"""Plain Python versions of the corpus operators, for comparison."""

from __future__ import annotations

import hashlib
import re

WHITE_SPACE = " \t\n\x0b\f\r"


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Base spans, each pattern tried from left to right without overlap."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    order = list(kinds)
    found = [
        (kind, m.start(), m.end())
        for kind, (pattern, good) in kinds.items()
        for m in re.finditer(pattern, text or "")
        if good(m[0])
    ]
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def kept_lines(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    """Lines before, lines dropped and kept text of every document."""
    key = lambda line: ascii_lower(line.strip(WHITE_SPACE))
    holders: dict[str, set[int]] = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    found = words(text)
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def near_duplicates(texts: dict[int, str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    """Set size and component of every document, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    holders: dict[tuple[str, ...], list[int]] = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()
