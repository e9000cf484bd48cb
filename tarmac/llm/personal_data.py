r"""Find personal data: patterns propose, checksums confirm, context scores.

Kinds and their checks, in the order in which equal starts are listed:

- ``email``: a local part, ``@`` and a domain with at least one dot.
- ``ip``: four dotted numbers of at most 255.
- ``card``: 14 to 19 digits, single spaces or hyphens between them, Luhn.
- ``phone``: ``+`` and 10 to 15 digits with spaces, dots, hyphens, brackets.
- ``iban``: a country's two letters, two check digits and as many more characters
  as its IBANs have, with a remainder modulo 97 of 1. After letters without a known
  length, all of the 11 to 30 characters that follow belong to it.
- ``ssn``: three, two and four digits with hyphens, in an issued range.

Each kind matches from left to right without overlap, except that an IBAN is
looked for at every possible start; kinds may overlap each other. A span's score starts at its kind's base and rises when a context word
stands within ``CONTEXT_CHARS`` before it and after the previous match of its kind.
In a list, where only separators, "and" or "or" stand between matches, the context of
one holds for those after it. Spans below ``MIN_SCORE`` are
dropped; only ``ssn`` needs its context to reach it.

Every step is a column expression on the document's own row, so nothing is
shuffled. Offsets count code points from 0, ends exclusive. Null and empty
texts have no spans. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5
MARK = "\x01"
# What stands between the members of a list.
SEPARATORS = r"(?i)^(?:[^\p{L}\p{N}]|\b(?:and|or)\b)*+$"
RUN = 256
# Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Digits weighted 1, 2, 1, ... from the right, tens digits added, end in 0."""
    each = F.split(F.reverse(_digits(match)), "(?!^)(?!$)")
    twice = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
    )
    return F.aggregate(F.transform(each, twice), F.lit(0), lambda total, d: total + d) % 10 == 0


def _mod_97(match: Column) -> Column:
    """Country and check digits moved behind the rest, letters as 10 to 35."""
    plain = F.regexp_replace(match, " ", "")
    each = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "(?!^)(?!$)")
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97
    return F.aggregate(each, F.lit(0), step) == 1


def _iban_pattern() -> str:
    """Matches nothing but the place where an IBAN may start; group 1 is the IBAN."""
    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in IBAN_LENGTHS.items()]
    codes = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{codes})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*known, other])})(?![A-Za-z0-9])))"


def _octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]?)?(?:\.|$)){4}$")


class Kind(NamedTuple):
    name: str
    needs: str  # a text without this pattern has no such span
    pattern: str
    check: Callable[[Column], Column] | None
    score: float
    context: str
    ahead: bool = False  # the pattern looks ahead only, and its group 1 is the match


# Each pattern starts a match only where one can start, and repeats
# possessively, so a text is read once, whatever it holds.
KINDS = [
    Kind(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        0.9,
        "mail|contact|write to",
    ),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "ip|address|host|server"),
    Kind(
        "card",
        "[0-9]",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        _luhn,
        0.7,
        "card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9]",
        r"\+[0-9](?:[ ().-]*+[0-9]){9,14}+(?![ ().-]*+[0-9])",
        None,
        0.6,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _iban_pattern(),
        _mod_97,
        0.8,
        "iban|account|bank|transfer",
        ahead=True,
    ),
    Kind(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        None,
        0.3,
        "ssn|social security|tax id",
    ),
]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also inside inner lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(sizes: Column, start: Column) -> Column:
    """``start`` and the running totals after it."""
    return F.aggregate(sizes, F.array(start), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def _starts(sizes: Column) -> Column:
    """Where each piece starts. Totals run within runs of ``RUN`` pieces first,
    as one running array over many pieces would be copied at every step."""
    runs = F.transform(F.sequence(F.lit(1), F.size(sizes), F.lit(RUN)), lambda i: F.slice(sizes, i, RUN))
    totals = lambda runs: F.transform(runs, lambda r: F.aggregate(r, F.lit(0), lambda a, n: a + n))
    within = lambda r, first: F.slice(_running(r, first), F.lit(1), F.size(r))
    return _with(
        runs,
        lambda runs: _with(
            _running(totals(runs), F.lit(0)),
            lambda firsts: F.flatten(F.transform(runs, lambda r, i: within(r, F.get(firsts, i)))),
        ),
    )


def kind_spans(text: Column, kind: Kind) -> Column:
    """Spans of one kind: kind, start, end and score, in text order."""
    # Matches are set off by a mark, so the pieces alternate: between, match, between.
    marked = F.regexp_replace(F.translate(text, MARK, "\x02"), kind.pattern, f"{MARK}${int(kind.ahead)}{MARK}")
    pieces = F.split(marked, MARK, -1)

    def between(pieces: Column, i: Column) -> Column:
        """Text between match ``i`` and the one before it."""
        piece = F.get(pieces, i - 1)
        if not kind.ahead:
            return piece
        return piece.substr(F.coalesce(F.char_length(F.get(pieces, i - 2)), F.lit(0)) + 1, F.char_length(piece))

    def spans(pieces: Column, starts: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))
        return _with(near_context(pieces, places), lambda near: scored(pieces, starts, places, near))

    def near_context(pieces: Column, places: Column) -> Column:
        """``y`` for every match with a context word before it or its list."""

        def own(before: Column) -> Column:
            word = F.right(before, F.lit(CONTEXT_CHARS)).rlike(f"(?i)\\b(?:{kind.context})")
            listed = (F.char_length(before) <= CONTEXT_CHARS) & before.rlike(SEPARATORS)
            return F.when(word, "y").when(listed, "l").otherwise("n")

        each = F.array_join(F.transform(places, lambda i: _with(between(pieces, i), own)), "")
        return F.split(F.regexp_replace(each, r"(?:(?<=y)|(?!^)\G)l", "y"), "(?!^)(?!$)")

    def scored(pieces: Column, starts: Column, places: Column, near: Column) -> Column:
        matches = F.transform(
            places,
            lambda i, n: F.struct(
                F.get(pieces, i).alias("match"), F.get(starts, i).alias("start"), (F.get(near, n) == "y").alias("near")
            ),
        )
        if kind.check:
            matches = F.filter(matches, lambda m: kind.check(m["match"]))
        found = F.transform(
            matches,
            lambda m: F.struct(
                F.lit(kind.name).alias("kind"),
                m["start"].alias("start"),
                (m["start"] + F.char_length(m["match"])).alias("end"),
                F.least(F.lit(1.0), F.lit(kind.score) + F.when(m["near"], CONTEXT_BONUS).otherwise(0.0)).alias("score"),
            ),
        )
        return F.filter(found, lambda s: s["score"] >= MIN_SCORE)

    def found_in(pieces: Column) -> Column:
        # Matches found ahead are copies; the text itself follows in the next piece.
        sizes = F.transform(pieces, lambda p, i: F.when((i % 2 == 1) & F.lit(kind.ahead), 0).otherwise(F.char_length(p)))
        return F.when(F.size(pieces) > 1, _with(sizes, lambda n: _with(_starts(n), lambda at: spans(pieces, at)))).otherwise(none)

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.needs), _with(pieces, found_in)).otherwise(none)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start, end and score of every span,
    ordered by start, then by kind as listed above."""
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", *[kind_spans(text, kind).alias(kind.name) for kind in KINDS])
    # Kinds are joined in their order and sorted by start; equal starts keep that order.
    order = F.array(*[F.lit(kind.name) for kind in KINDS])
    spans = F.transform(
        F.array_sort(
            F.transform(
                F.concat(*[kind.name for kind in KINDS]),
                lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("place"), s.alias("span")),
            )
        ),
        lambda s: s["span"],
    )
    return found.select("doc_id", spans.alias("spans"))
