"""Secrets in texts: known key formats, and strings too random to be words.

Known formats (assignments to a password or token, access keys, long hexadecimal
strings) are found by pattern. Other secrets betray themselves by randomness: over
each long unbroken string a window slides, and the Shannon entropy of the window's
characters, within the alphabet of the string's class, is kept up to date from
counts as one character enters and one leaves. A string is reported when its most
random window reaches the class's threshold and no allow-list pattern explains it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.text import let, regex_spans, span_list

WINDOW = 20


@dataclass(frozen=True)
class Alphabet:
    """A character class: which strings belong to it, and the entropy that marks a
    window of them as random, in bits."""

    kind: str
    members: str
    characters: str
    bits: float


# The first class whose pattern fits a string decides.
ALPHABETS = (
    Alphabet("random_hex", "^[0-9A-Fa-f]+$", "0123456789abcdefABCDEF", 3.0),
    Alphabet(
        "random_token",
        "[A-Za-z]",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
        3.8,
    ),
)

# Two or more words joined as in paths and identifiers: by separators or by capitals. A word
# may end in a short number, and numbers such as years may stand between separators. Random
# letters hardly ever keep to its rules on capitals, or go without five consonants in a row.
_WORD = "(?:[A-Z]?[a-z]++|[A-Z]++(?![a-z]))[0-9]{0,2}+(?![0-9])"
_IDENTIFIER = (
    "^(?!(?i:.*[b-df-hj-np-tv-xz]{5}))"
    f"[/_-]*+{_WORD}(?:[/_-]++(?:{_WORD}|[0-9]{{1,4}}+(?![0-9A-Za-z]))"
    "|[A-Z][a-z]{2,}+[0-9]{0,2}+)++[/_-]*+$"
)

# Strings that look random but are no secrets: placeholders, plain numbers, UUIDs, names.
ALLOWED = (
    "(?i)example|sample|placeholder|changeme|dummy",
    "^[0-9]+$",
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    _IDENTIFIER,
)

# An unbroken string of at least one window.
_CANDIDATE = r"(?<![A-Za-z0-9+/_-])" + f"[A-Za-z0-9+/_-]{{{WINDOW},}}+"

_ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+"""
    r"([A-Za-z0-9+/_.=-]++)"
)
# Known formats with their patterns, in reporting order. Runs of the characters are
# matched whole, so a minimum length in the pattern equals a check of each run.
_FORMATS = (("assign", _ASSIGN), ("access", "AKIA[A-Z0-9]{16,}+"), ("hex", "[0-9a-f]{24,}+"))
BASE_KINDS = tuple(kind for kind, _ in _FORMATS)
MIN_ASSIGNED = 6


def window_entropy(string: Column, characters: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` consecutive characters.

    With c_k copies of character k in the window, the entropy is
    log2(window) - sum(c_k * log2(c_k)) / window. Only the counts of the entering and
    the leaving character change at a step, so the sum is updated from those two.
    Characters outside ``characters`` count as one further character. Null for
    strings shorter than the window.
    """
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))
    start = F.struct(
        F.array_repeat(F.lit(0), len(characters) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("least"),
    )

    def slide(places: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            enters = F.get(places, at)
            leaves = F.coalesce(F.get(places, at - window), F.lit(-1))
            n_in, n_out = F.get(state["counts"], enters), F.get(state["counts"], leaves)
            changed = (
                F.get(weights, n_in + 1)
                - F.get(weights, n_in)
                - F.coalesce(F.get(weights, n_out) - F.get(weights, n_out - 1), F.lit(0.0))
            )
            total = state["total"] + F.when(enters == leaves, 0.0).otherwise(changed)
            counts = F.when(enters == leaves, state["counts"]).otherwise(
                F.transform(
                    state["counts"],
                    lambda n, k: n + (k == enters).cast("int") - (k == leaves).cast("int"),
                )
            )
            least = F.when(at >= window - 1, F.least(state["least"], total)).otherwise(
                state["least"]
            )
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(places) - 1),
            start,
            step,
            lambda state: math.log2(window) - state["least"] / window,
        )

    places = F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(characters)))
    return F.when(F.length(string) >= window, let(places, slide))


def _span(s: Column, rank: Column, kind: Column, entropy: Column) -> Column:
    return F.struct(
        s["start"].alias("start"),
        rank.alias("rank"),
        kind.alias("kind"),
        s["end"].alias("end"),
        s["found"].alias("found"),
        entropy.cast("double").alias("entropy"),
    )


def _format_spans(text: Column, rank: int) -> Column:
    kind, pattern = _FORMATS[rank]
    spans = regex_spans(text, pattern)
    if kind == "assign":
        spans = F.filter(
            spans, lambda s: F.length(F.regexp_extract(s["found"], _ASSIGN, 1)) >= MIN_ASSIGNED
        )
    return F.transform(spans, lambda s: _span(s, F.lit(rank), F.lit(kind), F.lit(None)))


def _random_spans(text: Column) -> Column:
    """Strings whose most random window reaches the threshold of their class."""
    allowed = "|".join(f"(?:{pattern})" for pattern in ALLOWED)

    def by_class(found: Column, value) -> Column:
        first, second = ALPHABETS
        return F.when(found.rlike(first.members), value(first)).when(
            found.rlike(second.members), value(second)
        )

    strings = F.filter(regex_spans(text, _CANDIDATE), lambda s: ~s["found"].rlike(allowed))
    measured = F.transform(
        strings,
        lambda s: _span(
            s,
            by_class(s["found"], lambda a: F.lit(len(_FORMATS) + ALPHABETS.index(a))),
            by_class(s["found"], lambda a: F.lit(a.kind)),
            by_class(s["found"], lambda a: window_entropy(s["found"], a.characters)),
        ),
    )
    return F.filter(
        measured, lambda s: s["entropy"] >= by_class(s["found"], lambda a: F.lit(a.bits))
    )


def secret_spans(text: Column) -> Column:
    """All secrets in a text, by start, then by kind: known formats, then random strings.

    An array of (start, rank, kind, end, found, entropy) with code-point offsets, the
    end exclusive; ``rank`` is the kind's place in that order and ``entropy`` is null
    for known formats. A string may be found both by format and by randomness. Null
    and empty texts give an empty array.
    """
    known = [_format_spans(text, rank) for rank in range(len(_FORMATS))]
    return F.array_sort(F.concat(*known, _random_spans(text)))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and its spans.

    Other columns are not carried, whatever their names; repeated rows and null
    keys each give their own row.
    """
    return docs.select(F.col(key), secret_spans(F.col(text)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: spans found per known format, their digest, and all spans as text."""
    spans = F.col("spans")

    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_secrets(docs).select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
