"""Personal data in texts: patterns propose, checksums confirm, context decides.

Every kind has a pattern that proposes spans and a check that confirms them (part
ranges, digit counts, the Luhn and mod-97 checksums). A confirmed span starts from
its kind's score and gains ``CONTEXT_BONUS`` when a word that usually announces
such data stands shortly before or after it, or before or after the list it belongs
to. Spans scoring at least ``THRESHOLD`` are
reported: e-mail and IP addresses, card, phone and bank account numbers reach it on
their checks alone, number formats that also occur in harmless text only with
context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.text import cut, let, pieces, regex_spans, running_sums, span_list

THRESHOLD = 0.5
CONTEXT_BONUS = 0.3

# Characters before and after a span or list in which context words count.
CONTEXT = 40

_LOCAL = "[A-Za-z0-9._%+-]"
_UP_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
_BASE_36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.when(
        F.length(digits).between(16, 19), F.call_function("luhn_check", digits)
    ).otherwise(False)


def _is_account(found: Column) -> Column:
    """The mod-97 check: country and check digits moved to the end, letters as 10 to 35."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.position(char, F.lit(_BASE_36)) - 1
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _account_in(found: Column) -> Column:
    """The longest valid number at the start of the match, which may go on into the words
    behind it; null if there is none."""
    groups = F.split(found, " ")
    starts = F.transform(
        F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " ")
    )
    return F.get(F.filter(starts, lambda s: (F.length(s) >= 15) & _is_account(s)), 0)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it looks, what confirms and what announces it.

    ``within`` cuts the actual data out of a match, from its start on.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    within: Callable[[Column], Column] | None = None


# Repeats are possessive and runs are entered only at their start or where the last
# match ended. Neither changes what matches; both keep the search linear and free of
# deep recursion on very long runs of letters or digits.
KINDS = (
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True),
        0.6,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda found: found.rlike(rf"^{_UP_TO_255}(?:\.{_UP_TO_255}){{3}}$"),
        0.5,
        "ip|host|server|address",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.6, "card|visa|credit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(8, 15),
        0.5,
        "phone|call|tel|mobile|fax",
    ),
    Kind(
        "account",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda found: _account_in(found).isNotNull(),
        0.6,
        "iban|account|bank",
        _account_in,
    ),
    Kind(
        "social",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: ~found.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|taxpayer",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9-])",
        lambda found: F.lit(True),
        0.3,
        "phone|call|tel|mobile|fax",
    ),
)

# Kinds whose spans are always reported once their check holds.
BASE_KINDS = ("email", "ip", "card", "phone")


def _announced(text: Column, spans: Column, context: str) -> Column:
    """For each list of spans, in order, whether a context word stands near it.

    A span outside any list is a list of one.
    """
    starts = F.filter(spans, lambda s: ~s["listed"])
    ends = F.filter(spans, lambda s, i: ~F.coalesce(F.get(spans, i + 1)["listed"], F.lit(False)))

    def near(parts: Column, start: Column, end: Column) -> Column:
        # The text is moved by a leading blank, and one more character is taken before
        # the span, so that a word cut by the window's edge does not pass for a shorter one.
        before = cut(parts, F.greatest(start - CONTEXT, F.lit(0)), start + 1)
        after = cut(parts, end + 1, end + 1 + CONTEXT)
        return F.lower(F.concat(before, F.lit("0"), after)).rlike(rf"(?s).\b(?:{context})")

    return let(
        pieces(F.concat(F.lit(" "), text)),
        lambda parts: let(
            ends,
            lambda last: F.transform(
                starts, lambda s, i: near(parts, s["start"], F.get(last, i)["end"])
            ),
        ),
    )


def _spans_of(text: Column, kind: Kind) -> Column:
    def score(spans: Column) -> Column:
        lists = running_sums(F.transform(spans, lambda s: (~s["listed"]).cast("long")))
        return let(
            F.struct(lists.alias("lists"), _announced(text, spans, kind.context).alias("announced")),
            lambda found: F.transform(
                spans,
                lambda s, i: F.struct(
                    F.lit(kind.name).alias("kind"),
                    s["start"].alias("start"),
                    s["end"].alias("end"),
                    s["found"].alias("found"),
                    F.when(
                        F.get(found["announced"], (F.get(found["lists"], i) - 1).cast("int")),
                        kind.score + CONTEXT_BONUS,
                    )
                    .otherwise(kind.score)
                    .alias("score"),
                ),
            ),
        )

    none = F.array().cast(
        "array<struct<kind:string,start:bigint,end:bigint,found:string,score:double>>"
    )
    def shorten(s: Column) -> Column:
        return let(
            kind.within(s["found"]),
            lambda found: F.struct(
                s["kind"].alias("kind"),
                s["start"].alias("start"),
                (s["start"] + F.length(found)).alias("end"),
                found.alias("found"),
                s["score"].alias("score"),
            ),
        )

    reported = let(
        regex_spans(text, kind.pattern),
        lambda spans: F.when(
            F.exists(spans, lambda s: kind.confirm(s["found"])),
            F.filter(
                score(spans), lambda s: (s["score"] >= THRESHOLD) & kind.confirm(s["found"])
            ),
        ).otherwise(none),
    )
    return F.transform(reported, shorten) if kind.within else reported


def personal_data_spans(text: Column) -> Column:
    """All personal data in a text, by kind in the order of ``KINDS``, then by start.

    An array of (kind, start, end, found, score) with code-point offsets, the end
    exclusive. Kinds are searched independently, so spans of different kinds may
    overlap. Null and empty texts give an empty array.
    """
    return F.concat(*(_spans_of(text, kind) for kind in KINDS))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and its spans.

    Other columns are not carried, whatever their names; repeated rows and null
    keys each give their own row.
    """
    return docs.select(F.col(key), personal_data_spans(F.col(text)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans found per base kind, their digest, and all spans as text."""
    found = find_personal_data(docs)
    spans = F.col("spans")

    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(spans).alias("spans"),
    )
