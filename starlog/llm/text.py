"""Column expressions over whole texts: words, regular-expression spans, prefix sums.

All of them are built from Spark's own functions, so a text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space; everything between two of these characters is one word.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Prefix sums append to an array, which copies it, so they run in blocks of this
# many values and then over the blocks' totals.
_BLOCK = 512

# Longest stretch that may part two members of a list.
_LIST_GAP = 40

# What may part them: white space, punctuation, "and", "or", and numbering such as "2.".
_LIST_SEPARATOR = r"^(?:[\s\p{P}\p{S}]++|(?i:and|or)\b|[0-9]{1,3}[.):])*+$"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda is otherwise computed again for every
    element the lambda visits.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def whole(text: Column) -> Column:
    """The text itself, or an empty text for null."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; none for null or blank texts."""
    return F.array_remove(F.split(whole(text), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def _prefixes(values: Column) -> Column:
    """0 followed by the sum of the first 1, 2, ... values."""
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("long")),
        lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """For each value of a non-empty integer array, the sum up to and including it."""

    def over_blocks(v: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int")),
            lambda b: _prefixes(F.slice(v, b * _BLOCK + 1, F.lit(_BLOCK))),
        )
        return let(blocks, add_offsets)

    def add_offsets(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda p: F.element_at(p, -1))
        return let(
            _prefixes(totals),
            lambda before: F.flatten(
                F.transform(
                    blocks,
                    lambda p, b: F.transform(
                        F.slice(p, F.lit(2), F.size(p) - 1), lambda s: s + F.get(before, b)
                    ),
                )
            ),
        )

    return let(values, over_blocks)


def pieces(text: Column) -> Column:
    """The text in pieces of equal length, for ``cut``."""
    return F.regexp_extract_all(whole(text), F.lit(f"(?s).{{1,{_BLOCK}}}+"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive, at most one piece apart) of a text in
    pieces. The time does not depend on where in the text they lie."""
    first = F.floor(start / _BLOCK).cast("int")
    two = F.concat(*(F.coalesce(F.get(parts, first + i), F.lit("")) for i in range(2)))
    return F.substring(two, (start - first * _BLOCK + 1).cast("int"), (end - start).cast("int"))


def regex_spans(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match of ``pattern`` in the whole text.

    Returns an array of (start, end, found, listed): code-point offsets with the end
    exclusive, the matched text, and whether it continues a list, that is, only a
    separator parts it from the previous match. The pattern must not match an empty
    string. Null texts have no matches.

    Spark can return all matches but not their offsets. Splitting by the same
    pattern gives the stretches between them, and the running sum of both lengths
    gives the offsets.
    """

    def locate(found: Column) -> Column:
        return let(F.split(whole(text), pattern, -1), lambda gaps: place(found, gaps))

    def place(found: Column, gaps: Column) -> Column:
        lengths = F.transform(
            found, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long")
        )
        return let(
            running_sums(lengths),
            lambda ends: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    m.alias("found"),
                    continues_list(F.get(gaps, i), i).alias("listed"),
                ),
            ),
        )

    def continues_list(gap: Column, i: Column) -> Column:
        return (i > 0) & (F.length(gap) <= _LIST_GAP) & gap.rlike(_LIST_SEPARATOR)

    none = F.array().cast("array<struct<start:bigint,end:bigint,found:string,listed:boolean>>")
    return let(
        F.regexp_extract_all(whole(text), F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(locate(found)),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order given."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
