"""Rules of thumb for text quality, compiled from a table of thresholds.

Each rule bounds one measure of a text: its length, the share of symbols, of common
function words, of repeated lines and of repeated passages. The whole table becomes
a single projection of Spark functions over the document.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlog.llm.text import NOT_SPACE, let, whole, words

# Words repeated within a text count when a window of this many words recurs.
WINDOW = 8

# Rules of this script hold for texts in which at least half of the words are written in it.
LATIN = "latin"

# Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it was for on are as with be at by this have from "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine "
    "de la le et les des en un du une que est pour qui dans par sur au "
    "el los del las con no para al lo como más o su se y a"
).split()


@dataclass(frozen=True)
class Rule:
    """The measure may not lie under ``least`` or over ``most``; None is no bound. A rule with
    a ``script`` holds for texts in that script only."""

    measure: str
    least: float | None = None
    most: float | None = None
    script: str | None = None


RULES = (
    Rule("n_words", least=20),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.04, script=LATIN),
    Rule("shout_ratio", most=0.3),
    Rule("echo_ratio", most=0.2),
    Rule("dup_line_ratio", most=0.5),
    Rule("repeat_word_ratio", most=0.3),
)


def _repeated_words(text_words: Column) -> Column:
    """How many words stand in a window of ``WINDOW`` words found twice or more."""

    def by_window(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))),
        )
        return let(windows, lambda w: F.when(_all_differ(w), 0).otherwise(recurring(w)))

    def recurring(windows: Column) -> Column:
        ordered = F.sort_array(
            F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        )
        return let(ordered, lambda o: let(starts(o), covered))

    def starts(ordered: Column) -> Column:
        """Where a window begins that equals its neighbour in hash order."""
        twice = F.filter(
            ordered,
            lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
            | F.coalesce(w["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        """Words under windows with these starts, each word once."""
        return F.aggregate(
            F.transform(
                at, lambda a, i: F.least(F.lit(WINDOW), F.get(at, i + 1) - a)
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    return F.when(F.size(text_words) <= WINDOW, 0).otherwise(
        let(F.transform(text_words, lambda w: F.xxhash64(w)), by_window)
    )


def _is_shouted(word: Column) -> Column:
    """No small letters. Words of scripts without capitals are never shouted."""
    return (word == F.upper(word)) & ((word != F.lower(word)) | (word < "\u0080"))


def _is_latin(word: Column) -> Column:
    """Whether the first character is a Latin letter, by comparing the word in code-point order."""
    ranges = (("A", "["), ("a", "{"), ("\u00c0", "\u0250"))
    return reduce(or_, ((word >= first) & (word < beyond) for first, beyond in ranges))


def _all_differ(values: Column) -> Column:
    return F.size(F.array_distinct(values)) == F.size(values)


def text_measures(text: Column) -> Column:
    """Counts over the whole text as one struct; a null text counts as empty.

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines, lines with
    a word that equal an earlier line; n_repeat_words, words in 8-word windows that
    occur twice or more; n_stop_words; n_shouts, words with capitals but without
    small letters, and ASCII ones without any letter; n_echoes, words equal to the word before;
    n_lines; n_latin, words that begin with a Latin letter.
    """

    def over(text_words: Column) -> Column:
        lines = F.filter(F.split(whole(text), "\n"), lambda line: line.rlike(NOT_SPACE))
        return F.struct(
            F.size(text_words).cast("long").alias("n_words"),
            F.length(F.array_join(text_words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole(text), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
            .cast("long")
            .alias("n_dup_lines"),
            _repeated_words(text_words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(text_words, lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            F.size(F.filter(text_words, _is_shouted)).alias("n_shouts"),
            F.size(F.filter(text_words, lambda w, i: w == F.get(text_words, i - 1))).alias(
                "n_echoes"
            ),
            F.size(F.split(whole(text), "\n")).alias("n_lines"),
            F.size(F.filter(text_words, _is_latin)).alias("n_latin"),
        )

    return let(words(text), over)


def _ratios(m: Column) -> dict[str, Column]:
    """The measures that rules bound, from the counts; ratios of empty texts are 0."""

    def share(part: str, total: str) -> Column:
        return F.when(m[total] > 0, m[part] / m[total]).otherwise(0.0)

    return {
        "n_words": m["n_words"],
        "mean_word_length": share("word_chars", "n_words"),
        "symbol_ratio": share("n_symbols", "n_words"),
        "stop_word_ratio": share("n_stop_words", "n_words"),
        "shout_ratio": share("n_shouts", "n_words"),
        "echo_ratio": share("n_echoes", "n_words"),
        "dup_line_ratio": share("n_dup_lines", "n_lines"),
        "repeat_word_ratio": share("n_repeat_words", "n_words"),
    }


def broken_rules(measures: Column, rules: Iterable[Rule] = RULES) -> Column:
    """Names of the measures outside their bounds, in the order of the table."""
    ratios = _ratios(measures)
    broken = []
    for rule in rules:
        value = ratios[rule.measure]
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        if rule.script == LATIN:
            outside = outside & (2 * measures["n_latin"] >= measures["n_words"])
        broken.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*broken))


def judge_quality(
    docs: DataFrame, rules: Iterable[Rule] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its key, its measures and the rules it breaks.

    Other columns are not carried, whatever their names; repeated rows and null
    keys each give their own row. Null and blank texts have no words and break the
    length rule.
    """
    measured = docs.select(F.col(key), text_measures(F.col(text)).alias("measures"))
    return measured.withColumn("broken", broken_rules(F.col("measures"), rules))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: the counts, the minimum standard and the verdict of all rules.

    ``base_failed`` marks texts under 20 words or with over 30 percent of their words
    in repeated passages; they are never kept.
    """
    m = F.col("measures")
    failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    return judge_quality(docs).select(
        "doc_id",
        *(
            m[name].alias(name)
            for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        ),
        failed.alias("base_failed"),
        (~failed & (F.size("broken") == 0)).alias("kept"),
        F.array_join("broken", ",").alias("broken_rules"),
    )
