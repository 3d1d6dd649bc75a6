"""Line-by-line cleaning of texts, with column functions only.

Each line is judged on its own: prose ends in a sentence mark, menus and
boilerplate do not belong.  Failing lines are removed, and a document that
loses too much of its text that way is rejected.  Counts over the whole text
(repeated lines, repeated passages, signs) reject documents before that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.rows import free_name, once

#: ASCII white space; everything else belongs to a word.
SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SIGNS = "[#*$%&|<>]+"

#: Marks that end a sentence, with closing quotes or brackets after them.
SENTENCE_END = r"""[.!?:;…。！？।؟۔]["'”’»)\]]*\s*$"""
#: Menus: items set apart by dividers, or a line that starts with a usual menu word.
DIVIDERS = r"(\s[|›»·•]\s.*){2}"
MENU = r"(?i)^\s*(home|menu|login|log in|sign in|sign up|search|next|previous|back to top|read more|share|skip to content|startseite|accueil|inicio)\b"
#: Phrases of notices that sites put around their texts.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookies?|privacy policy|terms of (use|service)|enable javascript|lorem ipsum"
    r"|subscribe to|unsubscribe|follow us|powered by|alle rechte vorbehalten|tous droits réservés|todos los derechos)\b"
)


def words_of(text: Column) -> Column:
    """All words of a text, split at ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def repeated_words(words: Column, window: int = 5) -> Column:
    """How many words lie in windows of ``window`` words that the array has twice or more."""

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - window)
        return F.when(F.size(w) > window, F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])))

    def starts(keyed: Column) -> Column:
        """Where windows start that equal a neighbour in the sorted array."""
        key = lambda i: F.get(keyed, i)["key"]
        same = F.filter(keyed, lambda x, i: x["key"].eqNullSafe(key(i + 1)) | x["key"].eqNullSafe(key(i - 1)))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(keys: Column) -> Column:
        keyed = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        # Each window adds the words that the one before it lacks.
        total = F.aggregate(
            once(keyed, starts),
            F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
            lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(window), at - sum_["last"])).alias("n"), at.alias("last")),
            lambda sum_: sum_["n"],
        )
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), total).otherwise(0)

    return F.coalesce(once(once(words, hashes), covered), F.lit(0))


def line_fails(line: Column, words: Column, short_line: int = 10) -> Column:
    """Whether a line of so many words is a fragment without a sentence end, a menu, boilerplate or mostly signs.

    A line of ``short_line`` words or more needs no sentence end.
    """
    return (
        (~line.rlike(SENTENCE_END) & (words < short_line))
        | line.rlike(DIVIDERS)
        | (line.rlike(MENU) & (words <= 6))
        | (line.rlike(BOILERPLATE) & (words <= 25))
        | (F.regexp_count(line, F.lit(SIGNS)) * 5 > words)
    )


def clean_lines(
    docs: DataFrame, text_col: str = "text", least_words: int = 10, most_repeated: int = 20, most_lost: int = 50
) -> DataFrame:
    """``docs`` with counts over each whole text, the cleaned text and the verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    equal to an earlier one), ``n_repeat_words`` (see ``repeated_words``),
    ``base_failed`` (fewer than ``least_words`` words, or over ``most_repeated``
    percent of them repeated), ``clean_text`` (lines that pass) and ``kept``
    (neither failed nor over ``most_lost`` percent of the word characters
    removed).  Null counts as empty and fails.  Columns that ``docs`` has under
    these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole, words, lines = (free_name(docs, n) for n in ("_text", "_words", "_lines"))
    has_word = lambda line: F.btrim(line, F.lit(SPACE)) != ""
    solid = lambda column: F.length(F.regexp_replace(column, SPACES, ""))
    passing = F.filter(
        F.transform(lines, lambda line: F.struct(line.alias("line"), F.size(words_of(line)).alias("words"))),
        lambda x: ~line_fails(x["line"], x["words"]),
    )
    steps = [
        {whole: text},
        {words: words_of(F.col(whole)), lines: F.filter(F.split(whole, "\n"), has_word)},
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": solid(F.col(whole)).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.regexp_replace(whole, SIGNS, ""))).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "n_repeat_words": repeated_words(F.col(words)).cast("long"),
            "clean_text": F.array_join(F.transform(passing, lambda x: x["line"]), "\n"),
        },
        {"base_failed": (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))},
        {"kept": ~F.col("base_failed") & (100 * solid(F.col("clean_text")) >= (100 - most_lost) * F.col("word_chars"))},
    ]
    return reduce(DataFrame.withColumns, steps, docs).drop(whole, words, lines)
