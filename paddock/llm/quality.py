"""Quality rules for documents, as built-in Spark expressions only.

Two rules look at repetition and length. The third compares how a document is made up (kinds of
characters, and common words of several languages) with how the corpus's documents of each
language are made up on average, by the Jensen-Shannon distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.expressions import let, words_of
from paddock.llm.tables import stored

# Very common words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with",
    "le", "les", "des", "et", "un", "une", "du", "est", "que", "pour",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht",
    "el", "los", "las", "y", "en", "por", "con", "para", "no", "de", "la",
]
LANGUAGES = ["en", "fr", "de", "es"]


def repeated_words(words: Column, width: int = 8) -> Column:
    """Words inside windows of ``width`` words that stand in ``words`` twice or more.

    Windows are compared by 64-bit hashes. Equal ones become neighbours when sorted, and the
    words that their places cover are counted once.
    """
    def windows(h: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(h) - width),
                             lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
        return F.when(F.size(h) > width, hashed).otherwise(F.array().cast("array<long>"))

    hashes = let(F.transform(words, lambda w: F.xxhash64(w)), windows)

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(s, lambda e, i: (
            (e["h"] == F.get(s, i - 1)["h"]) | (e["h"] == F.get(s, i + 1)["h"]))))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda at, i: F.coalesce(
            F.least(F.lit(width), F.get(s, i + 1) - at), F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
               .otherwise(covered(h)))


def _count(text: Column, kind: str) -> Column:
    """Characters of ``text`` in the character class ``kind``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{kind}]+", ""))


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(
        F.aggregate(c, F.lit(0.0), lambda total, x: total + x),
        lambda total: F.transform(c, lambda x: x / F.greatest(total, F.lit(1.0)))))


def _common(words: Column) -> Column:
    """How often each common word stands in ``words``, and the number of other words."""
    lowered = F.transform(words, lambda w: F.lower(w))
    return let(F.filter(lowered, lambda w: w.isin(COMMON_WORDS)), lambda c: F.concat(
        F.transform(F.array(*map(F.lit, COMMON_WORDS)),
                    lambda w: F.size(c) - F.size(F.array_remove(c, w))),
        F.array(F.size(words) - F.size(c))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        term = lambda a: F.when(a > 0, a * F.log2(2 * a / (x + y))).otherwise(0.0)
        return (term(x) + term(y)) / 2

    total = F.aggregate(F.zip_with(p, q, part), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(total, F.lit(0.0)))


def measure(documents: DataFrame, carry: list[str]) -> DataFrame:
    """The counts behind the rules for each row of ``documents``, written once.

    ``row`` is a struct of the columns named in ``carry``. ``kinds`` holds shares of the shown
    characters: capitals, digits, punctuation, symbols and the rest, which is mostly small
    letters. ``common`` holds shares of the words: each common word and the rest.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.struct(*carry).alias("row"), "lang", text.alias("text"),
                            words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = rows.select(
        "row", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(F.col("text"), "#*$%&|<>").cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        _count(F.col("text"), r"\p{Lu}").alias("capitals"),
        _count(F.col("text"), "0-9").alias("digits"),
        _count(F.col("text"), r".,;:?'\"()\-").alias("marks"), _common(F.col("words")).alias("common"))
    named = [F.col(c) for c in ("capitals", "digits", "marks", "n_symbols")]
    kinds = F.array(*named, F.col("word_chars") - sum(named[1:], named[0]))
    return stored(counts.select(
        "row", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _shares(kinds).alias("kinds"), _shares(F.col("common")).alias("common")), "quality")


def language_references(measured: DataFrame, least_words: int = 50) -> DataFrame:
    """One row: the mean shares of each language's documents of at least ``least_words`` words.

    ``references`` is an array with one struct (``kinds``, ``common``) per language found.
    """
    mean = lambda c, n: F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(c)
    return (measured.where(F.col("lang").isin(LANGUAGES) & (F.col("n_words") >= least_words))
            .groupBy("lang").agg(mean("kinds", 5), mean("common", len(COMMON_WORDS) + 1))
            .agg(F.collect_list(F.struct("kinds", "common")).alias("references")))


def judge(documents: DataFrame, carry: list[str], most_kinds: float = 0.22,
          most_common: float = 0.27, least_words: int = 50) -> DataFrame:
    """``row``, a struct of the columns ``carry``, and ``quality`` for each row of ``documents``.

    Needs the columns ``text`` and ``lang``. ``quality`` holds ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or more
    than 30 % of them in repeated windows), the distances to the nearest language reference, and
    ``kept``. A document fails on a distance above ``most_kinds`` or ``most_common``; the latter,
    whose counts are noisy in short texts, needs ``least_words`` words. Null and empty texts have
    no words and fail. Where no document is in a known language there is no reference, and only
    length and repetition decide.
    """
    measured = measure(documents, carry)
    judged = measured.withColumn(
        "references", language_references(measured, least_words).scalar())
    nearest = lambda field: let(F.col(field), lambda own: F.array_min(
        F.transform("references", lambda r: distance(own, r[field]))))
    judged = judged.withColumns({
        "base_failed": (F.col("n_words") < 20)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "kinds_distance": nearest("kinds"), "common_distance": nearest("common")})
    strange = (F.col("kinds_distance") > most_kinds) | (
        (F.col("common_distance") > most_common) & (F.col("n_words") >= least_words))
    return judged.select("row", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kinds_distance", "common_distance",
        (~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).alias("kept"))
        .alias("quality"))
