"""Finding and masking secrets in texts, as built-in Spark expressions only.

Three patterns find secrets by their form. The fourth search takes every long unbroken string that
mixes letters and digits, slides a window over it and flags it where the window's Shannon entropy
is as high as random characters of its kind give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.expressions import let

ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]\x20*[\x22']?)"
          r"([A-Za-z0-9+/_.=-]+)")
# The runs that [A-Z0-9]+ and [0-9a-f]+ match, asking for the least length at once.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
# Least entropy in bits over a window, by the characters that a string is made of. Random
# strings average about 3.5, 3.9 and 4.1 bits over 20 characters.
CLASS_ENTROPY = [(r"^[0-9a-fA-F]+$", 3.0), (r"^([a-z0-9_-]+|[A-Z0-9_-]+)$", 3.6), (r"", 3.8)]
# Strings that look random but are public: examples, alphabets, UUIDs and dated names.
ALLOWED = (r"(?i)example|placeholder|changeme|x{6}|0123456789|123456789|abcdefgh|"
           r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|(19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]")


def window_entropy(string: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``width``-character window.

    Only the first window's characters are all counted. Each step takes one character out and one
    in, and adjusts the sum of c*log2(c) by those two counts. Shorter strings give 0.
    """
    term = lambda c: F.when(c > 0, c * F.log2(c.cast("double"))).otherwise(0.0)
    count = lambda s, x: F.length(s) - F.length(F.replace(s, x, F.lit("")))
    first = let(F.substring(string, 1, width), lambda w: F.aggregate(
        F.array_distinct(F.split(w, "")), F.lit(0.0), lambda s, x: s + term(count(w, x))))

    def slide(state: Column, at: Column) -> Column:
        stay = F.substring(string, at + 1, F.lit(width - 1))
        out = count(stay, F.substring(string, at, F.lit(1)))
        into = count(stay, F.substring(string, at + width, F.lit(1)))
        total = state["sum"] + term(out) - term(out + 1) + term(into + 1) - term(into)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(string) > width, F.sequence(F.lit(1), F.length(string) - width)
                   ).otherwise(F.array().cast("array<int>"))
    least = let(first, lambda s: F.aggregate(
        steps, F.struct(s.alias("sum"), s.alias("least")), slide, lambda state: state["least"]))
    return F.when(F.length(string) >= width, F.log2(F.lit(float(width))) - least / width
                  ).otherwise(0.0)


def _reaches(string: Column, bits: Column) -> Column:
    """Whether any window of ``string`` has an entropy of ``bits`` or more.

    The string is cut into short pieces that overlap by a window less one character, so each window
    lies in one of them, and the search ends at the first that reaches ``bits``. Pieces with too
    few different characters are passed over.
    """
    pieces = F.regexp_extract_all(
        string, F.lit(rf"(?s)(?=(.{{1,{2 * WINDOW - 1}}})).{{1,{WINDOW}}}"), F.lit(1))
    kinds = lambda piece: F.size(F.array_distinct(F.split(piece, "")))
    return F.exists(pieces, lambda piece: F.when(
        F.log2(kinds(piece).cast("double")) >= bits, window_entropy(piece) >= bits).otherwise(False))


def _random(string: Column) -> Column:
    needed = F.lit(CLASS_ENTROPY[-1][1])
    for pattern, bits in reversed(CLASS_ENTROPY[:-1]):
        needed = F.when(string.rlike(pattern), bits).otherwise(needed)
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    return F.when(mixed & ~string.rlike(ALLOWED), let(needed, lambda bits: _reaches(string, bits))
                  ).otherwise(False)


def _matches(text: Column, kind: int, pattern: str, keep) -> Column:
    """Structs ``start, kind, end`` (code points, end exclusive) of the matches that ``keep``.

    The pieces between matches and the matches themselves add up to the places.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def placed(gaps: Column, found: Column) -> Column:
        begin = lambda state, i: state["at"] + F.length(F.get(gaps, i))

        def step(state: Column, i: Column) -> Column:
            end = begin(state, i) + F.length(F.get(found, i))
            span = F.struct(begin(state, i).alias("start"), F.lit(kind).alias("kind"),
                            end.alias("end"))
            return F.struct(end.alias("at"), F.when(
                keep(F.get(found, i)), F.array_append(state["spans"], span))
                .otherwise(state["spans"]).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1),
                           F.struct(F.lit(0).alias("at"), none.alias("spans")), step,
                           lambda state: state["spans"])

    return F.when(text.rlike(pattern), let(F.split(text, pattern, -1), lambda gaps: let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: placed(gaps, found)))).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All secrets of ``text`` as structs ``start, kind, end``, sorted; ``kind`` numbers KINDS."""
    value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8
    every = lambda m: F.lit(True)
    return F.sort_array(F.concat(
        _matches(text, 0, ASSIGN, value), _matches(text, 1, ACCESS, every),
        _matches(text, 2, HEX, every), _matches(text, 3, CANDIDATE, _random)))


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` for every row of ``documents``; null text has no spans."""
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return found.select("doc_id", secret_spans(F.col("text")).alias("spans"))


def masked(text: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with ``mask`` in place of each secret; overlapping spans are masked once.

    Null text stays null.
    """
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mask)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.coalesce(out, state["out"]).alias("out"))

    rest = lambda state: F.concat(
        state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    return let(secret_spans(text), lambda spans: F.when(F.size(spans) > 0, F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest))
        .otherwise(text))
