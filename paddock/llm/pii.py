"""Finding personal identifiers in texts, in plain form and in disguise."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones, and what they stand for.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
                      "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoa", strict=True))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}

Span = tuple[int, int, int]  # start, number of the kind, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each character is looked at once, however long the words."""
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def identifiers(text: str) -> list[Span]:
    """Emails, IPv4 addresses, payment card numbers and international phone numbers."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in match.groups()):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


Edit = tuple[int, int, str]  # start, end, what stands there instead


def matches(pattern: str, rewrite: Callable[[re.Match], str]) -> Callable[[str], Iterator[Edit]]:
    """Edits that rewrite every match of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: ((m.start(), m.end(), rewrite(m)) for m in compiled.finditer(text))


class Transducer:
    """Applies edits to a text and can map places in the result back to the source."""

    def __init__(self, edits: Callable[[str], Iterator[Edit]]):
        self.edits = edits

    def run(self, text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
        # Each piece is kept as its place in the result, in the source, and its source length
        # where it was rewritten (None where it was copied).
        out, pieces, made, done = [], [(0, 0, None)], 0, 0
        for start, end, new in self.edits(text):
            made += start - done
            pieces += [(made, start, end - start), (made + len(new), end, None)]
            out += [text[done:start], new]
            made, done = made + len(new), end
        places = [piece[0] for piece in pieces]

        def source(start: int, end: int) -> tuple[int, int]:
            result, origin, length = pieces[bisect_right(places, start) - 1]
            first = origin if length is not None else origin + start - result
            result, origin, length = pieces[bisect_right(places, end - 1) - 1]
            return first, origin + (length if length is not None else end - result)

        return "".join([*out, text[done:]]), source


def _digits(match: re.Match) -> str:
    return "".join(DIGIT_WORDS[w.lower()] for w in re.findall("[A-Za-z]+", match[0]))


def _plain(match: re.Match) -> str:
    """The plain form of one odd character: full-width, look-alike or invisible."""
    char = match[0]
    if "\uff01" <= char <= "\uff5e":
        return chr(ord(char) - 0xFEE0)
    return LOOKALIKES.get(char, "")


_ONE = "(?:" + "|".join(DIGIT_WORDS) + ")"
_AT, _DOT = r"(?:at|@|arroba)", r"(?:dot|\.|punkt|punto|point)"
_BRACKETED = r"(?<!\s)\s*+[\[({{<]\s*+{}\s*+[\])}}>]\s*+"
# Last parts of host names that make a bare "at ... dot ..." an address and not a sentence: common
# ones, and countries' two letters unless they are an English word. "Dot com" may name an era too.
_ENDING = re.compile(
    r"(?i)(?:com|org|net|edu|gov|mil|int|info|biz|name|app|dev|"
    r"(?!am|an|as|be|by|do|go|he|if|in|is|me|my|no|of|on|or|so|to|up|we)[a-z]{2})\.*")
_ERA = re.compile(r"(?i)\s+(?:bubble|boom|bust|crash|era|stocks?|compan(?:y|ies)|start-?ups?)\b")
_WORD = r"[A-Za-z0-9._%+-]++"
_JOINT = r"(?:\s++(?:at|dot)\s++|@)"
_CHAIN = re.compile(rf"(?i)(?<![A-Za-z0-9._%+-]){_WORD}(?:{_JOINT}{_WORD})++")
_JOINTS = re.compile(f"(?i){_JOINT}")


def _spoken(text: str) -> Iterator[Edit]:
    """Edits that put ``@`` and dots into addresses like "first dot last at host dot org".

    Words joined by "at" and "dot" are taken as one chain, so each is looked at once. An "at" counts
    if the words after it end like a host name; the words before it, back to the address before,
    are the name.
    """
    for chain in _CHAIN.finditer(text):
        joints = [(j.start(), j.end(), j[0].strip().lower())
                  for j in _JOINTS.finditer(text, chain.start(), chain.end())]
        ends = [start for start, _, _ in joints[1:]] + [chain.end()]
        free = 0  # the first joint that no address has taken
        ats = [n for n, joint in enumerate(joints) if joint[2] != "dot"]
        for at, following in zip(ats, [*ats[1:], len(joints)]):
            last = next((n for n in range(following - 1, at, -1)
                         if _ENDING.fullmatch(text, joints[n][1], ends[n])
                         and not _ERA.match(text, ends[n])), None)
            if last is None and joints[at][2] == "at":
                free = at + 1
                continue
            last = following - 1 if last is None else last
            for start, end, kind in joints[free:last + 1]:
                if kind != "@":
                    yield start, end, "." if kind == "dot" else "@"
            free = last + 1


STEPS = [
    # Zero-width characters and soft hyphens are dropped, look-alikes become Latin.
    Transducer(matches("[\u200b-\u200d\u2060\ufeff\u00ad\uff01-\uff5e" + "".join(LOOKALIKES) + "]",
                       _plain)),
    Transducer(matches(rf"(?i)\b{_ONE}(?:[ ,.-]+{_ONE}){{5,}}\b", _digits)),
    # "name [at] host (dot) org", and "name at host dot org" only as a whole.
    Transducer(matches("(?i)" + _BRACKETED.format(_AT), lambda m: "@")),
    Transducer(matches("(?i)" + _BRACKETED.format(_DOT), lambda m: ".")),
    Transducer(_spoken),
]
# What a text must hold for a step to matter: an odd character, a bracketed or bare "dot" or "at",
# or digit words in a row. Patterns that start with plain letters are searched for fastest.
_SIGNS = [re.compile("[\u200b-\u200d\u2060\ufeff\u00ad\uff01-\uff5e" + "".join(LOOKALIKES) + "]"),
          re.compile(rf"[\[({{<]\s*(?i:{_AT}|{_DOT})\s*[\])}}>]"), re.compile(r"\s[Dd][Oo][Tt]\s"),
          re.compile(rf"{_ONE}[ ,.-]+{_ONE}[ ,.-]+{_ONE}[ ,.-]+{_ONE}")]


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that show only once the text is put into plain form, at their source places."""
    if not (not text.isascii() and _SIGNS[0].search(text) or _SIGNS[1].search(text)
            or "dot" in text.lower() and _SIGNS[2].search(text) or _SIGNS[3].search(text.lower())):
        return []
    plain, back = text, []
    for step in STEPS:
        plain, source = step.run(plain)
        back.append(source)
    found = []
    for start, kind, end in identifiers(plain):
        for source in reversed(back):
            start, end = source(start, end)
        found.append((start, kind, end))
    return found


def all_identifiers(text: str) -> tuple[list[Span], list[Span]]:
    """The plain identifiers, and those with the disguised ones that overlap none of them."""
    plain = identifiers(text)
    # The furthest end of the plain ones up to each, so that one lookup tells of an overlap.
    starts, ends = [start for start, _, _ in plain], [0, *accumulate((s[2] for s in plain), max)]
    more = [s for s in disguised_identifiers(text) if ends[bisect_left(starts, s[2])] <= s[0]]
    return plain, sorted(plain + more)


def find_identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id, plain, spans`` for every row of ``documents(doc_id, text)``.

    Both are arrays of structs ``start, kind, end`` in code points, end exclusive, sorted; ``kind``
    numbers KINDS. ``plain`` holds identifiers in their usual form, ``spans`` the disguised ones
    too. Null text has none.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [dict(zip(("start", "kind", "end"), s, strict=True)) for s in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_identifiers(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([named(p) for p, _ in found], span),
                 pa.array([named(s) for _, s in found], span)], names=["doc_id", "plain", "spans"])

    kind = "array<struct<start:int,kind:int,end:int>>"
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id long, plain {kind}, spans {kind}")
