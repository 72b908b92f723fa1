"""Fast, exact encoding of texts with byte-level and word-level BPE vocabularies.

Encoding a word never depends on its neighbours once the text is cut into words. So texts are
encoded many at a time: Arrow cuts them at spaces and numbers the distinct strings, each of those is
encoded once, and the texts' ids are gathered from them with numpy.
"""

from __future__ import annotations

import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts made of these characters alone are lower-cased and cut the same way by Python's str and
# re as by the vocabulary file's own rules; any other text takes the file's own path.
_PLAIN = re.compile("[\\t\\n\\r\\x20-\\x7e\\xc0-\\xff\\u2010-\\u2027]*")
_PLAIN_ASCII = b"\t\n\r" + bytes(range(0x20, 0x7F))  # taken out first, which is fast
_WORD = re.compile("[a-z\\xdf-\\xf6\\xf8-\\xff]+|[0-9]|'(?:s|t|re|ve|m|ll|d)"
                   "|[^\\s\\x000-9a-z\\xdf-\\xf6\\xf8-\\xff]+|\\x00")
BREAK = "\0"  # stands between words that are encoded together; no plain text has it
_BREAK_ID = struct.pack("<I", 0xFFFFFFFF)
# Byte-level vocabularies write each byte as a visible letter: printable bytes as themselves, the
# others as the letters from U+0100 on, in byte order.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class Known(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit bytes.

    ``encode`` works out a piece that is not held. At most ``limit`` pieces are held: those met since
    half as many were, and the half before them.
    """

    def __init__(self, encode, limit: int):
        self.encode, self.half, self.older = encode, max(1, limit // 2), {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = _BREAK_ID if piece == BREAK else self.encode(piece)
        self[piece] = ids
        return ids

    def ids(self, pieces: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), "<u4")


def numbered(words: pa.Array) -> tuple[list[np.ndarray], pa.Array]:
    """Each list of ``words`` as numbers into the distinct words of all lists, and those words."""
    coded = words.flatten().dictionary_encode()
    numbers, bounds = coded.indices.to_numpy(), words.offsets.to_numpy()
    return [numbers[start:end] for start, end in pairwise((bounds - bounds[0]).tolist())], coded.dictionary


def cut_at_spaces(texts: list[str]) -> pa.Array:
    return pc.split_pattern(pa.array(texts, pa.string()), " ")


def joined(words: pa.Array, gap: str) -> str:
    """All ``words`` in one string, with ``gap`` between them."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), gap)[0].as_py()


class Spellings:
    """The ids of a list of words, from which those of texts are put together.

    ``ids`` holds the words' ids one after another, with that of ``BREAK`` between words.
    """

    def __init__(self, ids: np.ndarray):
        ends = np.append(np.flatnonzero(ids == 0xFFFFFFFF), len(ids))
        self.ids, self.starts = ids, np.concatenate([[0], ends[:-1] + 1])
        self.sizes = ends - self.starts

    def of(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of the words with these ``numbers``, one after another."""
        sizes = self.sizes[numbers]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.starts[numbers] - before, sizes) + np.arange(sizes.sum())]


class WordBpe:
    """Encodes texts to the same ids as the vocabulary file's tokenizer."""

    def __init__(self, path: str, cached: int = 200_000):
        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.pieces = Known(self._word, cached)

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [token.id for token in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def spellings(self, words: pa.Array) -> Spellings:
        """Encoded ``words``, each without spaces. Those of texts that are not ``plain`` get any ids."""
        text = joined(pc.replace_substring(words, BREAK, " "), BREAK)
        return Spellings(self.pieces.ids(_WORD.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        """The ids of any text without special tokens, by the vocabulary file's own path."""
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text without special tokens."""
        whole = [plain(text) for text in texts]
        numbers, words = numbered(cut_at_spaces(
            [text if own else "" for text, own in zip(texts, whole, strict=True)]))
        known = self.spellings(words)
        return [known.of(own) if fast else self.encode(text)
                for text, own, fast in zip(texts, numbers, whole, strict=True)]


def plain(text: str) -> bool:
    """Whether the ids of ``text`` are those of its words between white space."""
    rest = text.encode().translate(None, _PLAIN_ASCII).decode()
    return "<|" not in text and _PLAIN.fullmatch(rest) is not None
