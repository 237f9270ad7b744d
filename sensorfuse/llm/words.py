"""Words of a text as scans compare them, and the way back to the original characters.

ASCII letters are lower-cased, and every ASCII character but letters and digits separates
words. All other characters belong to words as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

# Each byte of a UTF-8 text, normalised; separators become blanks.
NORMALISED = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)
WORD = re.compile(rb"[^ ]+")
# Bytes of text split into words at once, so that a long text never becomes one long list.
BLOCK = 1 << 20


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The normalised words of a text in UTF-8, as lists that follow each other."""
    text = text.translate(NORMALISED)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BLOCK)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def original_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character ranges in the original text for ranges of its words, ends exclusive in both."""
    wanted = sorted({word for first, end in ranges for word in (first, end - 1)})
    found = WORD.finditer(text.translate(NORMALISED)) if wanted else iter(())
    places, next_word, at, chars = {}, 0, 0, 0
    for word in wanted:
        first, end = next(islice(found, word - next_word, None)).span()
        next_word = word + 1
        start = chars + len(text[at:first].decode())
        at, chars = end, start + len(text[first:end].decode())
        places[word] = start, chars
    return [(places[first][0], places[end - 1][1]) for first, end in ranges]
