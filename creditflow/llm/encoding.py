"""Token ids of texts, by a tokenizer file, at the speed of a dictionary lookup.

A byte-pair encoder never joins characters across a space between two words,
so each word is encoded once and looked up from then on. The ids are those of
encoding the whole text.
"""

from __future__ import annotations

import functools
import itertools
import re
import struct
from collections.abc import Callable

from tokenizers import Tokenizer, pre_tokenizers

#: Words that a worker remembers; beyond this, it forgets all but the first quarter.
REMEMBERED = 1_000_000

_UNEVEN = re.compile(r" (?:(?=\s)|(?<=\s ))")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BETWEEN_LINES = re.compile(r"(?<=\S)\n(?=\S)")
#: Latin letters, then marks: two pieces for any tokenizer that splits letters from marks.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class _ByteSymbols(dict):
    """For str.translate: the symbols by which a byte-level vocabulary spells a character."""

    _spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = self._spell.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class _Remembered(dict):
    """Looks up a word's ids, and works them out the first time."""

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self._work_out = work_out

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._work_out(word)
        return ids


class TextEncoder:
    """Encode texts as little-endian unsigned 32-bit ids.

    Meant for byte-level vocabularies that split letters from marks, either drop
    a space between words or join it to the following word, and either drop a
    line feed between words or keep it apart from both.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._next = _Remembered(lambda word: self._word(word, " "))
        self._pieces: dict[str, bytes] = {"": b""}
        self._symbols = _ByteSymbols()
        tokens = [self._tokenizer.encode(x, add_special_tokens=False).tokens[0] for x in (" A", "a")]
        self._lower = "a" in tokens[0]
        self._space = self._symbols[32] if tokens[0].startswith(self._symbols[32]) else ""
        lines = self._tokenizer.encode("a\na", add_special_tokens=False).ids[1:-1]
        self._line_feed = struct.pack(f"<{len(lines)}I", *lines)

    def _piece(self, symbols: str) -> bytes:
        ids = self._pieces.get(symbols)
        if ids is None:
            tokens = self._tokenizer.model.tokenize(symbols)
            ids = self._pieces[symbols] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def _word(self, word: str, lead: str) -> bytes:
        """The ids of a word that follows ``lead``: a space or nothing."""
        space = self._space if lead else ""
        plain = _PLAIN.fullmatch(word)
        if not plain and len(lines := _BETWEEN_LINES.split(word)) > 1:
            return self._line_feed.join([self._word(lines[0], lead), *(self._word(line, "") for line in lines[1:])])
        if not plain or not word:
            encoded = self._tokenizer.encode(lead + word, add_special_tokens=False).ids
            return struct.pack(f"<{len(encoded)}I", *encoded)
        letters, marks = plain.groups()
        if not letters:
            return self._piece(space + marks)
        if self._lower:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.translate(self._symbols)
        return self._piece(space + letters) + self._piece(marks)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null."""
        out, lookup = [], self._next.__getitem__
        for text in texts:
            text = text or ""
            if text[:1].isspace() or text[-1:].isspace() or _UNEVEN.search(text):
                words = _BETWEEN_WORDS.split(text)
            else:
                words = text.split(" ")
            out.append(self._word(words[0], "") + b"".join(map(lookup, words[1:])))
            if len(self._next) > REMEMBERED:
                # Keep what looks frequent: the words learned first.
                kept = dict(itertools.islice(self._next.items(), REMEMBERED // 4))
                self._next.clear()
                self._next.update(kept)
                self._pieces = {"": b""}
        return out


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and worker process."""
    return TextEncoder(path)
