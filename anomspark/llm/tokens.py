"""Token ids of texts, with each distinct word or part of a word encoded once per worker."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from anomspark.llm.common import drop_newest, kept_in_worker

KEPT_WORDS = 600_000
BLOCK_BYTES = 8 << 20

# The printable character that stands for each byte in the vocabularies: itself if printable, else one from 256 up.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: b for b in _printable} | {
    b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_printable)))}
SPACE_CHARACTER = chr(BYTE_CHARACTERS[ord(" ")])
BYTES_SHOWN = np.array([BYTE_CHARACTERS[b] for b in range(256)], "<u4")
OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    import regex

    every = np.arange(0x110000, dtype="<u4")
    every[0xD800:0xE000] = 0  # surrogates stand for no character
    text, kinds = every.tobytes().decode("utf-32-le"), np.full(len(every), OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, text):
            kinds[run.start():run.end()] = kind
    return kinds


def part_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the parts of texts begin that a byte-level tokenizer encodes on their own.

    ``data`` is the UTF-8 of all texts in a row, and ``bounds`` are the bytes
    at which texts begin and end.  A part is a run of letters, of numbers or of
    other characters, with a space before it if there is one; an English ending
    such as ``'ll``; or white space that is left.
    """
    size, kinds = len(data), _kinds()
    kind = np.frombuffer(data.tobytes().translate(kinds[:256].tobytes()), np.uint8)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        kind, first = kind.copy(), data[lead]
        length = 2 + (first >= 0xE0) + (first >= 0xF0)
        point = first & (0xFF >> (length + 1))  # the bits that the lead byte holds
        for i in (1, 2, 3):
            longer = length > i
            point[longer] = (point[longer] << 6) | (data[lead[longer] + i] & 0x3F)
        for i in range(4):
            longer = length > i
            kind[lead[longer] + i] = kinds[point[longer]]
    edge = np.zeros(size + 4, bool)
    edge[bounds] = True
    edge[size:] = True
    start = edge.copy()
    start[1:size] |= kind[1:] != kind[:-1]
    # The last white space before other characters is a part of its own, or begins the next part if it is a space.
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~edge[1:size])
    blank = data[last] == ord(" ")
    start[last[blank] + 1] = False
    for _ in range(2):
        last = last - ((data[last] & 0xC0) == 0x80)
    start[last] = True
    # English endings; the padding lets one look past the last text.
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    quote = np.flatnonzero(data == ord("'"))
    quote = quote[start[quote] & ~edge[quote + 1]]
    after, then = padded[quote + 1], padded[quote + 2]
    short = quote[np.isin(after, list(b"stmd"))]
    long = quote[~edge[quote + 2] & (((after == ord("l")) & (then == ord("l")))
                                     | (((after == ord("r")) | (after == ord("v"))) & (then == ord("e"))))]
    start[short + 1], start[long + 1] = False, False
    start[short + 2], start[long + 3] = True, True
    return np.flatnonzero(start[:size])


class _Parts(dict):
    """Ids of the parts that the tokenizer splits texts into, written in the vocabulary's characters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def _encode(self, shown: str) -> bytes:
        """Ids of one part, from the library's model alone."""
        ids = [token.id for token in self.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _keep(self, key: str | bytes, value: bytes) -> bytes:
        if len(self) > KEPT_WORDS:
            drop_newest(self, KEPT_WORDS)
        self[key] = value
        return value

    def __missing__(self, shown: str) -> bytes:
        return self._keep(shown, self._encode(shown))


class _Words(_Parts):
    """Ids of words, and of the parts that the tokenizer splits them into, which other words may share."""

    def __init__(self, tokenizer, split: Callable[[str | bytes], list[str]]):
        super().__init__(tokenizer)
        self.split = split

    def _part(self, part: str) -> bytes:
        if part.isascii() and part.isprintable():
            return self._encode(part.replace(" ", SPACE_CHARACTER))
        return self._encode(part.encode().decode("latin-1").translate(BYTE_CHARACTERS))

    def __missing__(self, word: str | bytes) -> bytes:
        parts = self.split(word)
        return self._keep(word, self._part(word) if parts == [word] else b"".join([self[part] for part in parts]))


class WordEncoder:
    """Encodes texts with a tokenizer file, as the library does for the whole text, part by part.

    The tokenizers split a text before anything else, so a part's ids do not
    depend on its neighbours.  Parts met before are looked up.  Texts that hold
    one of the tokenizer's special strings go through the library whole.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # A tokenizer that drops white space ignores the space before a word.
        self.keeps_space = bool(self._ids(" "))
        split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall

        def lowered(word: str | bytes) -> list[str]:
            if isinstance(word, str):
                return [word]  # a part of a word
            if word.isascii():
                return [word.decode().lower()] if word.isalpha() else split(word.decode().lower())
            # Letter by letter, as the library does: a final sigma stays like any other.
            return split("".join(map(str.lower, unicodedata.normalize("NFC", word.decode()))))

        self.words = _Parts(self.tokenizer) if self.keeps_space else _Words(self.tokenizer, lowered)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.keeps_space:
            return next(self.encode_all(pa.array([text])))
        if any(s in text for s in self.special):
            return np.array(self._ids(text), "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (null: none), as from ``encode``; some megabytes of texts are encoded at a time."""
        if not self.keeps_space:
            yield from (self.encode(text.as_py() or "") for text in texts)
            return
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = pc.binary_length(texts).to_numpy()
        block = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
        edges = [*np.flatnonzero(np.diff(block, prepend=-1)).tolist(), len(texts)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield from self._encode_block(texts[start:end])

    def _encode_block(self, texts: pa.LargeStringArray) -> list[bytes]:
        """The ids of each text; each distinct part is looked up once for all texts."""
        _, offsets, values = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if bounds[0] == bounds[-1]:
            return [b""] * len(texts)
        data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = part_starts(data, bounds)
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]).dictionary_encode()
        _, offsets, values = parts.dictionary.buffers()
        cuts = np.frombuffer(offsets, np.int64)[:len(parts.dictionary) + 1].tolist()
        shown = BYTES_SHOWN[np.frombuffer(values, np.uint8)[:cuts[-1]]].tobytes().decode("utf-32-le")
        known = [self.words[shown[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        _, offsets, values = pa.array(known, pa.large_binary()).take(parts.indices).buffers()
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, bounds)].tolist()
        ids = memoryview(values)
        out = [bytes(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        for special in self.special:
            for i in np.flatnonzero(pc.match_substring(texts, special)).tolist():
                out[i] = np.array(self._ids(texts[i].as_py()), "<u4").tobytes()
        return out


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file, with the words it has met."""
    return kept_in_worker(path, lambda: WordEncoder(path))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
