"""Byte-level BPE by tree reduction: halves are encoded apart and then joined.

An encoded stretch of text is an element of a monoid. Joining two neighbours encodes only a window around their
boundary again, and widens it until what lies outside can no longer change. So a text is reduced like a sum: by halves,
in any grouping, with the same ids as from one pass over the whole. There are two such trees:

- Over the text, for the matches of the split pattern. A match is settled once the text after it that the pattern
  looks at is known, and matching from a common boundary goes on alike, since the pattern never looks back.
- Over the bytes of a match, for its tokens. A sequence of tokens is the encoding of its bytes exactly if every two
  neighbours are the encoding of theirs: the first merge across a boundary would have the lowest rank around it, so it
  would happen with only those two tokens present as well.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is cut into matches, each of which is encoded by itself.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The most characters that the pattern looks at to match a fixed string.
_LOOKS_AT = 3


class TreeEncoder:
    """Encodes texts by the ranks of a ``.tiktoken`` file, and decodes ids."""

    def __init__(self, ranks_file: str, leaf_chars: int = 512, leaf_bytes: int = 16):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes
        self.split = regex.compile(SPLIT)
        self.newer = _characters_of_newer_unicode()
        self.newer_hidden = dict.fromkeys(map(ord, self.newer), "\ue000")  # a character without a class
        self.match_ids = lru_cache(1 << 19)(self._match_ids)
        self.neighbours = lru_cache(1 << 18)(lambda a, b: self.merged(self.tokens[a] + self.tokens[b]) == [a, b])

    # --- tokens of one match

    def merged(self, data: bytes) -> list[int]:
        """Tokens of ``data``: again and again the pair with the lowest rank becomes one, the leftmost first."""
        if len(data) > 64:
            return self._merged_long(data)
        cuts, rank_of, none = list(range(len(data) + 1)), self.ranks.get, 1 << 32
        pairs = [rank_of(data[start:start + 2], none) for start in range(len(data) - 1)]
        while pairs:
            lowest = min(pairs)
            if lowest == none:
                break
            n = pairs.index(lowest)
            del cuts[n + 1], pairs[n]
            if n < len(pairs):
                pairs[n] = rank_of(data[cuts[n]:cuts[n + 2]], none)
            if n:
                pairs[n - 1] = rank_of(data[cuts[n - 1]:cuts[n + 1]], none)
        return [self.ranks[data[a:b]] for a, b in pairwise(cuts)]

    def _merged_long(self, data: bytes) -> list[int]:
        """The same with a heap of pairs, for long windows."""
        n = len(data)
        end, before = list(range(1, n + 1)), list(range(-1, n))  # of the part that starts at each byte; 0 once merged away
        heap = []

        def offer(start: int) -> None:
            if start >= 0 and end[start] < n:
                rank = self.ranks.get(data[start:end[end[start]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, end[end[start]]))

        for start in range(n - 1):
            offer(start)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = end[start]
            if middle and middle < n and end[middle] == stop:
                end[start], end[middle] = stop, 0
                if stop < n:
                    before[stop] = start
                offer(start)
                offer(before[start])
        return [self.ranks[data[start:stop]] for start, stop in enumerate(end) if stop]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two neighbouring stretches of bytes as one."""
        a, b = min(1, len(left)), min(1, len(right))
        while True:
            window = self.merged(self.decoded(left[len(left) - a:] + right[:b]))
            settled_left = a == len(left) or self.neighbours(left[-a - 1], window[0])
            settled_right = b == len(right) or self.neighbours(window[-1], right[b])
            if settled_left and settled_right:
                return left[:len(left) - a] + window + right[b:]
            a = a if settled_left else min(2 * a, len(left))
            b = b if settled_right else min(2 * b, len(right))

    def reduced(self, data: bytes) -> list[int]:
        """The tokens of ``data``, by halves."""
        if len(data) <= self.leaf_bytes:
            return self.merged(data)
        half = len(data) // 2
        return self.joined(self.reduced(data[:half]), self.reduced(data[half:]))

    def _match_ids(self, match: str) -> bytes:
        data = match.encode()
        known = self.ranks.get(data)  # a match that is a token stays whole, even if no merges lead to it
        return array("I", self.reduced(data) if known is None else [known]).tobytes()

    # --- matches of a text

    def encoded(self, text: str) -> bytes:
        """The ids of a text as unsigned 32-bit integers."""
        seen = text if text.isascii() or self.newer.isdisjoint(text) else text.translate(self.newer_hidden)
        return b"".join(self._stretch(text, seen, 0, len(text))[1]) if text else b""

    def _stretch(self, text: str, seen: str, start: int, end: int) -> tuple[list[str], list[bytes]]:
        """The matches between two places, and the ids of each. ``seen`` is the text as the pattern sees it."""
        if end - start <= self.leaf_chars:
            matches = self.split.findall(seen[start:end])
            if seen is not text:
                matches = [text[m.start():m.end()] for m in self.split.finditer(seen, start, end)]
            return matches, [self.match_ids(m) for m in matches]
        middle = (start + end) // 2
        left, left_ids = self._stretch(text, seen, start, middle)
        right, right_ids = self._stretch(text, seen, middle, end)
        kept, at = len(left), middle
        while kept and (at == middle or at - len(left[kept - 1]) + _LOOKS_AT > middle):
            kept -= 1
            at -= len(left[kept])
        matches, ids, used, reached = [], [], 0, middle
        for m in self.split.finditer(seen, at, end):
            while reached < m.end():
                reached += len(right[used])
                used += 1
            match = text[m.start():m.end()]
            if len(match) <= self.longest:
                ids.append(self.match_ids(match))
            elif not matches and kept == len(left) - 1 and used == 1 and reached == m.end():
                ids.append(self._run_on(left[kept], left_ids[kept], right[0], right_ids[0]))
            else:
                ids.append(array("I", self.reduced(match.encode())).tobytes())
            matches.append(match)
            if reached == m.end():
                break
        return left[:kept] + matches + right[used:], left_ids[:kept] + ids + right_ids[used:]

    def _run_on(self, left: str, left_ids: bytes, right: str, right_ids: bytes) -> bytes:
        """Ids of a long match that was cut in two."""
        parts = [list(array("I", ids)) if len(match) > self.longest else self.reduced(match.encode())
                 for match, ids in ((left, left_ids), (right, right_ids))]
        return array("I", self.joined(*parts)).tobytes()

    def decoded(self, ids: list[int] | array) -> bytes:
        """The bytes of all tokens in order."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _characters_of_newer_unicode() -> set[str]:
    """Letters and numbers that only this pattern library knows, not the one behind published ids."""
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    newer = set()
    for kind in (r"\p{L}", r"\p{N}"):
        published = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=single, special_tokens={})
        newer |= set(regex.findall(kind, every)) - set(published.decode(published.encode_ordinary(every)))
    return newer


@lru_cache(maxsize=1)
def _encoder(ranks_file: str) -> TreeEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return TreeEncoder(ranks_file)


def token_ids(text: Column, ranks_file: str) -> Column:
    """The ids of a text, as the bytes of little-endian unsigned 32-bit integers. A null text is an empty one."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks_file)
        return pa.array([encoder.encoded(t.as_py() or "") for t in texts], pa.binary())

    return encode(text)


def text_bytes(ids: Column, ranks_file: str) -> Column:
    """The UTF-8 bytes of a text, from its ids as given by :func:`token_ids`; null ids stay null."""
    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        encoder = _encoder(ranks_file)
        return pa.array([None if not i.is_valid else encoder.decoded(array("I", i.as_py())) for i in lists], pa.binary())

    return decode(ids)
