"""Finds benchmark passages in documents by Wu-Manber search over words.

Every run of 13 words of a benchmark item is a test string. A table over pairs of
words says how far the search may move on when a window ends with that pair; most
pairs occur in no test string, so most words are never looked at. Where the move
is zero, the pair's bucket gives the strings that end so, and comparing them word
by word confirms an occurrence. Items of fewer words are searched for whole, one
pass for each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gridledger.llm.text_maps import add_from_text

WINDOW = 13
MAX_BENCHMARK_BYTES = 256 << 20
# Words are runs of digits, letters and bytes beyond ASCII; A-Z become lower case, all else a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if isinstance(text, str) else []


class Strings:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, length: int, strings: dict[tuple, set[str]]):
        self.length, self.block = length, min(2, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.bucket: dict[tuple, list[tuple[tuple, set[str]]]] = {}
        for string, items in strings.items():
            for end in range(self.block, length + 1):
                pair = string[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.skip), length - end)
            self.bucket.setdefault(string[-self.block :], []).append((string, items))

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start and items of every occurrence, in order."""
        length, block, shift, skip = self.length, self.block, self.shift, self.skip
        at, end = length, len(words)
        while at <= end:
            tail = tuple(words[at - block : at])
            move = shift.get(tail, skip)
            if move:
                at += move
                continue
            window = tuple(words[at - length : at])
            for string, items in self.bucket[tail]:
                if string == window:
                    yield at - length, items
            at += 1


def build_strings(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[Strings]:
    """Test strings by length, each with the ids of the items that hold it. Items without words have none."""
    by_length: dict[int, dict[tuple, set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1) if size else ():
            by_length.setdefault(size, {}).setdefault(tuple(words[start : start + size]), set()).add(item)
    return [Strings(length, strings) for length, strings in sorted(by_length.items())]


def measure(text: str | None, strings: list[Strings]) -> tuple[int, int, list[str]]:
    """A text's words, how many lie in an occurrence, and the items that occur, sorted as text."""
    words = words_of(text)
    spans, found = [], set()
    for group in strings:
        for start, items in group.search(words):
            spans.append((start, start + group.length))
            found |= items
    hit = reached = 0
    for start, end in sorted(spans):
        hit += max(0, end - max(start, reached))
        reached = max(reached, end)
    return len(words), hit, sorted(found)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", keep_text: bool = False) -> DataFrame:
    """All columns of `docs` (the text only if `keep_text`) with n_words, n_hit, items and contaminated.

    A document is contaminated if at least a twentieth of its words, and at least
    one, lie in benchmark passages. Null texts have no words. Items with a null id are
    skipped; equal ids are one item. The benchmark is broadcast, so its size is
    checked first: one above MAX_BENCHMARK_BYTES must be given in parts.
    """
    tests = benchmark.selectExpr(f"cast(`{item}` as string) as item", f"`{item_text}` as text").where("item is not null")
    size = tests.selectExpr("sum(octet_length(text))").first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search for it in parts of at most {MAX_BENCHMARK_BYTES}")
    shared = docs.sparkSession.sparkContext.broadcast([(row.item, row.text) for row in tests.collect()])

    def start():
        strings = build_strings(shared.value)

        def run(texts: list[str | None]) -> tuple:
            words, hit, items = zip(*(measure(value, strings) for value in texts), strict=True)
            return words, hit, items, [h > 0 and 20 * h >= n for n, h in zip(words, hit, strict=True)]

        return run

    added = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "contaminated": pa.bool_()}
    return add_from_text(docs, text, start, added, keep_text)
