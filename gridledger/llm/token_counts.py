"""Counts a tokenizer's tokens in whole texts without encoding most of them.

A byte-level tokenizer first cuts a text into pieces and encodes each alone, so a
text's count is the sum over its pieces. A small table of frequent pieces and
their lengths is broadcast; what it lacks is encoded once by each worker and kept
in a bounded cache. No piece is ever shuffled. Where the tokenizer's merges allow it,
tiktoken encodes the missing pieces, which is several times as fast for short ones.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.shipping import ship_library
from gridledger.llm.text_maps import add_from_text

SAMPLE_ROWS = 2_000  # documents (about) whose pieces fill the table; it changes speed, not counts
TABLE_PIECES = 50_000
CACHE_PIECES = 300_000

# Characters that every Unicode version puts in the same class; texts with others are encoded whole.
UNSURE = re.compile(r"[^\t\n\r -~\xa0-ɏΑ-ΡΣ-ϿЀ-ԯ‐-‧‰-⁞€"
                    r"ぁ-ゖァ-ヺ一-龥가-힣]")


def character_ranges(kind: str) -> str:
    """The characters of a Unicode category (L letters, N numbers) as ranges for a pattern."""
    codes = [code for code in range(0x10000) if unicodedata.category(chr(code))[0] == kind]
    firsts = [code for before, code in zip([-1, *codes], codes, strict=False) if code != before + 1]
    lasts = [code for code, after in zip(codes, [*codes[1:], -1], strict=True) if after != code + 1]
    return "".join(f"\\u{first:04x}-\\u{last:04x}" for first, last in zip(firsts, lasts, strict=True))


LETTERS, NUMBERS = character_ranges("L"), character_ranges("N")
# The pieces into which a byte-level tokenizer cuts a text.
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^\s{LETTERS}{NUMBERS}]+|\s+(?!\S)|\s+")


def byte_level(settings: dict) -> bool:
    """Whether a tokenizer file cuts texts as PIECES does, with nothing done before."""
    cut = settings.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in settings.get("added_tokens", []))
    return settings.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and plain


def merge_ranks(settings: dict) -> dict[bytes, int] | None:
    """The bytes of every token with its rank, or null unless tokens are numbered in the order in which pairs merge."""
    model = settings["model"]
    plain = model.get("type") == "BPE" and not any(model.get(name) for name in ("dropout", "ignore_merges", "byte_fallback", "continuing_subword_prefix", "end_of_word_suffix"))
    if not plain:
        return None
    # Printable Latin-1 characters stand for their own byte, those from 256 on for the other bytes in turn.
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    special = {t["content"] for t in settings.get("added_tokens", [])}
    tokens = {token: rank for token, rank in vocabulary.items() if token not in special}
    ordered = all(a < b for a, b in zip(merged, merged[1:], strict=False)) and len(tokens) == len(merged) + 256
    return {bytes(letters[c] for c in token): rank for token, rank in tokens.items()} if ordered else None


class Lengths(dict):
    """Piece to number of tokens; encodes a missing piece and keeps it until the cache is full."""

    def __init__(self, settings: str, frequent: dict[str, int]):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer, self.frequent = Tokenizer.from_str(settings), frequent
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parsed = json.loads(settings)
        self.by_piece = byte_level(parsed)
        ranks = merge_ranks(parsed) if self.by_piece else None
        self.merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}) if ranks else None
        special = [re.escape(t["content"]) for t in sorted(parsed.get("added_tokens", []), key=lambda t: -len(t["content"]))]
        self.special = re.compile("|".join(special)) if special else None
        self.update(frequent)

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.frequent) + CACHE_PIECES:
            self.clear()
            self.update(self.frequent)
        self[piece] = n = len(self.merger.encode_ordinary(piece)) if self.merger else self.encoded(piece)
        return n

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string in it counts as that token."""
        if not self.by_piece or UNSURE.search(text):
            return self.encoded(text)
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(part))) for part in parts)


@lru_cache(maxsize=1)
def worker_lengths(shared: Broadcast) -> Lengths:
    """The table and cache of this worker process, kept for its later tasks."""
    return Lengths(*shared.value)


def frequent_pieces(docs: DataFrame, text: str) -> list[str]:
    """The most frequent pieces of a bounded sample of documents, merged from each task's own counts."""
    ship_library(docs.sparkSession)
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))

    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch[text].dropna():
                found.update(PIECES.findall(value))
        yield pd.DataFrame(found.most_common(TABLE_PIECES // 10), columns=["piece", "n"])

    rows = docs.where(F.pmod(F.xxhash64(F.lit("pieces"), text), F.lit(1 << 20)) < int(share * (1 << 20))).select(text).coalesce(16).mapInPandas(top, "piece string, n long")
    total: Counter[str] = Counter()
    for row in rows.collect():  # at most 16 tasks of TABLE_PIECES / 10 rows
        total[row.piece] += row.n
    return [piece for piece, _ in total.most_common(TABLE_PIECES)]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """All columns of `docs` but the text, with its UTF-8 length as n_bytes and its number of tokens.

    `tokenizer_file` is a JSON file of the tokenizers library, read here and
    broadcast. No begin, end or other special tokens are added; null counts as empty.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    known = Lengths(settings, {})
    table = {piece: known[piece] for piece in frequent_pieces(docs, text)} if known.by_piece else {}
    shared = docs.sparkSession.sparkContext.broadcast((settings, table))

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        lengths = worker_lengths(shared)

        def run(texts: list[str | None]) -> tuple:
            return [len((value or "").encode()) for value in texts], [lengths.count(value or "") for value in texts]

        return run

    return add_from_text(docs, text, start, {"n_bytes": pa.int64(), column: pa.int64()})
