"""Removes long passages that occur more than once anywhere in the corpus, byte for byte.

The passages are found by sorting suffixes. Sorting one for every byte would move
hundreds of times the corpus, so suffixes are first thinned without loss:

* Among the 100-byte strings inside any 200-byte window, the one with the least
  hash is the window's anchor. Equal windows have equal anchors at equal places, so
  a window whose anchor occurs nowhere else is not repeated.
* Neighbouring windows with one anchor form a stretch. Stretches that are equal as a
  whole, as in copies of a text, are repeated; one of them stands for all.

The stretches left, which share an anchor but differ, are range-partitioned by
their leading bytes from the anchor on, with splitters that Spark samples. Each
bucket sorts the suffixes of its stretches by a multikey quicksort, eight bytes a
step, and neighbours equal over 200 bytes are repeated. An anchor's stretches are
never split over buckets, so no comparison crosses a boundary unseen.

Anchors with too many differing stretches for one bucket have their suffixes
range-partitioned one by one, and the ends of all partitions are compared too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.shingles import PIECE, mix, powers
from gridledger.llm.shipping import ship_library
from gridledger.llm.storage import saved
from gridledger.llm.text_maps import add_from_text

LENGTH = 200
GRAM = 100
REACH = LENGTH - GRAM + 1
PLACE_BITS = 20
SEGMENT = PIECE - LENGTH
BUCKET_BYTES = 2 << 20
ANCHOR_STRETCHES = 10_000  # differing stretches of an anchor that are sorted in one bucket
BROADCAST_KEYS = 5_000_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every `width` neighbours, from running minima over blocks of that width."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def stretches(data: bytes) -> tuple[np.ndarray, ...]:
    """For every stretch of windows with one anchor: anchor hash, stretch hash, first window, windows, anchor place."""
    found = [segment_stretches(data[at : at + SEGMENT + LENGTH - 1], at) for at in range(0, max(0, len(data) - LENGTH + 1), SEGMENT)]
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 5


def segment_stretches(data: bytes, offset: int) -> tuple[np.ndarray, ...]:
    letters, (up, down) = np.frombuffer(data, np.uint8), powers()
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: len(letters) - GRAM + 1])
    bits = np.uint64(PLACE_BITS)
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal hashes
    anchors = (sliding_least(ranked, REACH) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    windows = np.diff(first, append=len(anchors))
    whole = mix((sums[first + windows + LENGTH - 1] - sums[first]) * down[first] + windows.astype(np.uint64))
    at = anchors[first]
    return grams[at].view(np.int64), whole.view(np.int64), first + offset, windows, at + offset


def repeated_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes at `starts` equal another over 200 bytes, by multikey quicksort.

    Each step sorts by the next eight bytes inside groups still equal; suffixes alone in
    their group are done.
    """
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,))
    left, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for step in range(0, LENGTH, 8):
        key = words[starts[left] + step].astype(np.uint64)
        order = np.lexsort((key, group))
        left, group, key = left[order], group[order], key[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        alone = new[1:] & new[:-1]
        group = np.cumsum(new[:-1])[~alone]
        left = left[~alone]
    repeated = np.zeros(len(starts), bool)
    repeated[left] = True
    return repeated


def compare_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorts each run of whole anchors of some bytes together; gives runs of repeated windows as (key, at, windows)."""
    waiting: list[pd.DataFrame] = []

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows.bytes.map(len).to_numpy()
        data = np.frombuffer(b"".join(rows.bytes) + bytes(8), np.uint8)
        counts, begins = sizes - LENGTH + 1, np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(rows)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        hit = repeated_suffixes(data, begins[owner] + inside)
        owner, inside = owner[hit], inside[hit]
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        return pd.DataFrame({"key": rows.key.to_numpy()[owner[first]], "at": rows["at"].to_numpy()[owner[first]] + inside[first], "windows": np.diff(first, append=len(owner))})

    size = 0
    for batch in batches:
        if len(batch):
            waiting.append(batch)
            size += int(batch.bytes.map(len).sum())
        if size >= BUCKET_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            open_ = rows.anchor == rows.anchor.iloc[-1]  # the last anchor may go on in the next batch
            waiting, size = [rows[open_]], int(rows.bytes[open_].map(len).sum())
            if not open_.all():
                yield compare(rows[~open_])
    if waiting:
        yield compare(pd.concat(waiting, ignore_index=True))


def compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks the sorted suffixes that equal a neighbour. The partition's first and last keep their bytes, to be compared with other partitions."""
    last, matched, first = None, False, True
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        suffix = rows.suffix.to_numpy()
        same = np.array([one == other for one, other in zip(suffix[1:], suffix[:-1], strict=True)], bool)
        repeated = np.append(same, False) | np.insert(same, 0, matched)
        rows = rows.assign(repeated=repeated)
        done = rows.iloc[:-1]
        edge = np.arange(len(done)) == (0 if first else -1)
        first = first and not len(done)
        yield done.assign(suffix=done.suffix.where(edge, None))[edge | done.repeated]
        last, matched = batch.iloc[-1:], bool(repeated[-1])
    if last is not None:
        yield last.assign(repeated=matched)


def frequent_repeats(parts: DataFrame, kind: str) -> DataFrame:
    """Rows of (key, at, windows) for the repeated suffixes of stretches whose anchors are too frequent for one bucket."""
    each = parts.select("key", "at", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - LENGTH)).alias("i"))
    suffixes = each.select("key", (F.col("at") + F.col("i")).alias("at"), F.substring("bytes", F.col("i") + 1, F.lit(LENGTH)).alias("suffix"))
    sorted_ = suffixes.repartitionByRange("suffix", "key", "at").sortWithinPartitions("suffix")  # equal suffixes may fill many partitions
    marked = saved(sorted_.mapInPandas(compare_neighbours, f"key {kind}, at long, suffix binary, repeated boolean"))
    ends = marked.where("suffix is not null")
    met = ends.withColumn("ends", F.count("*").over(Window.partitionBy("suffix"))).where("ends > 1 and not repeated")
    return marked.where("repeated").select("key", "at").union(met.select("key", "at")).withColumn("windows", F.lit(1).cast("long"))


def cut_out(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted stretches, with the eight bytes from their anchor on."""
    for key, text, wanted in zip(rows.key, rows.text, rows.wanted, strict=True):
        data = text.encode("utf-8", "surrogatepass")
        yield pd.DataFrame([(data[s["place"] : s["place"] + 8], s["anchor"], key, s["at"], data[s["at"] : s["at"] + s["windows"] + LENGTH - 1]) for s in wanted],
                           columns=["lead", "anchor", "key", "at", "bytes"])


def without_spans(text: str, spans: list) -> tuple[int, int, int, str, bytes]:
    """Length, removed bytes, maximal removed runs, checksum of what is left, and what is left."""
    data = text.encode("utf-8", "surrogatepass")
    runs: list[list[int]] = []
    for at, end in sorted((s["at"], s["at"] + s["windows"] + LENGTH - 1) for s in spans):
        if runs and at <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([at, end])
    kept, at = [], 0
    for begin, end in runs:
        kept.append(data[at:begin])
        at = end
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), len(runs), hashlib.sha256(left).hexdigest(), left


def repeated_spans(docs: DataFrame) -> DataFrame:
    """From (key, text), rows of (key, at, windows): runs of 200-byte windows that also start elsewhere."""
    kind = docs.schema["key"].dataType.simpleString()
    added = {name: pa.list_(pa.int64()) for name in ("anchor", "whole", "at", "windows", "place")}
    cut = add_from_text(docs, "text", lambda: lambda texts: list(zip(*(stretches((t or "").encode("utf-8", "surrogatepass")) for t in texts), strict=True)), added)
    every = cut.select("key", F.inline(F.arrays_zip(*added)))
    anchor = Window.partitionBy("anchor")
    met = every.withColumns({"low": F.min("whole").over(anchor), "high": F.max("whole").over(anchor),
                             "copies": F.count("*").over(Window.partitionBy("anchor", "whole")),
                             "copy": F.row_number().over(Window.partitionBy("anchor", "whole").orderBy("key", "at"))})
    met = saved(met.where("copies > 1 or low <> high"))
    differing = met.where("low <> high and copy = 1")
    frequent = saved(differing.groupBy("anchor").count().where(F.col("count") > ANCHOR_STRETCHES).select("anchor"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                yield pd.concat(cut_out(batch[at : at + 200]), ignore_index=True)

    def parts(rows: DataFrame) -> DataFrame:
        wanted = rows.groupBy("key").agg(F.collect_list(F.struct("anchor", "at", "windows", "place")).alias("wanted"))
        return with_texts(docs, saved(wanted)).mapInPandas(extract, f"lead binary, anchor long, key {kind}, at long, bytes binary")

    found = met.where("copies > 1").select("key", "at", "windows")
    if not frequent.isEmpty():
        found = found.union(frequent_repeats(parts(differing.join(F.broadcast(frequent), "anchor", "left_semi")), kind))
        differing = differing.join(F.broadcast(frequent), "anchor", "left_anti")
    sorted_ = parts(differing).repartitionByRange("lead", "anchor").sortWithinPartitions("lead", "anchor")
    return found.union(sorted_.mapInPandas(compare_buckets, f"key {kind}, at long, windows long"))


def with_texts(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Joins rows that have a key with that key's text; only texts that are wanted are shuffled."""
    keys = rows.select(F.col("key").alias("_key")).distinct()
    if keys.count() <= BROADCAST_KEYS:  # else every text is shuffled
        docs = docs.join(F.broadcast(keys), F.col("key") == F.col("_key"), "left_semi")
    return docs.hint("shuffle_merge").join(rows.hint("shuffle_merge"), "key")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, n_bytes, n_removed, n_spans, kept_sha256 and, where something was removed, the bytes kept.

    A byte is removed if it lies in a 200-byte string that also starts anywhere else,
    in the same or another document. Null texts are empty. Keys may be null or repeat:
    rows are told apart by key and text, and rows equal in both are copies of each other.
    """
    ship_library(docs.sparkSession)
    named = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    spans = saved(repeated_spans(named.drop("id")).groupBy("key").agg(F.collect_list(F.struct("at", "windows")).alias("spans")))
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [without_spans(t, s) for t, s in zip(batch.text, batch.spans, strict=True)]
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=columns, index=batch.index)], axis=1)

    kind = named.schema["id"].dataType.simpleString()
    changed = with_texts(named, spans).mapInPandas(remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    keys = spans.select(F.col("key").alias("_key"))
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    whole = named.join(keys, F.col("key") == F.col("_key"), "left_anti").select(
        "id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.sha2("text", 256), F.lit(None).cast("binary"))
    return changed.union(whole).withColumnRenamed("id", key)
