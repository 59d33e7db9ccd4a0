"""Document fingerprints as invertible Bloom lookup tables of paragraph digests.

A fingerprint is a table of cells. Each paragraph digest is added to three cells,
which hold a count, the exclusive or of their digests and that of their check
values. Subtracting the tables of two versions cancels what they share; peeling
then takes digests out of cells that hold exactly one, until all that differ are
recovered. If some are stuck, both tables are built anew at twice the size and
with other bits of the digests choosing the cells.

Tables are made of groups of 48 cells, with one group for every dozen digests or
so, and each group is built and peeled from its own digests alone. Digests are dealt to
the groups in two steps, so a long text costs little more than many short ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.key_blocks import block_of, block_tops

PIECE = r"[^\n]{1,100}[^\n.!?]{0,100}[.!?]*"  # a line; a long one is cut at the first sentence end after 100 characters, or at 200
GROUP_DIGESTS = 12
PART = 16  # cells in each of a group's three parts
CHOICES = (0, 4, 32, 36)  # first bit of a digest that chooses its cells, by attempt
RETRIES = 4


def paragraph_digests(text: str) -> str:
    """SQL for the distinct digests of a text's paragraphs; long lines count as several. Null is empty."""
    return f"array_distinct(transform(regexp_extract_all(coalesce({text}, ''), r'{PIECE}', 0), p -> xxhash64(p)))"


def group_count(digests: str) -> str:
    """SQL for the number of cell groups of a table, a power of two."""
    return f"cast(pow(2, ceil(log2(greatest(size({digests}), 1) / {GROUP_DIGESTS}D + 0.5D))) as int)"


def in_cell(digest: str, cell: str, first_bit: int) -> str:
    """SQL for whether a digest belongs to a cell: four of its bits choose one in each of a group's three parts."""
    return f"(shiftrightunsigned({digest}, 8 * ({cell} div {PART}) + {first_bit}) & {PART - 1}) = {cell} % {PART}"


def for_each_group(one: str, other: str, groups: str, make: Callable[[str, str], str]) -> str:
    """SQL for an array of what `make` gives for each group's own digests of two arrays.

    Digests are dealt to the groups in two steps, first to about the root of their number, so
    that a long text is not searched through once for every group.
    """
    def dealt(one: str, other: str, mask: str, to: str) -> str:
        return f"array(named_struct('a', filter({one}, d -> (hash(d) & ({mask} - 1)) = {to}), 'b', filter({other}, d -> (hash(d) & ({mask} - 1)) = {to})))"

    group = f"transform({dealt('near.a', 'near.b', groups, 'g')}, own -> {make('own.a', 'own.b')})[0]"
    some = f"transform({dealt(one, other, 'low', 'l')}, near -> transform(sequence(l, {groups} - 1, low), g -> {group}))[0]"
    return f"transform(array(cast(pow(2, floor(log2({groups}) / 2)) as int)), low -> flatten(transform(sequence(0, low - 1), l -> {some})))[0]"


def sketch(digests: str, first_bit: int = 0) -> str:
    """SQL for the table of one group's digests: an array of 48 cells (n, k, x)."""
    cell = "named_struct('n', size(m), 'k', aggregate(m, 0L, (a, d) -> a ^ d), 'x', aggregate(m, 0, (a, d) -> a ^ hash(d)))"
    chosen = f"filter({digests}, d -> (shiftrightunsigned(d, bit) & {PART - 1}) = c)"  # as in_cell, part by part
    return f"flatten(transform(array({first_bit}, {first_bit + 8}, {first_bit + 16}), bit -> transform(sequence(0, {PART - 1}), c -> transform(array({chosen}), m -> {cell})[0])))"


def subtract(one: str, other: str) -> str:
    """SQL for the cell-wise difference of two groups' tables."""
    return f"zip_with({one}, {other}, (p, q) -> named_struct('n', p.n - q.n, 'k', p.k ^ q.k, 'x', p.x ^ q.x))"


def peel(table: str, first_bit: int = 0) -> str:
    """SQL for the digests that two versions of a group do not share, from their difference; null if some cannot be recovered."""
    single = "array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 and hash(c.k) = c.x), c -> named_struct('n', c.n, 'k', c.k)))"
    take = f"transform(s.cells, (c, i) -> aggregate(filter(found, p -> {in_cell('p.k', 'i', first_bit)}), c, (a, p) -> named_struct('n', a.n - p.n, 'k', a.k ^ p.k, 'x', a.x ^ hash(p.k))))"
    round_ = f"transform(array({single}), found -> if(size(found) = 0, s, named_struct('cells', {take}, 'got', concat(s.got, transform(found, p -> p.k)))))[0]"
    start = f"named_struct('cells', {table}, 'got', cast(array() as array<bigint>))"
    return f"aggregate(sequence(1, 12), {start}, (s, r) -> {round_}, s -> if(forall(s.cells, c -> c.n = 0 and c.k = 0), s.got, null))"


def differing_digests(one: str, other: str) -> str:
    """SQL for the digests of paragraphs that only one of two texts has, given both texts' digests.

    Tables have the larger text's own size. A group that cannot be peeled is built anew from its
    digests in twice as many parts, with other bits choosing the cells, and so on. Null is left only
    if all attempts fail, which 64-bit digests make practically impossible.
    """
    def attempt(i: int, one: str, other: str) -> str:
        bit = CHOICES[i % len(CHOICES)]
        if not i:
            return peel(subtract(sketch(one, bit), sketch(other, bit)), bit)
        own = [f"filter({side}, d -> (shiftrightunsigned(hash(d), 20) & {(1 << i) - 1}) = h)" for side in (one, other)]
        parts = f"transform(sequence(0, {(1 << i) - 1}), h -> {peel(subtract(*(sketch(side, bit) for side in own)), bit)})"
        return f"transform(array({parts}), all -> if(exists(all, a -> a is null), null, flatten(all)))[0]"

    tries = for_each_group(one, other, "w", lambda a, b: f"coalesce({', '.join(attempt(i, a, b) for i in range(RETRIES + 1))})")
    return f"transform(array(greatest({group_count(one)}, {group_count(other)})), w -> transform(array({tries}), all -> if(exists(all, a -> a is null), null, flatten(all)))[0])[0]"


def likeness(one: str, other: str) -> str:
    """SQL for the shared part of both texts' paragraphs, from 0 to 1, by what their tables' difference recovers; 1 for two empty texts."""
    both = f"(size({one}) + size({other}))"
    return f"transform(array(size({differing_digests(one, other)})), d -> if({both} = 0, 1D, ({both} - d) / cast({both} + d as double)))[0]"


def printed(table: str) -> str:
    """SQL for a table as text: one hexadecimal run for each cell in use, after its place."""
    cell = "if(c.n = 0, '', concat(hex(i), ':', hex(c.n), '.', hex(c.k)))"
    return f"array_join(filter(transform(flatten({table}), (c, i) -> {cell}), t -> t != ''), ' ')"


def fingerprint(digests: str) -> str:
    """SQL for the printed table at the text's own size; equal texts have equal fingerprints."""
    table = for_each_group(digests, "array()", "w", lambda own, _: sketch(own))
    return f"transform(array({group_count(digests)}), w -> concat(w, '|', {printed(table)}))[0]"


def next_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of (key, text, next_text): next is the document of the next smaller key, and the largest after the last.

    Each block of keys gets a copy of the row that follows it, so a text moves
    once, plus one in a block. Null keys form a circle of their own. A lone
    document follows itself.
    """
    tops = block_tops(docs, key)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("block", block_of(F.col("key"), tops))
    top = F.get(F.lit(tops), F.col("block") - 1) if tops else F.lit(None)
    follows = F.when(F.col("block") == 1, len(tops)).otherwise(F.col("block") - 1)
    places = F.when(F.col("key") == top, F.array("block", -follows)).otherwise(F.array("block"))
    rows = rows.select("key", "text", F.explode(places).alias("place")).withColumn("block", F.abs("place"))
    order = Window.partitionBy("block").orderBy(F.col("place") < 0, F.desc("key"), F.xxhash64("text"))
    rows = rows.select("key", "text", "place", F.lead("text").over(order).alias("next_text"))
    return rows.where("place >= 0").select("key", "text", F.coalesce("next_text", "text").alias("next_text"))


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Adds fingerprints and likenesses to rows with text, edited_text and next_text.

    A generator makes the digests, as the optimizer would otherwise copy their expressions
    into those of the tables, and each text would be read again for every group of cells.
    """
    columns = {"_own": "text", "_edited": "edited_text", "_following": "next_text"}
    digests = ", ".join(f"'{name}', {paragraph_digests(text)}" for name, text in columns.items())
    pairs = pairs.select("*", F.expr(f"inline(array(named_struct({digests})))"))
    return pairs.select("*", F.expr(fingerprint("_own")).alias("fingerprint"), F.expr(fingerprint("_edited")).alias("edited_fingerprint"),
                        F.expr(likeness("_own", "_edited")).alias("near_edited"), F.expr(likeness("_own", "_following")).alias("near_next")).drop(*columns)
