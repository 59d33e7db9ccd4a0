"""Links documents whose word shingles are alike: an exact Jaccard join by prefixes under several token orders.

If two sets reach the similarity, each lacks at most a quarter of its shingles in
the other. So under any order of all shingles, the first quarter of each set and
`spare` more hold at least `spare` shingles of both. Several orders are used in turn:

1. rarest first, by counts in a sample: every set posts its first shingles, and those that
   no other set posts are dropped. Passages that many texts share come last, so they bring
   no texts together that have enough words of their own;
2. rarest first among what is left: a set drops its most frequent shingles, one fewer
   than the `spare` of the smallest set it can be similar to. At least one that two
   similar sets share always stays. What still meets forms small candidate groups;
3. rarest first within a group and two random orders: a pair is compared in full only if it
   shares enough of both prefixes under each of the three.

Equal sets count once throughout. The sample and the counts only decide how fast this is,
as any order finds every link.

A large group is compared in blocks, each with the same few sets of the whole group, which
links most copies of a text. Where a group stays in several parts, sets of different parts are
compared if they share one of their rarest shingles, by counts over whole sets: first with
one holder of the shingle, then those not yet linked with each other.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.components import connected_components, join_groups
from gridledger.llm.shingles import ODD, mix, set_hash, shingle_set
from gridledger.llm.storage import saved
from gridledger.llm.text_maps import add_from_text

PERCENT = 75
BLOCK_SETS = 400  # of which all pairs are compared
COMMON_SETS = 16  # of a large group, about, are in each of its blocks
SAMPLE = 20  # one text in so many is counted to order shingles by frequency
FEW_HOLDERS = 20
FREQUENT = 500_000  # shingles told apart by their holders, of 16 bytes each; only speed depends on it
BROADCAST_SETS = 2_000_000  # rows of two numbers
COLUMNS = 4096


def spare(size: int) -> int:
    """How many shared shingles the prefixes of two similar sets must hold, by the size of either set."""
    return min(3 + size // 16, size - size * (100 - PERCENT) // 100)


def prefix_length(size: int) -> int:
    return min(size, size * (100 - PERCENT) // 100 + spare(size))


def broadcast_counts(counts: DataFrame) -> Broadcast:
    """The most frequent shingles of (token, holders), in order, with their holders."""
    frequent = sorted((r.token, r.holders) for r in counts.orderBy(F.desc("holders"), "token").limit(FREQUENT).collect())
    return counts.sparkSession.sparkContext.broadcast(np.array([(-(1 << 63), 0), *frequent], np.int64).T.copy())


def holders_of(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many sets hold each shingle; zero for those that are not frequent."""
    known, holders = counts
    at = np.searchsorted(known, tokens, "right") - 1
    return np.where(known[at] == tokens, holders[at], 0)


def sampled_counts(docs: DataFrame, text: str) -> Broadcast:
    """Shingles that several different texts of a sample hold."""
    some = docs.where(F.xxhash64(text) % SAMPLE == 0).select(F.col(text).alias("text")).distinct()
    sets = add_from_text(some, "text", lambda: lambda texts: [[shingle_set(t).view(np.int64) for t in texts]], {"tokens": pa.list_(pa.int64())})
    return broadcast_counts(sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("holders")).where("holders > 2"))


def describe(texts: list[str | None], seen: set[int], counts: np.ndarray) -> tuple[list, list, list]:
    """Set size, set hash and, for sets not seen by this task, the prefix with frequent shingles last."""
    sizes, hashes, prefixes = [], [], []
    for text in texts:
        tokens = shingle_set(text)
        own = set_hash(tokens) if len(tokens) else None
        sizes.append(len(tokens))
        hashes.append(own)
        if own is None or own in seen:
            prefixes.append(None)
        else:
            tokens = tokens.view(np.int64)
            prefixes.append(tokens[np.argsort(holders_of(tokens, counts), kind="stable")[: prefix_length(len(tokens))]])
        if len(seen) < 1_000_000:  # only saves repeated postings
            seen.add(own)
    return sizes, hashes, prefixes


def candidate_groups(sets: DataFrame) -> DataFrame:
    """Rows of (node, root): sets that may be similar to another, by group."""
    posted = sets.where("prefix is not null").select("set_hash", "n_shingles", F.explode("prefix").alias("token"))
    holders = Window.partitionBy("token")
    shared = (posted.withColumns({"low": F.min("set_hash").over(holders), "high": F.max("set_hash").over(holders), "holders": F.count("*").over(holders)})
              .where("low <> high").groupBy("set_hash", "token").agg(F.max("holders").alias("holders"), F.max("n_shingles").alias("n")))
    frequent_first = Window.partitionBy("set_hash").orderBy(F.desc("holders"), F.desc("token"))
    smallest = F.ceil(F.col("n") * PERCENT / 100)
    spare_there = F.least(3 + F.floor(smallest / 16), smallest - F.floor(smallest * (100 - PERCENT) / 100))
    rare = shared.withColumn("place", F.row_number().over(frequent_first)).where(F.col("place") >= spare_there)
    return connected_components(rare.select(F.col("set_hash").alias("a"), F.min("set_hash").over(holders).alias("b")))


def shared_counts(tokens: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of some sets, by products of their membership tables."""
    owner = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    _, place, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    held = count[place] > 1
    owner, place = owner[held], common[place[held]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(tokens), len(tokens)), np.float32)
    for at in range(0, int(place[-1]) + 1 if len(place) else 0, COLUMNS):
        low, high = np.searchsorted(place, [at, at + COLUMNS])
        table = np.zeros((len(tokens), COLUMNS), np.float32)
        table[owner[low:high], place[low:high] - at] = 1
        total += table @ table.T
    return total.astype(np.int64)


def similar_pairs(tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of similar sets: those whose prefixes meet under each of three orders, then verified in full."""
    sizes = np.array([len(t) for t in tokens])
    need = np.array([spare(int(n)) for n in sizes])
    _, place, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    held = np.split(count[place], np.cumsum(sizes)[:-1])
    orders = [lambda own, held: np.lexsort((own, held)), lambda own, held: np.argsort(mix(own ^ ODD[4])), lambda own, held: np.argsort(mix(own ^ ODD[2]))]
    meet = np.triu(np.ones((len(tokens), len(tokens)), bool), 1)
    for order in orders:
        if meet.any():
            prefixes = [own[order(own, h)[: prefix_length(len(own))]] for own, h in zip(tokens, held, strict=True)]
            meet &= shared_counts(prefixes) >= np.minimum(need[:, None], need[None])
    one, other = np.nonzero(meet)
    if not len(one):
        return one, other
    rows, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    both = shared_counts([tokens[i] for i in rows])[place[: len(one)], place[len(one) :]]
    right = 100 * both >= PERCENT * (sizes[one] + sizes[other] - both)
    return one[right], other[right]


def rarest_shingles(sets: DataFrame) -> DataFrame:
    """From (root, node, tokens), the shingles by which similar sets must meet: (root, node, n, rarest, firsts).

    With frequent shingles last, two similar sets share one among the first quarter and
    one more of the larger set (`rarest`) and the first seventh and one more of the smaller
    (its first `firsts`).
    """
    counts = sets.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("holders")).where(F.col("holders") > FEW_HOLDERS)
    shared = broadcast_counts(counts)

    def start():
        def rarest(tokens: list[int]) -> tuple:
            own = np.array(tokens, np.int64)
            n, order = len(own), np.lexsort((own, holders_of(own, shared.value)))
            return n, own[order[: n * (100 - PERCENT) // 100 + 1]], n * (100 - PERCENT) // (100 + PERCENT) + 1

        return lambda rows: list(zip(*map(rarest, rows), strict=True))

    added = {"n": pa.int64(), "rarest": pa.list_(pa.int64()), "firsts": pa.int64()}
    return add_from_text(sets, "tokens", start, added)


def similar_among(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar."""
    one = sets.select(F.col("node").alias("a"), F.col("tokens").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("tokens").alias("of_b"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("shared"))
    return saved(both.where(100 * F.col("shared") >= PERCENT * (F.col("sizes") - F.col("shared"))).select("a", "b"))


def links_between_parts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The edges (a, b) that `links` lacks to connect all similar sets, from rows of (root, node, tokens)."""
    nodes, shingle = saved(rarest_shingles(sets)), ["root", "token"]
    near = F.least("n", "other_n") * 100 >= F.greatest("n", "other_n") * PERCENT

    def in_parts(links: DataFrame) -> DataFrame:
        """The rarest shingles, one a row, of the groups that the links leave in several parts."""
        parts = connected_components(links).select("node", F.col("root").alias("part"))
        parted = saved(nodes.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")))
        open_ = parted.groupBy("root").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high")
        return (parted.join(open_, "root", "left_semi").select("root", "node", "n", "part", "firsts", F.posexplode("rarest").alias("place", "token"))
                .withColumn("first", F.col("place") < F.col("firsts")))

    parted = in_parts(links)
    leaders = (parted.groupBy(shingle).agg(F.min(F.struct("node", "n", "part")).alias("one"), F.max("first").alias("any_first"), F.min("part").alias("low"), F.max("part").alias("high"))
               .where("any_first and low <> high").select(*shingle, F.col("one.node").alias("a"), F.col("one.n").alias("other_n"), F.col("one.part").alias("other_part")))
    led = parted.join(leaders, shingle).where((F.col("part") != F.col("other_part")) & near)
    links = links.union(similar_among(led.select("a", F.col("node").alias("b")).distinct(), sets))

    rare = in_parts(links)
    # Of two sets in different parts, one at least is not in the part of the shingle's leader.
    main = rare.groupBy(shingle).agg(F.min(F.struct("node", "part"))["part"].alias("main"))
    apart = rare.join(main, shingle).where("part <> main").select(*shingle, *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "first", "part")))
    smaller_first = F.expr("n <= other_n and first or n >= other_n and other_first")
    left = rare.join(apart, shingle).where((F.col("part") != F.col("other_part")) & near & smaller_first)
    return links.union(similar_among(left.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct(), sets))


def verified_links(docs: DataFrame, groups: DataFrame, firsts: DataFrame, key: str, text: str) -> DataFrame:
    """Edges (a, b) between similar sets. `firsts` has one document for each set; only their texts are read again."""
    blocks = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    wanted = saved(groups.join(blocks, "root").join(firsts, F.col("node") == F.col("set_hash")).select(F.col("first_key").alias("_key"), "node", "root", "blocks"))

    def members(rows: DataFrame, read: Callable[[str], tuple], added: dict[str, pa.DataType]) -> DataFrame:
        rows = F.broadcast(rows) if rows.count() <= BROADCAST_SETS else rows  # else the texts are shuffled
        texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(rows, "_key").drop("_key")
        return add_from_text(texts, "text", lambda: lambda some: list(zip(*map(read, some), strict=True)), added)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = [set_hash(np.frombuffer(t, np.uint64)) for t in group.tokens]  # another where a key repeats with another text
        group = group[group.node == own].drop_duplicates("node")
        nodes = group.node.to_numpy()
        if len(nodes) < 2:
            return pd.DataFrame({"a": nodes[:0], "b": nodes[:0]})
        one, other = similar_pairs([np.frombuffer(t, np.uint64) for t in group.tokens])
        # One edge for each set but the first of its component says as much as all pairs.
        root = join_groups(np.arange(len(nodes)), one, other)
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    shown = F.expr(f"if(blocks > 1 and pmod(xxhash64(node, 1), blocks * {max(1, BLOCK_SETS // COMMON_SETS)}) = 0, sequence(0, blocks - 1), array(cast(pmod(xxhash64(node), blocks) as int)))")
    sets = members(wanted, lambda t: (shingle_set(t).tobytes(),), {"tokens": pa.binary()}).withColumn("block", F.explode(shown))
    links = saved(sets.groupBy("root", "block").applyInPandas(compare, "a long, b long"))

    # Sets of different blocks may still lack a link where a group is left in parts.
    split = wanted.where("blocks > 1")
    parts = split.join(connected_components(links).withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
    open_ = saved(parts.groupBy("root").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("root"))
    if open_.isEmpty():
        return links

    def described(text: str) -> tuple[np.ndarray, int]:
        tokens = shingle_set(text)
        return tokens.view(np.int64), set_hash(tokens)

    sets = members(saved(split.join(open_, "root", "left_semi")), described, {"tokens": pa.list_(pa.int64()), "own": pa.int64()})
    return links.union(links_between_parts(saved(sets.where("own = node").select("root", "node", "tokens").dropDuplicates(["node"])), links))


def join_shingles(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, n_shingles and component_id, the smallest key it is linked to by similar texts.

    Texts without words are linked with nothing. Rows that repeat a key are judged
    each by its own text. A row without a key gets the component of the texts it
    equals, or null.
    """
    counts = sampled_counts(docs, text)

    def start():
        seen: set[int] = set()
        return lambda texts: describe(texts, seen, counts.value)

    sets = saved(add_from_text(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", start,
                               {"n_shingles": pa.int64(), "set_hash": pa.int64(), "prefix": pa.list_(pa.int64())}))
    firsts = sets.where("set_hash is not null").groupBy("set_hash").agg(F.min("key").alias("first_key"))
    links = connected_components(verified_links(docs, saved(candidate_groups(sets)), firsts, key, text))
    rooted = firsts.join(links, F.col("set_hash") == F.col("node"), "left").select("set_hash", "first_key", F.coalesce("root", "set_hash").alias("root"))
    rooted = saved(rooted)
    smallest = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("set_hash").alias("_set"), "component_id")
    return (sets.drop("prefix").join(named, F.col("set_hash") == F.col("_set"), "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")))
