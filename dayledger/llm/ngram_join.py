"""Documents whose sets of word n-grams are alike, joined through R-trees of count vectors.

An n-gram set becomes a point: its n-grams are hashed into groups and counted.  Two sets share at most
the sum of the smaller counts, and the same holds between a set and the largest counts in a box, so an
R-tree over the points leaves out whole boxes that cannot reach the similarity asked for.  Larger sets
have more groups, so that unrelated sets are told apart at any size; a larger set is folded to the groups
of a smaller one to compare them.  Pairs that pass are verified on the n-gram sets themselves.

Points only need comparing where they can be alike: two sets that are share one of their first
``(1 - similarity) * size + 1`` n-grams in any fixed order.  Each n-gram is a bucket of the sets that
have it so early; n-grams of many documents are put last in the order, which keeps buckets small
without leaving a pair out.  Unrelated sets also meet in buckets, the more the larger the table.  So a bucket
is first taken apart by coarse counts of a few bytes, into sets that can be alike by them.  Only what is then
left together gets its full counts, in one tree for each number of groups.

Only the connected groups are asked for, so a group of copies is not compared pair by pair.  Equal sets are
one point.  First each point is verified against its nearest neighbour in the tree, then against the nearest
of another group; only pairs that are still in different groups are then verified one and all.

Documents with fewer than ``n`` words have their whole sequence as the only n-gram; null, empty and
blank texts have none and are linked with nothing.  Repeated rows are alike.  Null ids are never a
component's id unless it has no other; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.components import connected
from dayledger.llm.frames import row_key, whole_groups
from dayledger.llm.words import Block, RollingHash, blocks, mix, split_words
from dayledger.session import settled, write_once

WORDS = 4
PERCENT = 85
#: Groups hold one or two n-grams each, from the least to the most groups.  The most still tell sets of 100,000 apart.
LEAST_GROUPS, MOST_GROUPS = 64, 4096
PER_GROUP = 2
COUNT = np.uint16
#: A set's coarse counts take one byte each.  A count of ``FULL`` may stand for more and rules nothing out.
COARSE_GROUPS, FULL = 128, 255
#: Larger buckets are left to the trees, which do not compare all pairs of their sets.
MOST_TAKEN_APART = 1000
LEAF = 32
#: N-grams of fewer documents than one in so many may fill a bucket, so buckets stay small in large tables too.
COMMON_SHARE = 10_000
#: Pairs are compared in parts that each move about one in ``PARTS`` of all n-grams, to spare the disks.
PARTS = 4
FEW_SAMPLES = 500_000
PROFILE = "doc_id long, row_key long, set_key long, n_shingles long, early array<long>, counts binary, coarse binary"


def shingles(block: Block, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every document of a block."""
    words = split_words(block, lower=True)
    rolling = RollingHash(words.hashes)
    grams = rolling.windows(n)
    for low, high in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        if high - low >= n:
            yield np.unique(grams[low : high - n + 1])
        else:
            yield rolling.slices(np.array([low]), np.array([high]))[: high > low]


def groups_for(size: int) -> int:
    """The number of groups, a power of two, that a set of ``size`` n-grams is counted in."""
    return min(max(LEAST_GROUPS, 1 << (max(size - 1, 0) // PER_GROUP).bit_length()), MOST_GROUPS)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """Counts in fewer groups, as if the n-grams had been counted in these."""
    return counts if len(counts) == groups else counts.reshape(-1, groups).sum(axis=0, dtype=np.int32)


def group_counts(grams: np.ndarray, groups: int) -> np.ndarray:
    """How many of the n-grams fall into each group."""
    return np.bincount((grams >> np.uint64(7)).astype(np.int64) % groups, minlength=groups)


def common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that about one in ``COMMON_SHARE`` documents or more have; there are at most
    ``COMMON_SHARE`` times as many as an average document has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams for block in blocks(batch["text"]) for grams in shingles(block, n)]
            grams = np.sort(np.concatenate(sets or [np.zeros(0, np.uint64)]))
            edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1], [True]])[: len(grams) + 1])
            counts = np.diff(edges)
            often = counts >= max(3, len(batch) / COMMON_SHARE / 2)
            yield pa.record_batch(
                [pa.array(grams[edges[:-1][often]].view(np.int64)), pa.array(counts[often])], ["gram", "documents"]
            )

    counts = docs.select("text").mapInArrow(run, "gram long, documents long").groupBy("gram").agg(F.sum("documents").alias("n"))
    least = max(10, docs.count() // COMMON_SHARE)
    return np.sort(counts.where(F.col("n") >= least).select("gram").toArrow()["gram"].to_numpy().view(np.uint64))


def profiles(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Every document's set: a key that equal sets share, its size, its first n-grams and group counts."""
    common = common_shingles(docs, n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch["text"]):
                for grams in shingles(block, n):
                    size = len(grams)
                    at = np.minimum(np.searchsorted(common, grams), max(len(common) - 1, 0))
                    late = common[at] == grams if len(common) else np.zeros(size, bool)
                    early = np.concatenate([grams[~late], grams[late]])[: size - (percent * size + 99) // 100 + 1]
                    counts = group_counts(grams, groups_for(size)).astype(COUNT)
                    coarse = np.minimum(group_counts(grams, COARSE_GROUPS), FULL).astype(np.uint8)
                    key = mix(mix(grams).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]
                    rows.append((key, size, early.view(np.int64), counts.tobytes(), coarse.tobytes()))
            keys, sizes, early, counts, coarse = zip(*rows, strict=True) if rows else [[]] * 5
            columns = pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(list(early), pa.list_(pa.int64()))
            columns += pa.array(counts, pa.binary()), pa.array(coarse, pa.binary())
            names = ["doc_id", "row_key", "set_key", "n_shingles", "early", "counts", "coarse"]
            yield pa.record_batch([batch["doc_id"], batch["row_key"], *columns], names)

    return docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(run, PROFILE)


def _buckets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Sets that share an n-gram and are near in size; the bucket's name tells its members, so equal buckets meet."""
    for table in whole_groups(batches, "gram", 8 << 20):
        grams, sizes, keys = (table[c].to_numpy() for c in ("gram", "n_shingles", "set_key"))
        new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])])
        yield named_buckets(np.cumsum(new), keys)


def may_be_near(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with the coarse counts ``a`` and ``b``, and ``sizes`` n-grams in both together, can be alike."""
    least = np.minimum(a, b)
    return ((100 + percent) * least.sum(axis=-1, dtype=np.int64) >= percent * sizes) | (least == FULL).any(axis=-1)


def parts_of_bucket(coarse: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """A number for every set of a bucket, the same for all that are connected by pairs that can be alike."""
    part, left, found = np.full(len(coarse), -1), np.arange(len(coarse)), 0
    while len(left):
        waiting, left = [left[0]], left[1:]
        part[waiting[0]] = found
        while waiting and len(left):
            i = waiting.pop()
            near = may_be_near(coarse[i], coarse[left], sizes[i] + sizes[left], percent)
            part[left[near]] = found
            waiting += left[near].tolist()
            left = left[~near]
        found += 1
    return part


def _taken_apart(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Buckets without the sets that cannot be alike any other one in them."""
    for table in whole_groups(batches, "bucket", 4 << 20):
        buckets, keys, sizes = (table[c].to_numpy() for c in ("bucket", "set_key", "n_shingles"))
        coarse = np.frombuffer(b"".join(table["coarse"].to_pylist()), np.uint8).reshape(-1, COARSE_GROUPS)
        edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
        counts = np.diff(edges)
        part = np.repeat(edges[:-1], counts)
        twos = edges[:-1][counts == 2]
        apart = twos[~may_be_near(coarse[twos], coarse[twos + 1], sizes[twos] + sizes[twos + 1], percent)]
        part[apart + 1] += 1
        for low, count in zip(edges[:-1].tolist(), counts.tolist(), strict=True):
            if 2 < count <= MOST_TAKEN_APART:
                part[low : low + count] += parts_of_bucket(coarse[low : low + count], sizes[low : low + count], percent)
        order = np.argsort(part, kind="stable")
        yield named_buckets(part[order], keys[order])


def named_buckets(numbers: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """``bucket`` and ``set_key`` of sets in the order of their bucket's number; a set alone in its bucket goes."""
    starts = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    names = np.add.reduceat(mix(keys.view(np.uint64)), starts).view(np.int64)
    counts = np.diff(np.append(starts, len(keys)))
    together = np.repeat(counts > 1, counts)
    found = np.unique(np.stack([np.repeat(names, counts)[together], keys[together]]), axis=1)
    return pa.record_batch([pa.array(found[0]), pa.array(found[1])], ["bucket", "set_key"])


class CountTree:
    """An R-tree over count vectors: leaves of near points, and boxes with the largest counts in each."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.sizes, self.percent = counts.sum(axis=1), percent
        self.order = self.packed(counts, np.arange(len(counts)), 0)
        self.counts, self.sizes = counts[self.order], self.sizes[self.order]
        self.starts = np.arange(0, len(counts), LEAF)
        self.largest = np.maximum.reduceat(self.counts, self.starts)
        self.smallest_size = np.minimum.reduceat(self.sizes, self.starts)

    def packed(self, counts: np.ndarray, points: np.ndarray, level: int) -> np.ndarray:
        """Points in leaf order: halved along the widest coordinate until a leaf holds them."""
        if len(points) <= LEAF:
            return points
        own = counts[points]
        order = np.argsort(own[:, np.argmax(own.std(axis=0))], kind="stable")
        middle = (len(points) // 2 + LEAF - 1) // LEAF * LEAF
        halves = points[order[:middle]], points[order[middle:]]
        return np.concatenate([self.packed(counts, half, level + 1) for half in halves])

    def enough(self, shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * shared >= self.percent * sizes

    def near(self, leaf: int, other: int) -> tuple[np.ndarray, np.ndarray]:
        """For the points of two leaves: the most they can share, as a part of their sizes, and whether it is enough."""
        a, b = (slice(self.starts[x], self.starts[x] + LEAF) for x in (leaf, other))
        shared = np.minimum(self.counts[a, None], self.counts[None, b]).sum(axis=2)
        sizes = self.sizes[a, None] + self.sizes[None, b]
        return shared / np.maximum(sizes, 1), self.enough(shared, sizes)

    def reachable(self, leaf: int, leaves: np.ndarray) -> np.ndarray:
        """Those of ``leaves`` whose boxes may hold a partner for a point of ``leaf``."""
        shared = np.minimum(self.largest[leaf], self.largest[leaves]).sum(axis=1)
        return leaves[self.enough(shared, self.smallest_size[leaf] + self.smallest_size[leaves])]


def candidate_pairs(counts: np.ndarray, groups: np.ndarray | None, every: bool, percent: int) -> np.ndarray:
    """Pairs of points that may be alike: each one's nearest by the tree, or ``every`` pair; never within one group.

    Without ``groups`` the nearest is looked for in the point's own leaf, and leaves are linked in a row.
    """
    tree, found = CountTree(counts, percent), []
    first_round = groups is None
    own = np.arange(len(counts)) if first_round else groups[tree.order]
    leaves = np.arange(len(tree.starts))
    best, partner = np.zeros(len(counts)), np.full(len(counts), -1)
    for leaf in leaves:
        others = leaves[leaf : leaf + 2] if first_round else tree.reachable(leaf, leaves[leaf if every else 0 :])
        a = np.arange(tree.starts[leaf], min(tree.starts[leaf] + LEAF, len(counts)))
        for other in others:
            b = np.arange(tree.starts[other], min(tree.starts[other] + LEAF, len(counts)))
            apart = own[a][:, None] != own[b][None]
            if not apart.any():
                continue
            share, good = tree.near(leaf, other)
            good &= apart
            if every:
                rows, columns = np.nonzero(good)
                found.append(np.stack([a[rows], b[columns]]))
            elif first_round and other != leaf:
                if good.any():
                    row, column = np.unravel_index(np.argmax(np.where(good, share, 0)), good.shape)
                    found.append(np.array([[a[row]], [b[column]]]))
            else:
                share = np.where(good, share, 0)
                column = share.argmax(axis=1)
                top = share[np.arange(len(a)), column]
                better = top > best[a]
                best[a[better]], partner[a[better]] = top[better], b[column[better]]
    linked = np.flatnonzero(partner >= 0)
    found.append(np.stack([linked, partner[linked]]))
    return tree.order[np.concatenate(found, axis=1)]


def near_pairs(counts: list[np.ndarray], groups: np.ndarray | None, every: bool, percent: int) -> np.ndarray:
    """``candidate_pairs`` of the points of a bucket, looked for among those near in size."""
    sizes = np.array([own.sum() for own in counts], np.int64)
    widths, found = np.array([len(own) for own in counts]), [np.zeros((2, 0), np.int64)]
    for width in np.unique(widths).tolist():
        # larger sets than this have too many n-grams for those counted in ``width`` groups
        reached = (widths == width) | ((widths > width) & (percent * sizes <= 100 * PER_GROUP * width))
        points = np.flatnonzero(reached)
        if len(points) > 1:
            level = np.stack([folded(counts[i], width) for i in points])
            pairs = points[candidate_pairs(level, None if groups is None else groups[points], every, percent)]
            found.append(pairs[:, (widths[pairs] == width).any(axis=0)])
    return np.concatenate(found, axis=1)


def near_twos(counts: list[np.ndarray], firsts: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``firsts`` whose point may be alike the next one."""
    widths = np.array([min(len(counts[i]), len(counts[i + 1])) for i in firsts.tolist()], np.int64)
    near = [firsts[:0]]
    for width in np.unique(widths).tolist():
        own = firsts[widths == width]
        for part in np.array_split(own, 1 + len(own) * width // (1 << 20)):
            a, b = (np.stack([folded(counts[i], width) for i in (part + k).tolist()]) for k in (0, 1))
            shared, sizes = np.minimum(a, b).sum(axis=1), a.sum(axis=1) + b.sum(axis=1)
            near.append(part[(100 + percent) * shared >= percent * sizes])
    return np.concatenate(near)


def _tree_pairs(batches: Iterator[pa.RecordBatch], every: bool, percent: int) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "bucket", 4 << 20):
        buckets, keys = table["bucket"].to_numpy(), table["set_key"].to_numpy()
        counts = [np.frombuffer(own, COUNT) for own in table["counts"].to_pylist()]
        roots = table["root"].to_numpy() if "root" in table.column_names else None
        edges = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]]))
        twos = near_twos(counts, edges[:-1][np.diff(edges) == 2], percent)
        found = [np.stack([twos, twos + 1])]
        for low, high in zip(edges.tolist(), edges[1:].tolist(), strict=False):
            if high - low > 2:
                found.append(low + near_pairs(counts[low:high], None if roots is None else roots[low:high], every, percent))
        pairs = np.sort(keys[np.concatenate(found, axis=1)], axis=0)
        pairs = np.unique(pairs, axis=1)
        yield pa.record_batch([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _wanted_sets(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.tobytes() for block in blocks(batch["text"]) for grams in shingles(block, n)]
            yield pa.record_batch([batch["set_key"], pa.array(sets, pa.binary())], ["set_key", "grams"])

    return run


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for a, b in zip(batch["grams"], batch["other_grams"], strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            good.append((100 + percent) * shared >= percent * (len(a) + len(b)))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def sets_of(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int) -> DataFrame:
    """``set_key`` and ``grams`` of the sets in ``pairs``, from the text of one document for each."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    samples = write_once(docs.sparkSession, wanted.join(classes.select("set_key", "row_key"), "set_key"), "ngram-samples")
    # a few samples go to the texts, so that only the texts they name are moved
    way = "broadcast" if samples.count() <= FEW_SAMPLES else "shuffle_hash"
    texts = docs.select(row_key().alias("row_key"), "text").join(samples.hint(way), "row_key")
    once = texts.dropDuplicates(["row_key"]).select("set_key", "text")
    return once.mapInArrow(_wanted_sets(n), "set_key long, grams binary")


def alike_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose n-gram sets are alike, compared in parts that each move a share of the sets."""
    sets = write_once(docs.sparkSession, sets_of(docs, classes, pairs, n), "ngram-sets")
    sizes = classes.select(F.col("set_key").alias("a"), "n_shingles")
    moved = pairs.join(sizes, "a").agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, round(PARTS * moved / (sizes.agg(F.sum("n_shingles")).first()[0] or 1)))
    left = sets.select(F.col("set_key").alias("a"), "grams")
    right = sets.select(F.col("set_key").alias("b"), F.col("grams").alias("other_grams"))
    good = []
    for part in range(parts):
        here = F.pmod(F.xxhash64("a"), F.lit(parts)) == part
        own = pairs.where(here)
        others = right.join(own.select("b").distinct(), "b", "left_semi")
        compared = own.join(left.where(here), "a").join(others, "b").select("a", "b", "grams", "other_grams")
        good.append(write_once(docs.sparkSession, compared.mapInArrow(partial(_alike, percent=percent), "a long, b long"), "ngram-links"))
    return reduce(DataFrame.union, good)


def linked_sets(docs: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """``node`` and ``root``: the connected groups of alike n-gram sets."""
    spark = docs.sparkSession
    early = classes.select("set_key", "n_shingles", F.explode("early").alias("gram"))
    early = early.repartition("gram").sortWithinPartitions("gram", "n_shingles")
    buckets = early.mapInArrow(partial(_buckets, percent=percent), "bucket long, set_key long").distinct()
    buckets = write_once(spark, buckets, "ngram-buckets")
    coarse = buckets.join(classes.select("set_key", "n_shingles", "coarse"), "set_key")
    coarse = coarse.repartition("bucket").sortWithinPartitions("bucket", "set_key").select("bucket", "set_key", "n_shingles", "coarse")
    buckets = coarse.mapInArrow(partial(_taken_apart, percent=percent), "bucket long, set_key long").distinct()
    buckets = write_once(spark, buckets, "ngram-buckets")

    tested = links = roots = None
    for every in (False, False, True):
        open_buckets = buckets
        if roots is not None:
            rooted = buckets.join(roots.select(F.col("node").alias("set_key"), "root"), "set_key", "left")
            rooted = rooted.withColumn("root", F.coalesce("root", "set_key"))
            # the only pair of two sets was looked at in the first turn
            several = rooted.groupBy("bucket").agg((F.min("root") < F.max("root")).alias("several"), F.count("*").alias("n"))
            open_buckets = rooted.join(several.where("several and n > 2").select("bucket"), "bucket", "left_semi")
        # counts come last: a join by bucket just before the trees could leave a bucket's sets in several tasks
        ordered = open_buckets.join(classes.select("set_key", "counts"), "set_key").repartition("bucket").sortWithinPartitions("bucket", "set_key")
        pairs = ordered.mapInArrow(partial(_tree_pairs, every=every, percent=percent), "a long, b long").distinct()
        pairs = pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")
        pairs = write_once(spark, pairs, "ngram-pairs")
        good = settled(spark, "ngram-links", partial(alike_pairs, docs, classes, pairs, n, percent))
        tested = pairs if tested is None else tested.union(pairs)
        links = good if links is None else links.union(good)
        roots = connected(links)
    return roots


def grouped(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, the ``root`` of its group and the group's least id, for every row."""
    return settled(docs.sparkSession, "ngram-groups", partial(_grouped, docs, n, percent))


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    known = write_once(docs.sparkSession, profiles(docs, n, percent), "ngram-profiles")
    classes = known.where("n_shingles > 0").groupBy("set_key").agg(
        *(F.first(c).alias(c) for c in ("row_key", "n_shingles", "early", "counts", "coarse")), F.min("doc_id").alias("least_id")
    )
    classes = write_once(docs.sparkSession, classes, "ngram-classes")
    roots = linked_sets(docs, classes, n, percent)
    of_set = classes.select("set_key", "least_id").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    of_set = of_set.withColumn("root", F.coalesce("root", "set_key"))
    least = of_set.groupBy("root").agg(F.min("least_id").alias("component_id"))
    of_set = of_set.join(least, "root").select("set_key", "root", "component_id")
    found = known.select("doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return found.join(of_set, "set_key", "left").drop("set_key")


def ngram_groups(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id that links of alike documents lead to."""
    return grouped(docs, n, percent).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The document with the least id of every group of alike ones, with all its columns; blank ones all differ."""
    found = grouped(docs, n, percent)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("least")
    firsts = found.where("n_shingles > 0").groupBy("root").agg(least).select("least.row_key")
    kept = firsts.union(found.where("n_shingles = 0").select("row_key")).distinct().toDF("_row_key")
    joined = docs.withColumn("_row_key", row_key()).join(kept.hint("shuffle_hash"), "_row_key")
    return joined.dropDuplicates(["_row_key"]).select(*docs.columns)


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of alike documents for every row of ``documents``."""
    return ngram_groups(spark.read.parquet(f"{tables}/documents.parquet"))
