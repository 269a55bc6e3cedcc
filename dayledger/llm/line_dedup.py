"""Fuzzy line deduplication with Spark's own functions only.

Lines are compared by their letters and digits in lower case, with single spaces between words; lines
without any are compared as they stand.  Each distinct line gets a 128-bit SimHash of sixteen blocks.  A word
votes in one block only, picked by its hash, and with as many votes as it has characters.  It votes once, however
often the line has it; else the common words of a language would make long unrelated lines look alike.  So a changed word
disturbs two blocks at most and leaves the other blocks bit for bit as they are.  By the pigeonhole principle
the changes of a near copy leave a run of neighbouring blocks alone.  Each block that has words starts a key:
it and the blocks after it, until they hold ``KEY_CHARS`` characters of words.  Short lines thus need more
blocks to agree than long ones, which keeps unrelated lines that share a common word apart.  Lines of up to
``FEW_WORDS`` words may have no block to spare; they also have a key for all words but one, in turn.

Lines that share a key and have similar SimHashes are linked when their edit distance is at most a fifth of the
longer line.  Pairs of short lines are compared by the texts kept with their fingerprints.  Of every connected group of lines the first occurrence stays, in the order of document id and line
number.  Each line is first compared with the first line of its keys, which joins most copies.  Then all lines of
a key that are still in different groups are compared.

Blank lines, empty texts and null texts have nothing to compare and stay; an empty table stays empty.  Very long
lines are compared whole.  Null ids come last in the order.  Repeated rows (same id and text) are judged alike, so
their first occurrence stays in each.  Other columns than ``doc_id`` and ``text`` are passed through, whatever
their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm.components import connected
from dayledger.llm.frames import row_key
from dayledger.session import settled, write_once

SIMILARITY = 0.8
BLOCKS = 16
LEAST_BLOCKS = 3
#: Two or three words; 14 leave half of the unrelated pairs but miss more of the lines of five or six words.
KEY_CHARS = 10
FEW_WORDS = 8
#: What a lane of 16 bits can hold below its guard bit.  In longer lines each word has one vote, and from
#: ``HUGE_LINE`` characters on an even share of the words votes, picked by their hashes.
GUARD_BIT = 14
LANE_ROOM = (1 << GUARD_BIT) - 1
HUGE_LINE = 1 << 19
#: Lines up to this length keep their text beside the fingerprint.  Most unrelated pairs are of such lines.
SHORT_LINE = 128
#: Of 128 bits.  Of alike lines 99 in 100 differ in fewer, and of unrelated ones with a common key one in 20.
MAX_DISTANCE = 28
PIECE_CHARS = 8, 4
SYMBOLS = 0xD800
#: The keys are formed and gone through in so many parts, to spare the disks.
PARTS = 4
#: So many lines can be sent to every executor.
FEW_LINES = 500_000
LAST_ID = (1 << 63) - 1
#: A product with SPREAD moves bit i of a four-bit number to bit 16 * i, where ONE_PER_LANE keeps it.
SPREAD = 1 | 1 << 15 | 1 << 30 | 1 << 45
ONE_PER_LANE = 1 | 1 << 16 | 1 << 32 | 1 << 48
GUARD = ONE_PER_LANE << GUARD_BIT


def normalised(line: str) -> Column:
    """A line as it is compared."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.coalesce(F.nullif(words, F.lit("")), F.trim(line))


def lines_of(docs: DataFrame) -> DataFrame:
    """``row_key, rank, line_no, line`` of every line that is not blank, normalised."""
    texts = docs.select(row_key().alias("row_key"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("rank"), F.split("text", "\n").alias("lines"))
    lines = texts.select("row_key", "rank", F.posexplode("lines").alias("line_no", "line")).where("trim(line) != ''")
    return lines.withColumn("line", normalised("line"))


def votes_of_bits(half: int) -> Column:
    """The votes of a word for four bits of its block, one in each 16 bits."""
    bits = F.shiftright("hash", 8 + 4 * half).bitwiseAND(15)
    return (bits * F.lit(SPREAD)).bitwiseAND(ONE_PER_LANE) * F.col("chars_of_word")


def block_votes(block: int, half: int) -> Column:
    """Votes for four bits of a block, one in each 16 bits of the sum."""
    return F.coalesce(F.sum(F.when(F.col("block") == block, F.col(f"votes_{half}")).otherwise(0)), F.lit(0))


def block_sizes(quarter: int) -> Column:
    """The characters of the words in four of the blocks, one in each 16 bits of the sum."""
    return F.coalesce(F.sum(F.when(F.shiftright("block", 2) == quarter, F.col("size")).otherwise(0)), F.lit(0))


def lane(column: str, i: int) -> Column:
    return F.shiftrightunsigned(column, 16 * i).bitwiseAND(65535)


def majority(block: int, half: int) -> Column:
    """For four bits of a block, ``GUARD``'s bit of the lane where most votes are for them.

    Taking all four at once keeps the generated code small enough to be compiled.
    """
    least = F.shiftrightunsigned(lane(f"sizes_{block // 4}", block % 4), 1) + 1
    return (F.col(f"votes_{block}_{half}").bitwiseOR(F.lit(GUARD)) - least * F.lit(ONE_PER_LANE)).bitwiseAND(F.lit(GUARD))


def fingerprint(half: int) -> Column:
    """Eight blocks of the SimHash, the first one highest: a bit is set where most votes of its block are for it."""
    fours = F.array(*(f"votes_{block}_{part}" for block in range(8 * half, 8 * half + 8) for part in (1, 0)))

    def append(bits: Column, most: Column) -> Column:
        four = (F.shiftrightunsigned(most, GUARD_BIT + 15 * i).bitwiseAND(1 << i) for i in range(4))
        return reduce(Column.bitwiseOR, four, F.shiftleft(bits, 4))

    return F.aggregate(fours, F.lit(0).cast("long"), append)


def filled_blocks() -> Column:
    """The characters in every block in four bits each, at most ``KEY_CHARS``."""
    sizes = [F.least(lane(f"sizes_{b // 4}", b % 4), F.lit(KEY_CHARS)) for b in range(BLOCKS)]
    return reduce(Column.bitwiseOR, [F.shiftleft(size, 4 * b) for b, size in enumerate(sizes)])


def fingerprinted(lines: DataFrame) -> DataFrame:
    """``row_key, rank, line_no, content, chars, others, short, high, low, filled``: the lines without their text.

    ``others`` has a hash of all other words for each word of a line of few words, and ``short`` the text of a short line.
    """
    keys = "row_key", "rank", "line_no", "content", "chars", "others", "short"
    hashed = lines.withColumns({"content": F.xxhash64("line"), "chars": F.length("line"), "words": F.split("line", " ")})
    others = F.expr("transform(words, word -> aggregate(words, xxhash64(word), (rest, other) -> rest ^ xxhash64(other)))")
    hashed = hashed.withColumn("others", F.when(F.size("words").between(2, FEW_WORDS), others))
    hashed = hashed.withColumn("short", F.when(F.col("chars") <= SHORT_LINE, F.col("line")))
    words = hashed.select(*keys, F.explode(F.array_distinct("words")).alias("word"))
    picked = F.expr(f"pmod(shiftrightunsigned(xxhash64(word), 32), 1 + chars div {HUGE_LINE}) = 0").cast("long")
    votes_of_word = F.when(F.col("chars") > LANE_ROOM, picked).otherwise(F.length("word").cast("long"))
    words = words.select(*keys, F.xxhash64("word").alias("hash"), votes_of_word.alias("chars_of_word"))
    block = F.col("hash").bitwiseAND(BLOCKS - 1)
    size = F.expr("shiftleft(chars_of_word, cast(16 * (hash & 3) as int))")
    # worked out once for each word, not in each of the sums
    words = words.select(*keys, block.alias("block"), size.alias("size"), *(votes_of_bits(half).alias(f"votes_{half}") for half in range(2)))
    votes = [block_votes(b, half).alias(f"votes_{b}_{half}") for b in range(BLOCKS) for half in range(2)]
    sizes = [block_sizes(quarter).alias(f"sizes_{quarter}") for quarter in range(BLOCKS // 4)]
    sums = words.groupBy(*keys).agg(*votes, *sizes)
    most = [majority(b, half).alias(f"votes_{b}_{half}") for b in range(BLOCKS) for half in range(2)]
    bits = sums.select(*keys, *most, filled_blocks().alias("filled"))
    return bits.select(*keys, fingerprint(0).alias("high"), fingerprint(1).alias("low"), "filled")


def keyed(contents: DataFrame, part: int) -> DataFrame:
    """``key``, ``content``, ``chars``, ``high`` and ``low`` for the keys that start in one part of the blocks.

    The last part also has the keys of short lines: all words but one.
    """
    line = "content", "chars", "high", "low"
    first, last = BLOCKS * part // PARTS, BLOCKS * (part + 1) // PARTS - 1
    starts = contents.select(*line, "filled", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("start"))
    turned = F.expr("shiftrightunsigned(filled, 4 * start) | shiftleft(filled, 64 - 4 * start)")
    runs = starts.withColumn("turned", turned).where("turned & 15 > 0")
    held = [F.shiftrightunsigned("turned", 4 * i).bitwiseAND(15) for i in range(BLOCKS)]
    short = [(reduce(Column.__add__, held[:n]) < KEY_CHARS).cast("int") for n in range(LEAST_BLOCKS, BLOCKS)]
    runs = runs.withColumn("n_blocks", LEAST_BLOCKS + reduce(Column.__add__, short))
    digits = F.concat(*(F.lpad(F.hex(half), 16, "0") for half in ("high", "low", "high", "low")))
    runs = runs.withColumn("digits", digits)
    runs = runs.select(F.expr("xxhash64(start, substring(digits, 2 * start + 1, 2 * n_blocks))").alias("key"), *line)
    if part < PARTS - 1:
        return runs
    return runs.union(contents.select(F.explode(F.array_distinct("others")).alias("key"), *line))


def shared_keys(contents: DataFrame) -> DataFrame:
    """``key``, ``content``, the key's ``first`` content, and whether the two ``may_be_alike`` as ``near``.

    Only keys that several distinct lines have are listed.  Of keys with two lines, only near ones are: the others have no pair left.
    """
    spark = contents.sparkSession
    return reduce(DataFrame.union, [write_once(spark, shared_part(keyed(contents, part)), "shared-keys") for part in range(PARTS)])


def shared_part(keys: DataFrame) -> DataFrame:
    """The rows of ``shared_keys`` for some of the keys."""
    keys = keys.repartition("key")
    line = [F.min_by(c, "content").alias(f"first_{c}") for c in ("chars", "high", "low")]
    firsts = keys.groupBy("key").agg(F.min("content").alias("first"), F.count("*").alias("n"), *line).where("n > 1")
    first = F.struct(*(F.col(f"first_{c}").alias(c) for c in ("chars", "high", "low"))).alias("y")
    joined = keys.join(firsts.hint("shuffle_hash"), "key").select("key", "content", "first", "n", F.struct("chars", "high", "low").alias("x"), first)
    near = F.expr(f"content != first and {may_be_alike('x', 'y')}")
    return joined.select("key", "content", "first", "n", near.alias("near")).where("n > 2 or near").drop("n")


def may_be_alike(a: str, b: str) -> str:
    """Whether the lengths and fingerprints of two lines allow them to be alike."""
    return (
        f"least({a}.chars, {b}.chars) >= {SIMILARITY} * greatest({a}.chars, {b}.chars)"
        f" and bit_count({a}.high ^ {b}.high) + bit_count({a}.low ^ {b}.low) <= {MAX_DISTANCE}"
    )


def alike_if_short(a: str, b: str) -> str:
    """``may_be_alike``, and for two short lines whether they are alike by their text."""
    within = f"levenshtein({a}.short, {b}.short, {room(left=f'{a}.short', right=f'{b}.short')}) >= 0"
    return f"{may_be_alike(a, b)} and coalesce({within}, true)"


def first_pairs(shared: DataFrame) -> DataFrame:
    """Pairs ``a`` > ``b`` of each distinct line with the first one of its keys, where they may be alike."""
    return shared.where("near").select(F.col("content").alias("a"), F.col("first").alias("b")).distinct()


def told_by_short_text(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` without those of two short lines that are not alike; ``alike`` is true for those that are, else null."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    line = F.struct("chars", "high", "low", "short").alias("line")
    short = lines.where("short is not null").select("content", line).join(wanted, "content", "left_semi")
    short = write_once(lines.sparkSession, short.dropDuplicates(["content"]), "short-lines")
    both = pairs.join(short.toDF("a", "x"), "a", "left").join(short.toDF("b", "y"), "b", "left")
    both = both.select("a", "b", F.expr(alike_if_short("x", "y")).alias("alike"))
    return write_once(lines.sparkSession, both.where("coalesce(alike, true)"), "line-pairs")


def other_pairs(
    contents: DataFrame, shared: DataFrame, roots: DataFrame, near: Callable[[str, str], str] = may_be_alike
) -> DataFrame:
    """Pairs ``a`` > ``b`` of all lines that share a key, are in different groups and pass ``near``.

    The largest group of a key is only compared with the others, so a group of very many copies is not
    gone through pair by pair.
    """
    spark = contents.sparkSession
    rooted = contents.join(roots.withColumnRenamed("node", "content"), "content", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "content")).drop("filled", "others", "row_key", "line_no")
    rooted = write_once(spark, rooted, "grouped-lines")
    parts = [shared.where(F.pmod("key", F.lit(PARTS)) == part).select("key", "content") for part in range(PARTS)]
    return reduce(DataFrame.union, [write_once(spark, pairs_across(part, rooted, near), "line-pairs") for part in parts]).distinct()


def pairs_across(keys: DataFrame, rooted: DataFrame, near: Callable[[str, str], str]) -> DataFrame:
    """The pairs of ``other_pairs`` for some of the keys."""
    lines = keys.join(rooted, "content").repartition("key")
    sizes = lines.groupBy("key", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("groups"))
    lines = lines.join(largest.where("groups > 1").drop("groups"), "key")
    lines = lines.withColumn("in_largest", F.col("root") == F.col("largest")).drop("largest")
    pairs = lines.where("not in_largest").alias("x").join(
        lines.alias("y"),
        F.expr(f"x.key = y.key and x.root != y.root and (y.in_largest or x.content > y.content) and {near('x', 'y')}"),
    )
    return pairs.select(F.greatest("x.content", "y.content").alias("a"), F.least("x.content", "y.content").alias("b")).distinct()


def linked_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the groups of distinct lines within the edit distance of one another."""
    spark = docs.sparkSession
    same = [F.first(c).alias(c) for c in ("chars", "high", "low", "filled", "others")]
    contents = lines.groupBy("content").agg(*same, F.min(F.struct("row_key", "line_no")).alias("sample"))
    contents = write_once(spark, contents.select("*", "sample.*").drop("sample"), "distinct-lines")
    shared = shared_keys(contents)
    links = settled(spark, "line-links", partial(alike_pairs, docs, contents, lines, first_pairs(shared)))
    others = other_pairs(contents, shared, connected(links)).join(first_pairs(shared), ["a", "b"], "left_anti")
    return connected(links.union(settled(spark, "line-links", partial(alike_pairs, docs, contents, lines, others))))


def alike_pairs(docs: DataFrame, contents: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose lines are alike, compared by their text."""
    told = told_by_short_text(lines, write_once(docs.sparkSession, pairs, "line-pairs"))
    pairs = told.where("alike is null").drop("alike")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct().join(contents, "content")
    wanted = wanted.groupBy("row_key").agg(F.collect_list(F.struct("content", "line_no")).alias("wanted"))
    wanted = write_once(docs.sparkSession, wanted, "wanted-lines")
    # a few wanted lines go to the texts, so that the texts are not moved
    way = "broadcast" if (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) <= FEW_LINES else "shuffle_hash"
    texts = docs.select(row_key().alias("row_key"), "text").join(wanted.hint(way), "row_key")
    texts = texts.select(F.split("text", "\n").alias("lines"), "wanted")
    texts = texts.select(F.explode(F.expr("transform(wanted, w -> struct(w.content, lines[w.line_no] as line))")).alias("found"))
    texts = texts.select("found.content", normalised("found.line").alias("line")).dropDuplicates(["content"])
    texts = write_once(docs.sparkSession, texts, "line-texts")
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return both.where(alike()).select("a", "b").union(told.where("alike").select("a", "b"))


def alike() -> str:
    """Whether ``left`` and ``right`` are within the edit distance.

    Most pairs within it are settled word by word or by the much shorter sequences of their word pieces; only the
    others are compared character by character.
    """
    return f"{near_word_by_word()} or {' or '.join(map(near_in_pieces, PIECE_CHARS))} or levenshtein(left, right, {room()}) >= 0"


def room(chars: int = 1, left: str = "left", right: str = "right") -> str:
    """The largest edit distance of alike lines, in units of ``chars`` characters."""
    return f"cast(floor({1 - SIMILARITY:.3f}D * greatest(length({left}), length({right})) / {chars}) as int)"


def near_word_by_word() -> str:
    """Whether few enough characters are in words that differ from the word at the same place in the other line.

    Replacing a word takes at most as many changes as the longer one has characters, and a word that the other line
    lacks also takes its space along.  So lines that pass are within the edit distance.
    """
    lacking = "if(a is null or b is null, 1, 0)"
    changes = f"zip_with(split(left, ' '), split(right, ' '), (a, b) -> if(a <=> b, 0, greatest(length(a), length(b)) + {lacking}))"
    return f"aggregate({changes}, 0, (sum, n) -> sum + n) <= {room()}"


def near_in_pieces(chars: int) -> str:
    """Whether few enough pieces of at most ``chars`` characters need to change.

    A changed piece is at most ``chars`` changed characters, so lines that pass are within the edit distance.
    Each piece becomes one character, picked by its hash from those below the surrogates.
    """

    def pieces(side: str) -> str:
        found = f"regexp_extract_all({side}, '[^ ]{{1,{chars - 1}}} ?| ', 0)"
        codes = f"transform({found}, piece -> lpad(hex(pmod(xxhash64(piece), {SYMBOLS})), 4, '0'))"
        return f"decode(unhex(array_join({codes}, '')), 'UTF-16BE')"

    return f"levenshtein({pieces('left')}, {pieces('right')}, {room(chars)}) >= 0"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``repeated``: the numbers (from 0) of the lines that an earlier line makes redundant."""
    return settled(docs.sparkSession, "repeated-lines", partial(_repeated_lines, docs))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    lines = write_once(docs.sparkSession, fingerprinted(lines_of(docs)), "lines")
    roots = linked_lines(docs, lines).withColumnRenamed("node", "content")
    place = F.struct("rank", "line_no", "row_key")
    firsts = lines.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).join(roots, "content", "left")
    firsts = firsts.withColumn("root", F.coalesce("root", "content"))
    groups = firsts.groupBy("root").agg(F.min("first").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    redundant = firsts.select("content", "root").join(groups, "root").select("content", "kept")
    removed = lines.join(redundant, "content").where(place != F.col("kept"))
    return removed.groupBy("row_key").agg(F.sort_array(F.collect_set("line_no")).alias("repeated"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``; documents that lose all they had are left out."""
    packed = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    joined = packed.join(repeated_lines(docs).hint("shuffle_hash"), "row_key", "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains("repeated", i)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("doc.text")).otherwise(kept)
    changed = joined.select(F.col("doc").withField("text", text).alias("doc"), "repeated")
    return changed.where("repeated is null or trim(doc.text) != ''").select("doc.*")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For every row of ``documents``: its number of lines and those that repeat an earlier line."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"), row_key().alias("row_key"))
    marked = sizes.join(repeated_lines(docs), "row_key", "left")
    repeated = F.coalesce("repeated", F.array().cast("array<int>"))
    return marked.select("doc_id", "n_lines", F.size(repeated).alias("n_removed"), repeated.alias("removed_lines"))
