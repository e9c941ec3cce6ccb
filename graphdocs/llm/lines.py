"""Fuzzy line deduplication: lines that are nearly the same across all documents are kept once.

Two lines may differ in a fifth of their words, and each change touches at most two pairs of neighbouring
words.  So if each line is listed under slightly more than two fifths of its word pairs, the rarest ones, any two
such lines meet under one of them.  Single words would do with fewer entries, but far more different lines share a word than a pair.
Word-level edit similarity decides on the pairs of lines that meet.  Linked
lines form groups, and of each group the first line stays.

Where very many lines meet under one word pair, most are copies of one template.  These are
linked first: SimHash gives each line a fingerprint, lines that agree in one of its four blocks
are compared with the smallest of them, and only lines that are then still apart are compared in pairs.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.functions.once import with_once
from graphdocs.operators.components import connected_components
from graphdocs.plans.tables import broadcast_if_small, stored

SIMILARITY = 0.8

# Tables are broadcast up to this many list entries or rows, of up to 24 bytes each.  Spark builds them in the driver.
BROADCAST_ENTRIES = 100_000

# Lines under one word pair, beyond which SimHash links them first, and rows of a word pair in one task.
CROWD = 50
TOGETHER = 4000

# Word counts are kept for this many groups of words, which is enough to tell rare words from common ones.
WORD_SLOTS = 1 << 16

_BLOCKS, _BLOCK_BITS = 4, 16


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def places_left(dropped: Column) -> Column:
    """The places of ``_lines`` that are not dropped."""
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    return F.when(dropped.isNull(), every).otherwise(F.array_except(every, dropped))


def with_lists(documents: DataFrame, lists: DataFrame, column: str, how: str) -> DataFrame:
    """Join lists by ``doc_id``; they are broadcast if they are short in all."""
    entries = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return documents.join(F.broadcast(lists) if entries <= BROADCAST_ENTRIES else lists, "doc_id", how)


def placed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id, at, text``: each line that is not blank, lower-cased and trimmed, by document and place."""
    lines = documents.select("doc_id", F.posexplode(split_lines(F.lower("text"))).alias("at", "text"))
    return lines.select("doc_id", "at", F.trim("text").alias("text")).where("text <> ''")


def placed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, at, line``: the same with a number for the text, equal for equal lines."""
    return placed_texts(documents).select("doc_id", "at", F.xxhash64("text").alias("line"))


def later_places(places: DataFrame, kin: str) -> DataFrame:
    """``doc_id, dropped``: for each document its places of lines that stand elsewhere before, by ``kin``."""
    first = places.groupBy(kin).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("held")).where("held > 1")
    again = places.join(broadcast_if_small(stored(first.drop("held"), "repeated-lines"), BROADCAST_ENTRIES), kin)
    return again.where(F.struct("doc_id", "at") != F.col("first")).groupBy("doc_id").agg(F.collect_set("at").alias("dropped"))


def most_repeated(lines: DataFrame) -> DataFrame:
    """The lines that are ``held`` most often, as many as can be broadcast."""
    least, room = None, BROADCAST_ENTRIES
    for row in lines.where("held > 1").groupBy("held").count().orderBy(F.desc("held")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["held"]
    return lines.where(F.lit(False) if least is None else F.col("held") >= least)


def texts_once(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``text``: each line, lower-cased and trimmed, without the copies of the lines that are repeated most.

    The few copies left cost less than a shuffle of all texts would.
    """
    common = most_repeated(places).select("line", F.struct("doc_id", "at").alias("first"))
    lines = placed_texts(documents).withColumn("line", F.xxhash64("text")).join(F.broadcast(common), "line", "left")
    return lines.where(F.col("first").isNull() | (F.struct("doc_id", "at") == F.col("first"))).select("text")


def texts_of(lines: DataFrame, places: DataFrame, documents: DataFrame) -> DataFrame:
    """``line, words`` of these lines, read where each stands first."""
    wanted = places.join(broadcast_if_small(stored(lines.distinct(), "wanted-lines"), BROADCAST_ENTRIES), "line")
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("at", "line")).alias("places"))
    joined = with_lists(documents.select("doc_id", "text"), stored(listed, "line-places"), "places", "inner")
    split = with_once(joined, "_lines", split_lines(F.lower("text")))
    read = F.transform("places", lambda p: F.struct(p["line"], F.trim(F.col("_lines")[p["at"]]).alias("text")))
    found = split.select(F.explode(read).alias("one")).select("one.line", F.split("one.text", " ").alias("words"))
    return found.dropDuplicates(["line"])


def slot(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(WORD_SLOTS - 1)).cast("int")


def word_levels(texts: DataFrame) -> list[int]:
    """For each slot how frequent its words are, on a scale from 0 to 127."""
    words = texts.select(F.explode(F.split("text", " ")).alias("word"))
    levels = [0] * WORD_SLOTS
    for row in words.groupBy(slot(F.xxhash64("word")).alias("slot")).count().collect():
        levels[row["slot"]] = min(int(3 * log2(row["count"])), 127)
    return levels


def most_edits(n: Column) -> Column:
    """The words that may differ in lines of which the longer has ``n``."""
    return F.floor((1 - SIMILARITY) * n + 1e-9).cast("int")


def line_words(texts: DataFrame, levels: list[int]) -> DataFrame:
    """``word, line``: each line under its rarest pairs of neighbouring words, of which any two lines similar enough share one.

    ``word`` is the number of such a pair.  Each of the at most ``most_edits(n)`` changes to a line of ``n`` words
    takes two of its pairs away; a similar line that is one word longer may allow one change more, which takes away one.  So of
    one pair more than can be missing, in an order that all lines agree on, both lines have the first that is common to them.
    Lines below four words have no similar ones.
    """
    # Spark makes this text an array once, before the job runs; the levels are the upper bits of a word's number.
    known = F.split(F.lit(" ".join(str(level << 56) for level in levels)), " ").cast("array<bigint>")
    number = lambda h: F.get(known, slot(h)).bitwiseOR(F.shiftrightunsigned(h, 8))
    words = texts.select("text", F.split("text", " ").alias("words")).where(F.size("words") >= 4)
    numbers = with_once(words, "numbers", F.transform("words", lambda w: number(F.xxhash64(w))))
    n = F.size("numbers")
    following = F.slice("numbers", F.lit(2), n - 1)
    pairs = F.zip_with(F.slice("numbers", F.lit(1), n - 1), following, lambda a, b: F.shiftright(a, 1) + F.shiftright(b, 1))
    missing = 2 * most_edits(n) + (most_edits(n + 1) > most_edits(n)).cast("int")
    listed = F.array_distinct(F.slice(F.sort_array(pairs), F.lit(1), missing + 1))
    # Spark would compute all this again for each word pair of the explode.
    whole = with_once(numbers, "one", F.struct(F.xxhash64("text").alias("line"), listed.alias("listed")))
    return whole.select("one.line", F.explode("one.listed").alias("word"))


def shared_words(rows: DataFrame) -> DataFrame:
    """``word, line, held``: the word pairs that different lines are listed under, with their number of rows."""
    group = Window.partitionBy("word")
    counted = rows.select("word", "line", F.count("*").over(group).alias("held"), F.min("line").over(group).alias("least"), F.max("line").over(group).alias("most"))
    return counted.where("least < most").select("word", "line", "held").distinct()


def line_traits(texts: DataFrame) -> DataFrame:
    """``line, n, bits``: the number of words of each line, and a bit for every word."""
    words = with_once(texts, "words", F.split("text", " "))
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.xxhash64(w).bitwiseAND(F.lit(63)).cast("int"))
    bits = F.aggregate("words", F.lit(0).cast("bigint"), lambda held, w: held.bitwiseOR(bit(w)))
    return words.where(F.size("words") >= 4).select(F.xxhash64("text").alias("line"), F.size("words").alias("n"), bits.alias("bits")).distinct()


def alike(x: str, y: str) -> Column:
    """Whether two lines may be similar by their numbers of words and the words that only one of them can have."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    longer = F.greatest(n, m)
    only = lambda a, b: F.bit_count(F.col(f"{a}.bits").bitwiseAND(F.bitwise_not(F.col(f"{b}.bits"))))
    return (longer - F.least(n, m) <= most_edits(longer)) & (only(x, y) <= n - longer + most_edits(longer)) & (only(y, x) <= m - longer + most_edits(longer))


def fingerprint_blocks(words: Column) -> Column:
    """Four blocks of 16 bits: of each bit of the words' hashes, whether most words have it.

    Four bits are counted at once, in fields of one number.  In lines of over 65,535 words fields
    run over, which makes fingerprints poorer, not wrong.
    """
    hashes, field = F.transform(words, lambda w: F.xxhash64(w)), (1 << _BLOCK_BITS) - 1
    ones = F.lit(sum(1 << _BLOCK_BITS * b for b in range(_BLOCKS)))
    count = lambda j: F.aggregate(hashes, F.lit(0).cast("bigint"), lambda held, h: held + F.shiftrightunsigned(h, j).bitwiseAND(ones))
    counts = [count(j) for j in range(_BLOCK_BITS)]
    most = lambda b, j: 2 * F.shiftrightunsigned(counts[j], _BLOCK_BITS * b).bitwiseAND(F.lit(field)) > F.size(words)
    return F.array(*[sum((F.when(most(b, j), 1 << j).otherwise(0) for j in range(_BLOCK_BITS)), F.lit(b << _BLOCK_BITS)) for b in range(_BLOCKS)])


def crowd_pairs(crowds: DataFrame, places: DataFrame, documents: DataFrame) -> DataFrame:
    """``a, b``: each line of a crowd with the smallest that shares a word pair and a block of the fingerprint."""
    texts = texts_of(crowds.select("line"), places, documents)
    prints = stored(texts.select("line", fingerprint_blocks(F.col("words")).alias("blocks")), "fingerprints")
    rows = crowds.join(broadcast_if_small(prints, BROADCAST_ENTRIES), "line").select("word", F.explode("blocks").alias("block"), "line", "n", "bits")
    least = rows.groupBy("word", "block").agg(F.min(F.struct("line", "n", "bits")).alias("y"))
    met = rows.select("word", "block", F.struct("line", "n", "bits").alias("x")).join(least, ["word", "block"])
    return met.where((F.col("x.line") > F.col("y.line")) & alike("x", "y")).select(F.col("y.line").alias("a"), F.col("x.line").alias("b")).distinct()


def pairs_apart(rows: DataFrame) -> DataFrame:
    """``a, b``: lines under one word pair that may be similar but have different ``kin``.

    In a crowd only lines outside its largest group are compared with the others.  Large
    crowds are dealt out to several tasks.
    """
    sizes = rows.where(F.col("held") > CROWD).groupBy("word", "kin").agg(F.count("*").alias("size"))
    main = stored(sizes.groupBy("word").agg(F.max_by("kin", F.struct("size", "kin")).alias("main")), "crowds")
    known = rows.join(broadcast_if_small(main, BROADCAST_ENTRIES), "word", "left")
    parts = F.ceil(F.col("held") / TOGETHER).cast("int")
    line = F.struct("line", "n", "bits", "kin")
    some = known.where("main IS NULL OR kin <> main").select("word", line.alias("x"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    every = known.select("word", line.alias("y"), F.pmod("line", parts).cast("int").alias("part"), F.coalesce(F.col("kin") == F.col("main"), F.lit(False)).alias("is_main"))
    met = some.join(every, ["word", "part"]).where((F.col("x.kin") != F.col("y.kin")) & (F.col("is_main") | (F.col("x.line") < F.col("y.line"))) & alike("x", "y"))
    return met.select(F.least("x.line", "y.line").alias("a"), F.greatest("x.line", "y.line").alias("b")).distinct()


def letters(words: str, seed: int) -> Column:
    """Words as single characters, so that the edit distance of two strings counts words."""
    code = lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(F.lit(seed), word), F.lit(55_000)) + 256), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def verified(pairs: DataFrame, places: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose lines need at most a fifth of their words changed to be equal.

    Different words can become one character, so the distance is taken in two such alphabets.
    """
    pairs = stored(pairs, "line-pairs")
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("line")), places, documents)
    texts = stored(texts.select("line", letters("words", 1).alias("one"), letters("words", 2).alias("two")), "line-letters")
    a, b = (texts.select(F.col("line").alias(side), F.struct("one", "two").alias(f"in_{side}")) for side in "ab")
    most = most_edits(F.greatest(F.length("in_a.one"), F.length("in_b.one")))
    near = [F.call_function("levenshtein", F.col(f"in_a.{k}"), F.col(f"in_b.{k}"), most) >= 0 for k in ("one", "two")]
    return pairs.join(a, "a").join(b, "b").where(near[0] & near[1]).select("a", "b")


def similar_lines(places: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, component``: lines that similarity links, with one line for each group."""
    texts = texts_once(documents, places)
    # Most word pairs are of one line only, so what else is known of lines is joined to the others.
    shared = stored(shared_words(line_words(texts, word_levels(texts))), "shared-words")
    rows = stored(shared.join(line_traits(texts), "line"), "line-words")
    links = stored(verified(crowd_pairs(rows.where(F.col("held") > CROWD), places, documents), places, documents), "line-links")
    joined = stored(connected_components(links, "a", "b"), "line-groups").withColumnRenamed("node", "line")
    grouped = rows.join(broadcast_if_small(joined, BROADCAST_ENTRIES), "line", "left").withColumn("kin", F.coalesce("component", "line"))
    more = verified(pairs_apart(grouped.drop("component")), places, documents)
    return connected_components(links.unionByName(more), "a", "b")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, dropped``: places of the lines that an earlier document, or the document itself further up, has already."""
    places = stored(placed_lines(documents), "line-places")
    first = places.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("held"))
    groups = stored(similar_lines(stored(first.select("line", "first.*", "held"), "first-places"), documents), "line-groups").withColumnRenamed("node", "line")
    kin = places.join(broadcast_if_small(groups, BROADCAST_ENTRIES), "line", "left")
    return later_places(kin.select("doc_id", "at", F.coalesce("component", "line").alias("kin")), "kin")


def without_repeated_lines(documents: DataFrame, counts: bool = True) -> DataFrame:
    """The documents with each line that is repeated, or nearly so, left out but for its first place.

    Columns and rows stay as they are, apart from ``text``.  With ``counts``,
    ``n_lines`` and ``n_dropped`` are added, in place of columns of that name.  Blank lines stay.  Null texts stay
    null.  A ``doc_id`` stands for one text; repeated rows keep the same lines.
    """
    dropped = stored(repeated_lines(documents), "repeated-lines")
    joined = with_lists(documents.select(F.col("doc_id").alias("doc_id"), F.struct("*").alias("_row")), dropped, "dropped", "left")
    split = with_once(joined, "_lines", split_lines(F.col("_row.text")))
    left = F.transform(places_left(F.col("dropped")), lambda i: F.col("_lines")[i])
    text = F.when(F.col("dropped").isNull(), F.col("_row.text")).otherwise(F.array_join(left, "\n"))
    added = {"n_lines": F.size("_lines"), "n_dropped": F.coalesce(F.size("dropped"), F.lit(0))} if counts else {}
    kept = {c: text if c == "text" else F.col("_row").getField(c) for c in documents.columns}
    return split.select(*[value.alias(name) for name, value in (kept | added).items()])
