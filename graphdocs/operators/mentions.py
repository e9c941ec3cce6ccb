"""Finding entities in running text: the longest name that starts at a word is a mention, and reading goes on after it.

Names can have any number of words.  A table from the first word of all names to their lengths
tells which runs of a text can be names at all, and only these are looked up.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from graphdocs.functions.once import with_once
from graphdocs.functions.text import lookup_norm
from graphdocs.plans.tables import stored


def read_on(starts: list[int], lengths: list[int]) -> list[int]:
    """Which of the names found are mentions; they come in order of their start, then of their length."""
    kept, free = [], 0
    for i, (start, length) in enumerate(zip(starts, lengths, strict=True)):
        if start >= free and (i + 1 == len(starts) or starts[i + 1] != start):
            kept.append(i)
            free = start + length
    return kept


@F.pandas_udf(ArrayType(IntegerType()))
def chosen(starts: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series([read_on(list(a), list(n)) for a, n in zip(starts, lengths, strict=True)])


def mentions(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``text_id, position, mention, uri`` for ``text_id, text``, with a ``keyword, uri, popularity`` table.

    ``position`` is the mention's first word, from 1.  Of several entities with one name the most
    popular is linked, then the smallest uri.  Of rows with one ``text_id`` one counts; null ids and null texts have
    no mentions.
    """
    top = F.min(F.struct(F.bitwise_not("popularity"), "uri")).alias("top")
    names = stored(keywords.groupBy(F.col("keyword").alias("mention")).agg(top).select("mention", "top.uri"), "names")
    given = texts.where("text_id IS NOT NULL AND text IS NOT NULL").groupBy("text_id").agg(F.min("text").alias("text"))
    parted = stored(given.select("text_id", F.split(lookup_norm(F.col("text")), " ").alias("words")), "words")

    words = F.split("mention", " ")
    lengths = names.select(words[0].alias("word"), F.size(words).alias("length")).groupBy("word").agg(F.collect_set("length").alias("lengths"))
    starts = parted.select("text_id", F.posexplode("words").alias("at", "word")).join(lengths, "word")
    starts = starts.groupBy("text_id").agg(F.collect_list(F.struct("at", "lengths")).alias("starts"))
    run = lambda at, n: F.struct(at.alias("at"), n.alias("length"), F.array_join(F.slice("words", at + 1, n), " ").alias("mention"))
    within = lambda s: F.transform(F.filter(s["lengths"], lambda n: s["at"] + n <= F.size("words")), lambda n: run(s["at"], n))
    runs = parted.join(starts, "text_id").select("text_id", F.explode(F.flatten(F.transform("starts", within))).alias("run"))

    found = runs.select("text_id", "run.*").join(names, "mention")
    listed = found.groupBy("text_id").agg(F.array_sort(F.collect_list(F.struct("at", "length", "mention", "uri"))).alias("found"))
    kept = with_once(listed, "kept", chosen(F.col("found.at"), F.col("found.length")))
    each = kept.select("text_id", F.explode(F.transform("kept", lambda i: F.col("found")[i])).alias("m"))
    return each.select("text_id", (F.col("m.at") + 1).alias("position"), "m.mention", "m.uri")
