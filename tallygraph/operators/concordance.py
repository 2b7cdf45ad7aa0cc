"""Every occurrence of chosen words in running texts, with the words around it.

The lines of a source form one text whose words are numbered from 1.  No step holds a whole
source: lines are numbered in groups of ``LINES_PER_GROUP`` line numbers, whose word totals give
each group its first number, and the text is then cut into blocks of ``BLOCK`` words that
overlap by the width of the context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygraph.functions.tokens import raw_token_array, word_array

LINES_PER_GROUP = 10_000
# The group of lines without a number, ahead of all others.
UNNUMBERED = -(1 << 63)
BLOCK = 256
# Words of text that one task cuts into blocks and searches.
WORDS_PER_PARTITION = 750_000


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``source, line_id, words, start``: lines with words, and the number of words ahead of each in its source.

    ``lines`` has ``source, line_no, line_id, line``; lines are ordered by ``line_no``, then ``line_id``.
    Lines without a number count as the first of their source, but are left out, as are lines without a source.
    """
    # a part and a source are set on every line, so that both sides of the join below read the same shuffle
    part = F.coalesce(F.floor(F.col("line_no") / LINES_PER_GROUP), F.lit(UNNUMBERED))
    counted = lines.select("source", "line_no", "line_id", "line", part.alias("part"), F.size(raw_token_array("line")).cast("bigint").alias("n"))
    counted = counted.where((F.col("n") > 0) & F.col("source").isNotNull())
    totals = counted.groupBy("source", "part").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = totals.select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "part").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    # lines are dealt out as text, which takes half the space of their words
    dealt = counted.repartition("source", "part")
    placed = dealt.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(ahead, ["source", "part"])
    return placed.where(F.col("line_no").isNotNull()).select("source", "line_id", word_array("line").alias("words"), (F.col("ahead") + F.col("within")).alias("start"))


def text_blocks(numbered: DataFrame, width: int, block: int = BLOCK, partitions: int = 1) -> DataFrame:
    """``source, block, begin, text``: the words of each block and ``width`` words on either side.

    ``begin`` is the number of the first word of ``text``.  Block b owns the words b * block + 1 to (b + 1) * block.
    Blocks are dealt out over ``partitions`` by source and block.
    """
    last = F.col("start") + F.size("words")
    first_block = F.greatest(F.lit(0), F.floor((F.col("start") - width) / block))
    blocks = numbered.withColumn("block", F.explode(F.sequence(first_block, F.floor((last + width - 1) / block))))
    begin = F.greatest(F.col("block") * block + 1 - width, F.col("start") + 1)
    end = F.least((F.col("block") + 1) * block + width, last)
    piece = F.slice("words", (begin - F.col("start")).cast("int"), (end - begin + 1).cast("int"))
    # words never hold a space, so they can travel joined by spaces
    pieces = blocks.select("source", "block", F.struct(begin.alias("begin"), F.array_join(piece, " ").alias("words")).alias("piece"))
    merged = pieces.repartition(partitions, "source", "block").groupBy("source", "block").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    text = F.split(F.array_join("pieces.words", " "), " ", -1)
    return merged.select("source", "block", F.col("pieces")[0]["begin"].alias("begin"), text.alias("text"))


def concordance(numbered: DataFrame, vocabulary: DataFrame, width: int = 5, block: int = BLOCK) -> DataFrame:
    """``source, position, line_id, word, before, after`` of every word that is in ``vocabulary`` (``word``).

    ``before`` and ``after`` hold up to ``width`` words of the same source, joined by single spaces.
    """
    # shuffled text is small beside its words, so partitions are counted in words
    partitions = (numbered.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_PER_PARTITION + 1
    words = numbered.select("source", "line_id", "start", F.posexplode("words").alias("place", "word"))
    found = words.join(vocabulary.select("word").distinct(), "word", "left_semi")
    found = found.select("source", (F.col("start") + F.col("place") + 1).alias("position"), "line_id")
    found = found.withColumn("block", F.floor((F.col("position") - 1) / block))
    found = found.repartition(partitions, "source", "block")
    placed = found.join(text_blocks(numbered, width, block, partitions), ["source", "block"])
    i = (F.col("position") - F.col("begin")).cast("int")  # words of the block's text ahead of this one
    before = F.slice("text", F.greatest(i - width, F.lit(0)) + 1, F.least(i, F.lit(width)))
    after = F.slice("text", i + 2, F.lit(width))
    return placed.select(
        "source", "position", "line_id", F.get("text", i).alias("word"), F.array_join(before, " ").alias("before"), F.array_join(after, " ").alias("after")
    )
