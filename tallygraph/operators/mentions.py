"""Pages that articles name without linking to them.

Texts and titles are compared as words, the longest runs of letters and digits in lower case.  A
title is looked up by its first words (up to ``KEY_WORDS``), so each place in a text meets only the
titles that begin there; longer titles are then compared with the text in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.page_id import page_id
from tallygraph.functions.xml_text import GAP, text_outside_links
from tallygraph.operators.links import parsed_articles
from tallygraph.session import reliable_checkpoint

KEY_WORDS = 3


def _words(text: Column | str) -> Column:
    """Lower-case words of a text, with each gap as a word of its own, which no title holds."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+|" + GAP), 0)


def current_texts(articles: DataFrame) -> DataFrame:
    """``article_id, title, targets, words`` of each article whose newest revision is well-formed."""
    parsed = parsed_articles(articles, keep_body=True).withColumn("text", text_outside_links("body"))
    newest = parsed.groupBy("article_id").agg(F.max(F.struct("revised_at", "title", "targets", "text")).alias("n"))
    return newest.where("n.text IS NOT NULL").select("article_id", "n.title", "n.targets", _words("n.text").alias("words"))


def title_phrases(titles: DataFrame) -> DataFrame:
    """``key, phrase, id``: each title's first words, all its words, and its page; titles without words are left out."""
    phrases = titles.select(page_id("title").alias("id"), _words(F.replace("title", F.lit(GAP), F.lit(" "))).alias("phrase"))
    key = F.array_join(F.slice("phrase", 1, KEY_WORDS), " ")
    return phrases.where(F.size("phrase") > 0).select(key.alias("key"), "phrase", "id").distinct()


def mentions(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``article_id, id, n_mentions``: the words of each text (``article_id, words``) at which a title of a page starts."""
    shifted = [F.expr(f"slice(words, {k + 1}, size(words))").alias(f"w{k}") for k in range(KEY_WORDS)]
    places = texts.select("article_id", F.posexplode(F.arrays_zip(*shifted)).alias("place", "w")).where(F.col("w.w0") != GAP)
    # one key for each number of first words that the text still has
    starts = [F.concat_ws(" ", *[f"w.w{i}" for i in range(k + 1)]) for k in range(KEY_WORDS)]
    keys = F.array(*[F.when(F.col(f"w.w{k}").isNotNull(), start) for k, start in enumerate(starts)])
    keyed = places.select("article_id", "place", F.explode(keys).alias("key")).where(F.col("key").isNotNull() & ~F.contains("key", F.lit(GAP)))
    # sizes guessed from compressed files would have the driver gather and broadcast whole texts, so these joins shuffle;
    # the places found are stored, as short and long titles would each shuffle all places of the texts
    begun = reliable_checkpoint(keyed.join(phrases.hint("merge"), "key").drop("key"))
    short = begun.where(F.size("phrase") <= KEY_WORDS).select("article_id", "id", "place")
    long = begun.where(F.size("phrase") > KEY_WORDS).join(texts.select("article_id", "words").hint("merge"), "article_id")
    long = long.where(F.slice("words", F.col("place") + 1, F.size("phrase")) == F.col("phrase")).select("article_id", "id", "place")
    # several titles of a page that start at one word count once
    return short.unionByName(long).distinct().groupBy("article_id", "id").agg(F.count("*").alias("n_mentions"))


def unlinked_mentions(articles: DataFrame) -> DataFrame:
    """``article_id, id, n_mentions`` of the pages that a current article names, but is not about and does not link to."""
    texts = reliable_checkpoint(current_texts(articles))
    found = mentions(texts, title_phrases(articles.select("title").distinct()))
    known = texts.select("article_id", F.explode(F.array_distinct(F.concat(F.array("title"), "targets"))).alias("name"))
    return found.join(known.select("article_id", page_id("name").alias("id")).hint("merge"), ["article_id", "id"], "left_anti")
