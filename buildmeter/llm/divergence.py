"""How far the sources of each language differ in their words.

Equal texts of a language are counted once, with the number of copies that each
source has.  Two sources differ in the words that at least one of them uses; all
other words add the same amount each, so only used words are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildmeter.llm.terms import LETTERS, separators, terms
from buildmeter.session import saved

WORDS = separators(LETTERS)
HELD_TERMS = 500_000
PAIR_VALUES = "lang string, source string, item string, value long"


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Differences between the sources of each language of
    ``docs(text, lang, source)``: ``lang, source, part, item, value, rank``.

    A language keeps the words that at least ``least_documents`` of its documents
    hold.  Each source gives a kept word a share in billionths, smoothed by two
    uses of every word; shares p and q differ by (p - q)^2 / (p + q), rounded down.

    * Part ``pair``: ``item`` is another source of the language and ``value`` the sum
      over all kept words, 0 if there are none.
    * Part ``term``: ``item`` is a word that the source uses more than its language
      does, and ``value`` how much; at most ``top_terms`` of a source.

    ``rank`` counts from 1, largest value first, ties by UTF-8 bytes.  Nulls count as
    empty text.  An empty table gives an empty result, a language with one source
    has no pairs, and other columns are ignored."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = saved(_kept_words(rows, least_documents), "kept-words")
    uses = kept.select("lang", "term", "lang_uses", F.inline("sources"))
    words = kept.groupBy("lang").agg(F.count("*").alias("words"))
    groups = saved(
        rows.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(words, "lang", "left")
        .fillna(0, ["total", "words"])
        .withColumn("unused", F.when(F.col("words") > 0, _share(F.lit(0), "total")).otherwise(1)),
        "source-totals",
    )
    shares = saved(uses.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "total")), "word-shares")
    first = lambda part, by: part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), by)))

    languages = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    own = (
        shares.join(languages, "lang")
        .withColumn("lang_share", _share("lang_uses", "lang_total"))
        .where("share > lang_share")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("share", "lang_share").alias("value"))
    )
    pairs = _pair_values(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return first(pairs, "item").unionByName(first(own, "item").where(F.col("rank") <= top_terms))


def _kept_words(rows: DataFrame, least_documents: int) -> DataFrame:
    """Words in enough documents of their language, with the uses in each source."""
    rows = rows.withColumn("text_key", F.sha2("text", 256))
    key = ["lang", "text_key"]
    texts = rows.groupBy(*key).agg(F.first("text").alias("text"))
    copies = rows.groupBy(*key, "source").count().groupBy(*key).agg(F.collect_list(F.struct("source", "count")).alias("copies"))
    counted = (
        texts.join(copies, key)
        .select("lang", "text", F.col("copies.source").alias("sources"), F.col("copies.count").alias("counts"))
        .mapInPandas(_word_counts, "lang string, source string, term string, uses long, documents long")
    )
    # One shuffle by word serves both groupings; its rows are sums over a task already.
    return (
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses"), F.collect_list(F.struct("source", "uses")).alias("sources"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Uses and documents of each word by language and source; a text counts once
    for each of its copies."""
    uses: dict[tuple[str, str], Counter] = {}
    documents: dict[tuple[str, str], Counter] = {}

    def counted() -> Iterator[pd.DataFrame]:
        for (lang, source), words in uses.items():
            if not words:
                continue
            held = documents[lang, source]
            names = [word.decode("utf-8", "replace") for word in words]
            yield pd.DataFrame(
                {"lang": lang, "source": source, "term": names, "uses": list(words.values()), "documents": [held[w] for w in words]}
            )
        uses.clear()
        documents.clear()

    for batch in batches:
        for lang, text, sources, counts in batch.itertuples(index=False):
            words = Counter(terms(text, WORDS))
            for source, copies in zip(sources, counts):
                used, held = uses.setdefault((lang, source), Counter()), documents.setdefault((lang, source), Counter())
                for word, n in words.items():
                    used[word] += n * copies
                    held[word] += copies
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield from counted()
    yield from counted()


def _pair_values(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Sum of differences between each source and every other one of its language.

    With s and t for the shares of a word and u and v for those of an unused one, a
    word adds d(u, v) for the pair, d(s, v) - d(u, v) if the first source uses it,
    d(u, t) - d(u, v) if the second does, and, if both do, what is still missing to
    d(s, t)."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    pair = [F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")]
    neither = (
        groups.join(other, "lang").where("source < item")
        .select("lang", "source", "item", (F.col("words") * _difference("unused", "other_unused")).alias("value"))
    )
    alike = shares.groupBy("lang", "source", "unused", "share").agg(F.count("*").alias("n"))
    one = alike.join(other, "lang").where("source != item").select(
        "lang", *pair, (F.col("n") * (_difference("share", "other_unused") - _difference("unused", "other_unused"))).alias("value")
    )
    users = shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "unused"))).alias("users"))
    both = users.where(F.size("users") > 1).select("lang", "users.source", "users.share", "users.unused").mapInPandas(_shared_words, PAIR_VALUES)
    parts = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in (one, both)]
    sums = neither.unionByName(parts[0]).unionByName(parts[1]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def _shared_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What words add to a pair beyond the sum for either source alone.

    Each word's sources stand next to each other in order; at every distance, all
    pairs of a batch that far apart are handled at once."""
    difference = lambda p, q: (p - q) ** 2 // (p + q)
    for batch in batches:
        lengths = batch["source"].str.len().to_numpy()
        word = np.repeat(np.arange(len(batch)), lengths)
        lang = np.repeat(batch["lang"].to_numpy(), lengths)
        source, share, unused = (np.concatenate(batch[c].to_numpy()) if len(batch) else np.empty(0) for c in ("source", "share", "unused"))
        for step in range(1, lengths.max(initial=0)):
            a = np.flatnonzero(word[:-step] == word[step:])
            b = a + step
            value = difference(share[a], share[b]) - difference(share[a], unused[b]) - difference(unused[a], share[b]) + difference(unused[a], unused[b])
            pairs = pd.DataFrame({"lang": lang[a], "source": source[a], "item": source[b], "value": value})
            yield pairs.groupby(["lang", "source", "item"], as_index=False).sum()


def _share(uses, total: str):
    """Smoothed share in billionths plus one; exact for any number of uses."""
    uses = F.col(uses) if isinstance(uses, str) else uses
    above = (uses + 2).cast("decimal(20)") * F.lit(1_000_000_000).cast("decimal(10)")
    return _whole(above, (F.col(total) + 2 * F.col("words")).cast("decimal(20)")) + 1


def _difference(p: str, q: str):
    return _whole((F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(p) + F.col(q))


def _whole(above, below):
    return F.call_function("div", above, below)
