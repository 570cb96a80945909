"""Mixing sources to target weights, in blocks of words.

The documents of a source, in a fixed pseudorandom order, form one stream of
words that is cut into blocks.  Output shards draw how many blocks each source
gives them; a permutation per source and pass turns its running slot number
into a block number.  All of it is joins and aggregates on block numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buildmeter.session import saved

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
_MULTIPLIERS = 2_147_483_647, 2_147_483_629


def source_targets(sized: DataFrame) -> DataFrame:
    """Per source of ``sized(source, size)``: ``mix_id``, ``source_size`` and
    ``target``.

    Sources in code-point order (null last) weigh 5, 2, 1, repeating, and share
    one and a half times all words by weight.  A target stops at twice its
    source's size; what it can't take goes to the others by weight.  So targets
    are ``min(2 * size, level * weight)`` for one common level."""
    every = Window.partitionBy(F.lit(0))
    by_room = every.orderBy(F.col("room") / F.col("weight"), "mix_id")
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("mix_id", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("mix_id") % len(WEIGHTS) + 1).cast("int")))
        .withColumn("room", F.col("source_size").cast("double") * MOST_COPIES)
    )
    filled = F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn(
        "level", (F.sum("source_size").over(every) * SHARE - F.coalesce(filled, F.lit(0.0))) / left
    ).withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    target = F.when(F.col("full"), F.col("room")).otherwise(level * F.col("weight"))
    return levels.withColumn("target", target).select("source", "mix_id", "source_size", "target")


def block_copies(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """How often the mix takes each block: ``mix_id``, ``block``, ``copies``.

    Every shard takes the whole part of its expected blocks of each source; the
    fractions are filled by multinomial draws.  Slot ``k`` of a source is the
    block at place ``k`` of its permutation, in the second pass of another one.
    Slots come from a handful of rows, whose size tells Spark nothing: they are
    dealt out before they are made, and callers save the result before a join."""
    wanted = (
        sources.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy(F.lit(0))) / shard_blocks)))
        .withColumn("share", F.col("slots") / F.col("shards"))
        .withColumn("fraction", F.col("share") - F.floor("share"))
    )
    upto = F.sum("fraction").over(Window.partitionBy(F.lit(0)).orderBy("mix_id"))
    wheel = (
        wanted.withColumn("upto", upto)
        .groupBy("shards")
        .agg(F.array_sort(F.collect_list(F.struct("upto", "mix_id"))).alias("wheel"), F.sum("fraction").alias("open"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumn("n", F.round((F.col("shard") + 1) * F.col("open")) - F.round(F.col("shard") * F.col("open")))
        .where("n >= 1")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("n").cast("long"))))
        .withColumn("at", _uniform(F.lit(seed), F.col("shard"), F.col("draw")) * F.col("open"))
    )
    hit = F.element_at(F.filter("wheel", lambda x: x["upto"] > F.col("at")), 1)["mix_id"]
    drawn = wheel.select("shard", F.coalesce(hit, F.element_at("wheel", -1)["mix_id"]).alias("mix_id")).groupBy("shard", "mix_id").count()
    before = Window.partitionBy("mix_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    given = (
        wanted.select("mix_id", "blocks", "share", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"))
        .join(drawn, ["shard", "mix_id"], "left")
        .withColumn("given", F.floor("share") + F.coalesce("count", F.lit(0)))
        .withColumn("first", F.coalesce(F.sum("given").over(before), F.lit(0)))
        .where("given > 0")
        .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "mix_id", "shard")
        .withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("given") - 1)))
        .where(F.col("slot") < MOST_COPIES * F.col("blocks"))
    )
    wide = lambda c: c.cast("decimal(19,0)")
    blocks, turn = F.col("blocks"), F.floor(F.col("slot") / F.col("blocks"))
    factor = F.when(blocks % _MULTIPLIERS[0] == 0, F.lit(_MULTIPLIERS[1])).otherwise(F.lit(_MULTIPLIERS[0])) % blocks
    shift = F.pmod(F.xxhash64(F.lit(seed), "mix_id", turn), blocks)
    place = (wide(F.col("slot") % blocks) * wide(factor) + wide(shift)) % wide(blocks)
    return given.select("mix_id", place.cast("long").alias("block")).groupBy("mix_id", "block").agg(F.count("*").alias("copies"))


def _uniform(*key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def placed_documents(docs: DataFrame, seed: int, bucket_docs: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """The documents with their size and the place ``start`` of their first word
    in their source's stream, and the sources' targets.

    Running sums are taken within buckets of documents and over the buckets'
    totals, so that a source with most of the documents is still split."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = saved(docs.select("doc_id", "source", size.alias("size")), "sizes")
    sources = saved(source_targets(sized), "source-targets")
    buckets = sized.count() // bucket_docs + 1
    rows = sized.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)))
    rows = rows.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("mix_id", "bucket").agg(F.sum("size").alias("total"))
    offsets = totals.select(
        "mix_id", "bucket", F.coalesce(F.sum("total").over(earlier(Window.partitionBy("mix_id").orderBy("bucket"))), F.lit(0)).alias("offset")
    )
    inside = earlier(Window.partitionBy("mix_id", "bucket").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size"))
    placed = (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["mix_id", "bucket"])
        .withColumn("start", F.col("inside") + F.col("offset"))
        .drop("inside", "offset", "bucket")
    )
    return placed, sources


def _with_copies(placed: DataFrame, copies: DataFrame, block_words: int) -> DataFrame:
    """A row per document and block it has words in."""
    start, size = F.col("start"), F.col("size")
    number = lambda c: F.floor(c / block_words)
    return (
        placed.withColumn("block", F.explode(F.sequence(number(start), number(start + F.greatest(size, F.lit(1)) - 1))))
        .join(copies, ["mix_id", "block"], "left")
        .withColumn("copies", F.coalesce("copies", F.lit(0)))
    )


def mixed_words(docs: DataFrame, block_words: int = 64, shard_blocks: int = 8192, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``
    (both of its source) and ``taken``, the words the mix takes from it with
    repeats, at most twice its size.

    Null texts have no words; a null source is a source of its own.  Rows that
    repeat a ``doc_id`` are documents of their own, unless they are alike in
    source and size and have no words."""
    placed, sources = placed_documents(docs, seed)
    copies = saved(block_copies(sources, block_words, shard_blocks, seed), "block-copies")
    block, start = F.col("block") * block_words, F.col("start")
    words = F.least(start + F.col("size"), block + block_words) - F.greatest(start, block)
    return (
        _with_copies(placed, copies, block_words)
        .groupBy("doc_id", "mix_id", "start", "size", "source_size", "target")
        .agg(F.sum(words * F.col("copies")).alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken")
    )


def mixed_documents(
    docs: DataFrame, block_words: int = 64, shard_blocks: int = 8192, seed: int = 17, key: str = "doc_id"
) -> DataFrame:
    """The mix itself, in the columns of ``docs``: per document and pass a row
    with the words taken in that pass, in their order and with the white space
    before them.  A document taken whole keeps its exact text; one of which
    nothing is taken has no row.  ``n_chars``, if there, is counted anew.

    ``key`` names a column that tells the rows apart: unique and never null."""
    placed, sources = placed_documents(docs.withColumn("doc_id", F.col(key)), seed)
    copies = saved(block_copies(sources, block_words, shard_blocks, seed), "block-copies")
    taken = (
        _with_copies(placed, copies, block_words)
        .groupBy("doc_id", "start")
        .agg(F.array_sort(F.collect_list(F.struct("block", "copies"))).alias("blocks"))
        .select(F.col("doc_id").alias(key), F.col("start").alias("first_word"), F.col("blocks.copies").alias("copies"))
        .where(F.array_max("copies") > 0)
    )
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    own = lambda i: (F.floor((F.col("first_word") + i) / block_words) - F.floor(F.col("first_word") / block_words) + 1).cast("int")
    part = F.array_join(F.filter(words, lambda w, i: F.element_at("copies", own(i)) >= F.col("turn")), "")
    # Other columns travel in one, so that none is taken for a working column.
    mixed = (
        docs.where("text is not null")
        .select(key, "text", F.struct(*docs.columns).alias("document"))
        .withColumn("document", F.col("document").dropFields("text"))
        .join(taken, key)
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.array_max("copies").cast("int"))))
        .withColumn("text", F.when(F.array_min("copies") >= F.col("turn"), F.col("text")).otherwise(part))
    )
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
