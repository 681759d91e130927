"""Mixing sources to target weights with blocks of fixed length.

The words of a source, document after document, are cut into blocks of equal
length.  The mix is a row of slots, each holding one block, in shards of equal
length.  Slots draw their source at random by the target shares, without
replacement, so that each shard gets a multinomial sample of the sources while
the whole mix meets the targets.  A source's slots are numbered and mapped to
its blocks by a pseudorandom permutation per pass over the source, so that no
block comes a third time before all have come twice.  Everything depends on
hashes and sums alone: a second run gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.tables import WORD, hash_bucket, staged

#: Words in a block.
BLOCK_WORDS = 64
#: Slots in an output shard.
SHARD_SLOTS = 4096
#: No source, and so no document, is taken more often than this.
MOST_PASSES = 3
#: Rounds of the permutation; each exchanges half of the pairs of places at random.
PERMUTATION_ROUNDS = 24


def permuted(index: F.Column, size: F.Column, *key: F.Column) -> F.Column:
    """Where a pseudorandom permutation of 0 to ``size`` - 1, chosen by ``key``, puts ``index``.

    In each round an index and its mirror image about a random point swap
    places or stay, as a hash of the pair says (the swap-or-not shuffle).
    """

    def swap(at: F.Column, turn: F.Column) -> F.Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(turn, F.greatest(at, mirror), *key) % 2 == 0, at).otherwise(mirror)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``(source, source_size, target)`` in words for ``sizes(source, size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all sources.  A target stops at ``MOST_PASSES`` times its
    source's size; what is over goes to the others by weight until none is
    above.  Sources without words get 0.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    # One row per source: their order and the running sums need them together, the documents don't.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    most = F.col("source_size") * MOST_PASSES
    # Sources reach their limits in the order of limit / weight, at a common level that follows from running sums.
    full = whole.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, later = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(later)
    stops = F.when(F.col("level") * F.col("weight") >= F.col("most"), F.lit(None)).otherwise(F.col("level"))
    return (
        by_source.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("level", level)
        .withColumn("level", F.max(stops).over(whole))
        .select(
            "source",
            F.col("source_size").cast("long").alias("source_size"),
            F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), F.col("most")).alias("target"),
        )
    )


def place_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs(doc_id, source, size)`` with ``start``, the words before it in its source.

    The sums run over groups of about the square root of all rows and then
    over the groups, so that no task orders a whole source.
    """
    groups = int(docs.count() ** 0.5) + 1
    row = docs.withColumn("part", hash_bucket(groups, "doc_id", "size"))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = row.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.select(
        F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(across), F.lit(0)).alias("offset")
    )
    placed = row.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))).select(
        *docs.columns, (F.col("start") + F.col("offset")).alias("start")
    )


def draw_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mix as ``(slot, shard, source, block)`` for ``targets`` as :func:`source_targets` gives them."""
    blocks = F.ceil(F.col("source_size") / block_words)
    quota = F.least(F.round(F.col("target") / F.col("source_size") * blocks), blocks * MOST_PASSES).cast("long")
    last = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    drawn = targets.filter("source_size > 0").withColumn("blocks", blocks).withColumn("quota", quota).filter("quota > 0")
    slots = drawn.agg(F.coalesce(F.sum("quota"), F.lit(0))).first()[0]
    drawn = drawn.withColumn("end", F.sum("quota").over(last)).withColumn("slots", F.lit(slots))
    # Pieces of a source's quota, dealt out by count: they are few rows until their slots are made.
    piece = F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / SHARD_SLOTS)))
    drawn = drawn.withColumn("piece", piece).repartition(slots // (4 * SHARD_SLOTS) + 1, "source", "piece")
    first = F.col("piece") * SHARD_SLOTS
    numbered = drawn.withColumn("turn", F.explode(F.sequence(first, F.least(first + SHARD_SLOTS, "quota") - 1)))
    turn, count = F.col("turn"), F.col("blocks")
    return numbered.select(
        permuted(F.col("end") - F.col("quota") + turn, F.col("slots"), F.lit(seed)).alias("slot"),
        "source",
        permuted(turn % count, count, "source", F.floor(turn / count), F.lit(seed)).alias("block"),
    ).select("slot", F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "source", "block")


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """Each document's part of every block it lies in: words ``low`` to ``high`` of the document."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    covered = F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
    cut = placed.filter("size > 0").withColumn("block", F.explode(covered))
    return cut.withColumn("low", F.greatest(F.col("block") * block_words - start, F.lit(0))).withColumn(
        "high", F.least((F.col("block") + 1) * block_words - start, F.col("size"))
    )


def sized(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)`` of every row; the size counts the words of the text, 0 for null."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def mix_counts(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document a mix of ``docs(doc_id, text, source)`` takes.

    One row per input row: ``doc_id``, ``size``, ``source_size``, ``target``
    (of its source) and ``taken``, in words, repeats counted, and the
    ``first_shard`` of the mix that has some of it, else null.  Null is a source
    like any other.  Rows that repeat an id are separate documents.  Texts
    without words are taken 0 times; no rows give no rows.
    """
    sizes = staged(sized(docs), "mix-sizes")
    placed = staged(place_documents(sizes), "mix-places")
    targets = staged(source_targets(sizes, weights), "mix-targets")
    often = draw_slots(targets, block_words).groupBy("source", "block").agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    # Spark takes this for as small as the targets it comes from, and would broadcast it.
    often = often.select(F.col("source").alias("of"), F.col("block").alias("at"), "times", "shard").hint("merge")
    piece = _pieces(placed, block_words)
    words = F.coalesce("times", F.lit(0)) * (F.col("high") - F.col("low"))
    taken = (
        piece.join(often, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")), "left")
        .groupBy("doc_id", "source", "start", "size")
        .agg(F.sum(words).alias("taken"), F.min("shard").alias("first_shard"))
        .select("doc_id", "source", "size", "taken", "first_shard")
    )
    nothing = placed.filter("size = 0").select("doc_id", "source", "size", F.lit(0).cast("long"), F.lit(None).cast("long"))
    rows = taken.union(nothing)
    target = targets.select(F.col("source").alias("of"), "source_size", "target")
    return rows.join(target, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", "taken", "first_shard"
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), block_words: int = 2048) -> DataFrame:
    """The mixed corpus: a row with the columns of ``docs`` for every piece of a document that a slot holds.

    ``text`` is the piece with its own white space, ``n_chars`` its length if
    there is such a column; the other columns are the document's.  ``shard``,
    in place of a column of that name, is the output shard that the slot is in.
    A document shorter than a block mostly stays whole.  Texts without words
    give no rows.
    """
    names = [c for c in docs.columns if c != "shard"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    # Written rows keep their numbers, so the mix is worked out on these alone and each text travels once.
    rows = staged(docs.select(F.monotonically_increasing_id().alias("number"), size.alias("size"), row), "mix-texts")
    placed = staged(place_documents(rows.select("row.doc_id", "row.source", "size", "number")), "mix-places")
    targets = staged(source_targets(placed, weights), "mix-targets")
    slots = draw_slots(targets, block_words).select(F.col("source").alias("of"), F.col("block").alias("at"), "shard").hint("merge")
    held = _pieces(placed, block_words).join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    taken = held.groupBy("number").agg(F.collect_list(F.struct("shard", "low", "high")).alias("pieces"))
    # A text of which any part is taken is split into its words once.
    words = F.regexp_extract_all("row.text", F.lit(rf"([\x20\x09-\x0D]*{WORD}(?:[\x20\x09-\x0D]+$)?)"), 1)
    parted = F.exists("pieces", lambda p: p["high"] - p["low"] < F.col("size"))
    joined = rows.join(taken.hint("shuffle_hash"), "number").withColumn("words", F.when(parted, words))
    piece = joined.select("row", "size", "words", F.explode("pieces").alias("piece"))
    low, high = F.col("piece.low"), F.col("piece.high")
    text = F.when(high - low == F.col("size"), F.col("row.text")).otherwise(
        F.array_join(F.slice("words", (low + 1).cast("int"), (high - low).cast("int")), "")
    )
    mixed = piece.select("row", F.col("piece.shard").alias("shard"), text.alias("text"))
    own = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[own.get(c, F.col(f"row.`{c}`")).alias(c) for c in names], "shard")
