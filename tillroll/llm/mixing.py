"""Mixing sources to target weights.

The words of each source, its documents one after another in a random order, are cut into blocks of one
length.  The mix is a row of slots in output shards.  How many slots of a shard go to each source is a
multinomial draw by the target weights, made under the condition that the whole mix meets the targets:
a pseudorandom permutation deals all slots out, each source having its exact number of them.  The slots
of a source then walk through pseudorandom permutations of its blocks, one after another, so that no
block comes again before all others had their turn.

All steps are DataFrame expressions.  Runs with the same seed give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import materialize, new_folder

#: Words of one block.  Short blocks keep small sources close to their targets.
BLOCK = 64
SHARD_SLOTS = 8192
#: How often a word may come at most.
REPEATS = 3
WORD, GAP = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]"


def permuted(x: Column, n: Column, *seed: Column | int) -> Column:
    """Pseudorandom permutation of 0 .. n-1, as an expression.

    ``x`` is split into a row and a column of a nearly square grid; three rounds shift one by a hash of
    the other.  The grid has fewer surplus cells than rows; a number that lands on one is shifted on.
    """
    rows = F.ceil(F.sqrt(n.cast("double"))).cast("bigint")
    columns = F.ceil(n / rows).cast("bigint")
    salt = [F.lit(s) if isinstance(s, int) else s for s in seed]

    def step(cell: Column) -> Column:
        u, v = F.floor(cell / columns).cast("bigint"), cell % columns
        for k in range(3):
            v = (v + F.pmod(F.xxhash64(F.lit(2 * k), u, *salt), columns)) % columns
            u = (u + F.pmod(F.xxhash64(F.lit(2 * k + 1), v, *salt), rows)) % rows
        return u * columns + v

    first = step(x.cast("bigint"))
    tries = F.sequence(F.lit(2), F.lit(24))
    # few numbers need the loop, which Spark doesn't compile
    more = F.aggregate(tries, first, lambda cell, _: F.when(cell < n, cell).otherwise(step(cell)))
    return F.when(first < n, first).otherwise(more)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = REPEATS) -> DataFrame:
    """Per source its number (by code point, null last), size, weight and target, all in words.

    The ``weights``, repeated in that order, share out the size of all sources.  No target exceeds
    ``repeats`` times its source; what is left over goes to the others by weight.  That is the level at
    which each source gets the smaller of its limit and its weight times the level: sources are capped
    in the order of limit by weight until the rest fits.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_source = by_source.withColumn("number", number).withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights))
    )
    limit = F.col("source_size") * repeats
    capped_first = Window.orderBy(limit / F.col("weight"), "number")
    before, every = capped_first.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    levels = by_source.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "number", "level")))
    return levels.withColumn("level", fits.over(every)["level"]).select(
        "source", "number", "source_size", "n_docs", "weight",
        F.least(limit.cast("double"), F.coalesce(F.col("level") * F.col("weight"), limit)).alias("target"),
    )


def deal_slots(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add to each source its number of ``blocks``, its ``slots``, the ``first`` of them and their ``total``.

    ``sources`` comes from ``source_targets``.  A source gets as many slots as its target holds of its
    blocks, whose last one may be short; one without words gets none.
    """
    blocks = F.ceil(F.col("source_size") / block).cast("bigint")
    slots = F.coalesce(F.round(F.try_divide("target", "source_size") * blocks).cast("bigint"), F.lit(0))
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return sources.withColumns({"blocks": blocks, "slots": slots}).withColumns(
        {"first": F.coalesce(F.sum("slots").over(before), F.lit(0)), "total": F.sum("slots").over(Window.partitionBy())}
    )


def turn_of(block: Column, turn: Column, seed: int) -> Column:
    """Where a block comes among the slots of its source when they walk through all blocks for the ``turn``-th time."""
    return turn * F.col("blocks") + permuted(block, F.col("blocks"), seed, F.col("number"), turn)


def with_sizes(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, the words of its text (null: 0) and a number made of all its columns."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    return docs.select(F.struct("*").alias("doc"), size.alias("size"), F.xxhash64(*docs.columns).alias("row"))


def measure_documents(docs: DataFrame) -> DataFrame:
    """source, size and row of all documents, as ``with_sizes`` gives them, stored without their texts."""
    return materialize(with_sizes(docs).select("doc.source", "size", "row"), "mix-sizes")


def cut_text(text: Column, start: Column, block: int) -> Column:
    """The parts of a text that lie in different blocks, if ``start`` words of its source come before it.

    White space stays with the word before it, so the parts together are the text.
    """

    def words(most: Column | int) -> Column:
        some = F.lit(most).cast("string")
        return F.concat(F.lit(rf"{GAP}*+(?:{WORD}+{GAP}*+){{1,"), some, F.lit("}+"))

    head = F.regexp_substr(text, words(block - start % block))
    rest = F.substr(text, F.length(head) + 1)
    return F.concat(F.array(head), F.regexp_extract_all(rest, words(block), F.lit(0)))


def place_documents(docs: DataFrame, sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add to each document its source's columns of ``deal_slots`` and ``start``, the words before it in its source.

    Documents are spread over chunks of about a thousand by their contents, so that running sums of a large
    source take many small windows and one over the chunks, and files may be split in any way.  Each text is
    shuffled once.
    """
    chunk = F.pmod(F.xxhash64(F.lit(seed), "row"), F.ceil(F.col("n_docs") / 1000).cast("bigint"))

    def dealt(rows: DataFrame, source: Column) -> DataFrame:
        return rows.join(sources, source.eqNullSafe(sources.source)).withColumn("chunk", chunk)

    sums = dealt(sizes, sizes.source).groupBy("number", "chunk").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = materialize(sums.select("number", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("chunk_start")), "mix-chunks")
    within = Window.partitionBy("number", "chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = with_sizes(docs)
    placed = dealt(rows, rows["doc.source"]).withColumn("in_chunk", F.coalesce(F.sum("size").over(within), F.lit(0)))
    start = F.col("chunk_start") + F.col("in_chunk")
    return placed.join(sums, ["number", "chunk"]).withColumn("start", start).drop("row", "chunk", "chunk_start", "in_chunk", "source")


def cut_documents(docs: DataFrame, sizes: DataFrame, sources: DataFrame, block: int = BLOCK, seed: int = 1) -> DataFrame:
    """Store all documents with their texts cut into the blocks of their sources.

    ``sizes`` comes from ``measure_documents``, ``sources`` from ``deal_slots``.  Adds the columns of
    ``place_documents`` and ``parts``, the texts by block; ``doc`` loses its text.
    """
    placed = place_documents(docs, sizes, sources, seed)
    parts = F.when(F.col("size") > 0, cut_text(F.col("doc.text"), F.col("start"), block)).alias("parts")
    others = [c for c in placed.columns if c != "doc"]
    return materialize(placed.select(F.col("doc").dropFields("text").alias("doc"), *others, parts), "mix-blocks")


def draw_blocks(cut: DataFrame, block: int = BLOCK, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> DataFrame:
    """The mix: for each of its slots the documents in its block, a row each.

    ``cut`` comes from ``cut_documents``.  Returned: shard, slot, source, number and start (which together
    tell documents apart), words and text.
    """
    parts = cut.where("size > 0 AND slots > 0").select("*", F.posexplode("parts").alias("nth", "text"))
    number = F.floor(F.col("start") / block) + F.col("nth")
    words = F.least(F.col("start") + F.col("size"), (number + 1) * block) - F.greatest("start", number * block)
    turns = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("slots") - 1) / F.col("blocks")))
    drawn = parts.select(
        "doc.source", "number", "start", "blocks", "slots", "first", "total", number.alias("block"),
        words.alias("words"), "text", F.explode(turns).alias("turn"),
    )
    drawn = drawn.withColumn("at", turn_of(F.col("block"), F.col("turn"), seed)).where("at < slots")
    slot = permuted(F.col("first") + F.col("at"), F.col("total"), seed)
    drawn = drawn.withColumn("slot", slot).withColumn("shard", F.floor(F.col("slot") / shard_slots))
    return drawn.select("shard", "slot", "source", "number", "start", "words", "text")


def write_shards(drawn: DataFrame) -> DataFrame:
    """Write the blocks of ``draw_blocks`` in the order of their slots, a folder for each shard, and read them back.

    Returned per slot: slot, source, text (a line feed between documents), parts, the start and words of each
    document in it, and shard.
    """
    part = F.struct("start", "words", "text")
    blocks = drawn.repartition("shard").groupBy("shard", "slot", "source").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    blocks = blocks.select(
        "slot", "source", F.array_join("parts.text", "\n").alias("text"),
        F.transform("parts", lambda p: F.struct(p["start"].alias("start"), p["words"].alias("words"))).alias("parts"), "shard",
    )
    spark = drawn.sparkSession
    folder = new_folder(spark, "mix-shards")
    blocks.sortWithinPartitions("shard", "slot").write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return spark.read.schema(blocks.schema).parquet(folder)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = BLOCK, seed: int = 1) -> DataFrame:
    """Draw the mix and count how many words of each document it takes, repeats included.

    ``docs`` has source and text; its other columns but ``text`` are kept, and must not be named like
    the columns that are added: size (words of the text; null: 0), source_size, target and taken.
    Repeated rows count and are mixed one by one.  An empty table, or one without words, takes nothing.
    """
    if clash := {"size", "source_size", "target", "taken"} & set(docs.columns):
        raise ValueError(f"columns named like added ones: {sorted(clash)}")
    sizes = measure_documents(docs)
    sources = materialize(deal_slots(source_targets(sizes, weights), block), "mix-slots")
    cut = cut_documents(docs, sizes, sources, block, seed)
    taken = draw_blocks(cut, block, seed=seed).groupBy("number", "start").agg(F.sum("words").alias("taken"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "text"]
    counted = F.when(F.col("size") > 0, F.col("taken"))  # an empty text may share the start of the next
    return cut.join(taken, ["number", "start"], "left").select(
        *kept, "size", "source_size", "target", F.coalesce(counted, F.lit(0)).cast("bigint").alias("taken")
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), block: int = BLOCK, seed: int = 1) -> DataFrame:
    """The texts of the mix, with the other columns of their documents.

    ``docs`` has source and text; all columns stay.  A document comes whole for each time that the mix
    goes through all blocks of its source.  Of the last, partial time come the drawn blocks: those that
    follow each other in a document as one text.  So each source has the words that ``mix_documents``
    counts; a document without words never comes.
    """
    sizes = measure_documents(docs)
    sources = materialize(deal_slots(source_targets(sizes, weights), block), "mix-slots")
    turns = F.floor(F.col("slots") / F.col("blocks"))
    first = F.floor(F.col("start") / block)
    numbers = F.sequence(first, F.floor((F.col("start") + F.col("size") - 1) / block))
    drawn = F.transform(numbers, lambda b: turn_of(b, turns, seed) < F.col("slots"))
    cut = F.struct(cut_text(F.col("doc.text"), F.col("start"), block).alias("parts"), drawn.alias("drawn"))
    # an exploded column is computed once; otherwise Spark would cut the text again for each run
    placed = place_documents(docs, sizes, sources, seed).where("size > 0")
    found = placed.select("doc", turns.cast("int").alias("turns"), F.explode(F.array(cut)).alias("cut"))

    def edges(beside: int) -> Column:
        places = F.sequence(F.lit(0), F.size("cut.drawn") - 1)
        other = lambda i: F.coalesce(F.get("cut.drawn", i + beside), F.lit(False))
        return F.filter(places, lambda i: F.get("cut.drawn", i) & ~other(i))

    runs = F.zip_with(edges(-1), edges(1), lambda a, b: F.array_join(F.slice("cut.parts", a + 1, b - a + 1), ""))
    texts = F.concat(F.array_repeat("doc.text", F.col("turns")), runs)
    return found.select("doc", F.explode(texts).alias("text")).select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")
