"""Training documents that contain benchmark items, found with spaced seeds.

A seed is a short run of words of which a fixed mask ignores some, so that two texts share seeds even where single
words were replaced. Seeds that a document shares with a benchmark item tell how the two texts lie on each other;
the words around the seed are then compared place by place, and the document counts as leaked when enough of them
agree. An item of a few words has to occur word for word. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftguard.llm.scratch import Scratch

# Which of consecutive words make a seed. Wherever the words lie that MIN_AGREEMENT lets differ in an item of ten words
# or more, or in 24 words of a longer one, one of these masks misses them all at some place.
SEED_MASKS = ("10111", "111001")
# Items with fewer words must agree in all of them.
LEAST_WORDS = 10
# Words compared on either side of a seed, and the part of them that must agree. An item shorter than 24 words must
# agree in that part of its own words; a longer one in that part of 24.
AROUND = 24
MIN_AGREEMENT = 0.75
# Rows of two integers up to which a table is sent to every executor (64 MB at most).
SENT_ROWS = 2_000_000


def _words(text: str) -> str:
    """Lower-case runs of letters and digits; punctuation doesn't hide a copy."""
    return rf"array_remove(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), '')"


def _seeds(texts: DataFrame, masks: list[str], *keys: str) -> DataFrame:
    """Hashed seeds of a ``words`` column: ``seed`` and ``place``, that of its first word."""
    hashes = [
        f"transform(starts, i -> xxhash64({int(mask, 2)}, {', '.join(f'get(words, i + {k})' for k, used in enumerate(mask) if used == '1')}))"
        for mask in masks
    ]
    shortest = min(map(len, masks))
    long_enough = texts.where(F.size("words") >= shortest).withColumn("starts", F.expr(f"sequence(0, size(words) - {shortest})"))
    seeds = long_enough.select(*keys, F.size("starts").alias("length"), F.posexplode(F.expr(f"concat({', '.join(hashes)})")).alias("place", "seed"))
    return seeds.select(*keys, "seed", (F.col("place") % F.col("length")).alias("place"))


def _sent_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a stored table of a few integer columns if it is small enough, else leave it to a shuffle join."""
    return F.broadcast(table) if table.limit(SENT_ROWS + 1).count() <= SENT_ROWS else table


def _text_key(text: Column) -> tuple[Column, Column]:
    return F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")


def leaked_texts(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The distinct texts of ``docs`` that contain a benchmark item: ``key1`` and ``key2`` (two hashes of the text)
    and ``leaks``, an array of ``item``, ``place`` (where the item's first word falls), ``agreeing`` and ``needed``.

    Nulls and texts without words match nothing. Copies of a text are compared once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = scratch.save(benchmark.select(F.col(item_col).cast("string").alias("item"), F.expr(_words(f"`{item_text_col}`")).alias("words")).distinct(), "items")
    keyed = items.withColumn("item_key", F.xxhash64("item", "words"))
    short = [row[0] for row in items.select(F.size("words")).where(F.size("words").between(1, LEAST_WORDS - 1)).distinct().collect()]
    item_seeds = _seeds(keyed.where(F.size("words") >= LEAST_WORDS), [*SEED_MASKS], "item_key")
    for size in short:
        item_seeds = item_seeds.union(_seeds(keyed.where(F.size("words") == size), ["1" * size], "item_key"))
    item_seeds = scratch.save(item_seeds.withColumnRenamed("place", "item_place"), "item-seeds")
    source = docs.select(*_text_key(docs[text_col]), docs[text_col].alias("text"))
    seeds = _seeds(source.select("key1", "key2", F.expr(_words("text")).alias("words")), [*SEED_MASKS, *("1" * size for size in short)], "key1", "key2")
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    hits = scratch.save(
        seeds.join(_sent_if_small(item_seeds), "seed").select("key1", "key2", "item_key", shift, F.expr(f"int(item_place div {AROUND})").alias("part")).distinct(),
        "hits",
    )
    texts = source.join(_sent_if_small(hits.select("key1", "key2").distinct()), ["key1", "key2"], "left_semi").dropDuplicates(["key1", "key2"])
    texts = scratch.save(texts.select("key1", "key2", F.expr(_words("text")).alias("words")), "texts")  # each text is split once, not for each word compared
    placed = hits.join(keyed.withColumnRenamed("words", "item_words"), "item_key")
    candidates = placed.groupBy("key1", "key2").agg(F.collect_list(F.struct("item", "shift", "part", "item_words")).alias("candidates"))
    same = (
        f"filter(sequence(greatest(0, (c.part - 1) * {AROUND}), least(size(c.item_words), (c.part + 2) * {AROUND}) - 1), "
        "j -> get(words, c.shift + j) = c.item_words[j])"
    )
    needed = f"if(size(c.item_words) < {LEAST_WORDS}, size(c.item_words), int(ceil({MIN_AGREEMENT} * least(size(c.item_words), {AROUND}))))"
    # Of the words that agree around a seed, those of the best stretch of AROUND words count.
    best = f"array_max(transform(c.same, i -> size(filter(c.same, j -> j between i and i + {AROUND - 1}))))"
    compared = texts.join(candidates, ["key1", "key2"]).select(
        "key1", "key2", F.expr(f"filter(transform(candidates, c -> struct(c.item as item, c.shift as place, {same} as same, {needed} as needed)), c -> size(c.same) >= c.needed)").alias("near")
    )
    compared = compared.select("key1", "key2", F.expr(f"transform(near, c -> struct(c.item as item, c.place as place, {best} as agreeing, c.needed as needed))").alias("compared"))
    return scratch.save(compared.select("key1", "key2", F.expr("filter(compared, c -> c.agreeing >= c.needed)").alias("leaks")).where(F.size("leaks") > 0), "leaks")


def mark_leaks(docs: DataFrame, leaks: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the array ``leaks`` of :func:`leaked_texts` added; it is null for a clean document."""
    found = leaks.select(F.col("key1").alias("leak_key1"), F.col("key2").alias("leak_key2"), "leaks")
    key1, key2 = _text_key(docs[text_col])
    return docs.join(found, (key1 == found["leak_key1"]) & (key2 == found["leak_key2"]), "left").select(docs["*"], found["leaks"])


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **names: str) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns unchanged."""
    leaks = leaked_texts(docs, benchmark, text_col, **names).select(F.col("key1").alias("leak_key1"), F.col("key2").alias("leak_key2"))
    key1, key2 = _text_key(docs[text_col])
    return docs.join(_sent_if_small(leaks), (key1 == leaks["leak_key1"]) & (key2 == leaks["leak_key2"]), "left_anti")
