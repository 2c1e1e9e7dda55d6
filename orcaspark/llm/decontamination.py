"""Find benchmark passages in documents by winnowing, with Spark's own functions only.

Every ``GRAM`` consecutive words have a hash. Of each window of ``WINDOW`` words, the smallest of its
hashes is kept as a fingerprint. Equal windows keep equal fingerprints wherever they stand, so a join of
the fingerprints of documents and benchmark items misses no shared window. Around each place that the
join finds, whole windows are then compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orcaspark.session import stored

WINDOW = 10
GRAM = 5
PLACE_BITS = 30  # a text of less than 2 GB has fewer words than 2**30
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_column(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    folded = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.coalesce(F.array_remove(F.split(folded, SEPARATORS), ""), F.array().cast("array<string>"))


def fingerprints(texts: DataFrame, length: int) -> DataFrame:
    """``texts(words, ...)`` once per fingerprint of its windows of ``length`` words: (..., length, fingerprint, place).

    ``place`` counts from 0 and is that of the first word hashed. It fills the low bits of the hash, so that
    the smallest value of a window tells both, and of equal hashes the first counts.
    """
    gram = min(GRAM, length)
    grams = F.transform(
        "words",
        lambda _, i: F.shiftleft(F.xxhash64(*[F.get("words", i + j) for j in range(gram)]), PLACE_BITS).bitwiseOR(i.cast("long")),
    )
    last = F.size("words") - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    window = lambda s: [F.get("grams", s + j) for j in range(length - gram + 1)]
    smallest = F.transform(starts, lambda s: F.least(*window(s)) if length > gram else window(s)[0])
    others = [c for c in texts.columns if c != "words"]
    kept = texts.select(*others, "words", grams.alias("grams")).select(*others, F.explode(F.array_distinct(smallest)).alias("kept"))
    place = F.col("kept").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return kept.select(*others, F.lit(length).alias("length"), F.shiftright("kept", PLACE_BITS).alias("fingerprint"), place.alias("place"))


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _text_key(text: Column) -> Column:
    """Tells texts apart; equal texts have equal results."""
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("size"))


def text_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, n_hit, items) of the distinct texts of ``docs`` that hold a window of a benchmark item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_column(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())  # at most WINDOW values
    texts, words = docs.select(_text_key(F.col("text")).alias("key"), "text"), words_column(F.col("text")).alias("words")
    places = None
    for length in lengths:
        own = fingerprints(items.filter(F.col("length") == length).select("words"), length)
        known = stored(own.select("fingerprint").distinct(), "benchmark-fingerprints")
        found = fingerprints(texts.select("key", words), length).join(known, "fingerprint", "left_semi").select("key", "length", "place")
        places = found if places is None else places.unionByName(found)
    if places is None:
        places = texts.select("key", F.lit(0).alias("length"), F.lit(0).alias("place")).limit(0)
    places = places.groupBy("key").agg(F.collect_set(F.struct("length", "place")).alias("places"))

    # Every window around a place, once.
    size = F.size("words")
    around = lambda p: F.transform(
        F.sequence(F.greatest(p["place"] - F.greatest(p["length"] - GRAM, F.lit(0)), F.lit(0)), F.least(p["place"], size - p["length"])),
        lambda s: F.struct(s.alias("start"), p["length"].alias("length")),
    )
    looked_at = texts.join(stored(places, "benchmark-places"), "key").select("key", "places", words).select(
        "key", "words", F.explode(F.array_distinct(F.flatten(F.transform("places", around)))).alias("at")
    )
    looked_at = looked_at.select("key", "at.*", _passage(F.col("at.start"), F.col("at.length")).alias("passage"))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start")
    passages = items.select("item", "words", "length", starts).select("item", _passage(F.col("start"), F.col("length")).alias("passage"), "length")
    passages = stored(passages.groupBy("passage", "length").agg(F.collect_set("item").alias("items")), "benchmark-passages")
    covered = F.sequence("start", F.col("start") + F.col("length") - 1)
    return (
        looked_at.join(passages, ["passage", "length"])
        .groupBy("key")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set(covered)))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )


def document_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row: doc_id, n_words, n_hit, items (ids as sorted strings).

    A document word is hit if it lies in an occurrence of any window of an item: ``WINDOW`` consecutive
    words, or the whole of a shorter item. Null and empty texts have no words. Repeated rows and rows
    without an id each get their own result. Items without an id count as hits under no name. Without
    items nothing is hit.
    """
    rows = docs.select("doc_id", _text_key(F.col("text")).alias("key"), F.size(words_column(F.col("text"))).cast("long").alias("n_words"))
    found = rows.join(stored(text_hits(docs, benchmark), "benchmark-hits"), "key", "left")
    nothing = F.array().cast("array<string>")
    return found.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no window of any benchmark item, null texts among them."""
    hit = stored(text_hits(docs, benchmark).select(F.col("key").alias("_hit")), "benchmark-hits")
    return docs.join(hit, _text_key(F.col("text")) == F.col("_hit"), "left_anti")
