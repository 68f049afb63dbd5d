"""Benchmark texts in training documents, found through a positional inverted index.

The index lists where each benchmark word stands in the documents. A passage is
looked up by its rarest words: shifted by their places in the passage, their
lists must point to the same start. Only where they do are the other words
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.llm.storage import saved
from usagekit.sources.tables import read_table

WINDOW = 10  # words
RAREST = 2   # lists intersected before the other words are compared
END = ""     # term of the entry that marks a document's end

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """ASCII letters in lower case, digits and all characters beyond ASCII, in runs; a null text has none."""
    plain = F.octet_length(text) == F.char_length(text)
    small = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def phrase_terms(items: DataFrame) -> DataFrame:
    """One row per word of each item (item_id, text): item, item_id, length, off, term. Items without words have none."""
    found = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("string").alias("item_id"),
                         words_of(F.col("text")).alias("words"))
    return found.select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("off", "term"))


def build_index(docs: DataFrame, terms: DataFrame, keep: list[str]) -> DataFrame:
    """Write the postings of ``terms`` (term) in ``docs``: the columns ``keep``, row, term, pos.

    ``row`` numbers the documents, so equal or missing ids do no harm. The
    last entry of each document has the term ``END`` and its length as pos.
    """
    listed = terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string")).distinct()
    numbered = docs.select(*keep, F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    placed = numbered.select(*keep, "row", F.posexplode(F.array_append("words", F.lit(END))).alias("pos", "term"))
    return saved(placed.join(saved(listed, "terms"), "term"), "postings")


def _rare_places(terms: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """The places (item, off, term) of the rarest words of every window that can occur at all."""
    frequency = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("occurrences"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("off") - (window - 1)), F.least("off", F.greatest(F.lit(0), F.col("length") - window)))
    placed = terms.join(frequency, "term", "left").select("item", "off", "term", "occurrences", F.explode(starts).alias("start"))
    whole = Window.partitionBy("item", "start")
    ranked = placed.withColumn("missing", F.count_if(F.col("occurrences").isNull()).over(whole)).where("missing = 0")
    ranked = ranked.withColumn("rank", F.row_number().over(whole.orderBy("occurrences", "off")))
    return ranked.where(F.col("rank") <= RAREST).select("item", "off", "term").distinct()


def phrase_matches(index: DataFrame, terms: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of documents that equal ``window`` or more words in a row of an item, or a shorter item as a whole.

    Returns row, item, item_id and the first and last position.
    """
    rare = _rare_places(terms, index, window)
    lengths = terms.select("item", "item_id", "length").distinct()
    shifted = index.join(rare, "term").select("row", "item", (F.col("pos") - F.col("off")).alias("shift"), "off")
    together = shifted.groupBy("row", "item", "shift").agg(F.count("*").alias("lists")).join(lengths, "item")
    starts = saved(together.where(F.col("lists") >= F.least("length", F.lit(RAREST))).drop("lists"), "starts")
    near = index.join(saved(starts.select("row").distinct(), "rows"), "row", "left_semi").select("row", "pos", "term")
    wanted = starts.join(terms.select("item", "off", "term"), "item").withColumn("pos", F.col("shift") + F.col("off"))
    equal = wanted.join(near, ["row", "pos", "term"])
    place = Window.partitionBy("row", "item", "shift").orderBy("off")
    runs = equal.withColumn("run", F.col("off") - F.row_number().over(place)).groupBy("row", "item", "item_id", "length", "shift", "run")
    runs = runs.agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.least("length", F.lit(window))).select("row", "item", "item_id", "first", "last")


def proximity_matches(index: DataFrame, terms: DataFrame, span: int = 20) -> DataFrame:
    """Places where all distinct words of an item stand within ``span`` words, in any order.

    Looks around each occurrence of the item's rarest word and returns row,
    item, item_id and that position.
    """
    distinct = terms.select("item", "item_id", "term").distinct()
    frequency = index.groupBy("term").agg(F.count("*").alias("occurrences"))
    order = Window.partitionBy("item").orderBy("occurrences", "term")
    ranked = distinct.join(frequency, "term").withColumn("rank", F.row_number().over(order))
    needed = distinct.groupBy("item").agg(F.count("*").alias("needed"))
    rarest = index.join(ranked.where("rank = 1"), "term").select("row", "item", "item_id", F.col("pos").alias("at"))
    around = rarest.join(distinct.select("item", "term"), "item").join(index.select("row", "term", "pos"), ["row", "term"])
    # A start of the span is tried at each word before the rarest one.
    around = around.where(F.abs(F.col("pos") - F.col("at")) < span)
    begins = around.where("pos <= at").select("row", "item", "item_id", "at", F.col("pos").alias("start")).distinct()
    within = begins.join(around.select("row", "item", "at", "term", "pos"), ["row", "item", "at"])
    within = within.where((F.col("pos") >= F.col("start")) & (F.col("pos") < F.col("start") + span))
    full = within.groupBy("row", "item", "item_id", "at", "start").agg(F.count_distinct("term").alias("terms")).join(needed, "item")
    return full.where("terms = needed").select("row", "item", "item_id", "at").distinct()


def contamination(docs: DataFrame, items: DataFrame, keep: list[str], window: int = WINDOW) -> DataFrame:
    """For every row of ``docs`` the columns ``keep``, n_words, n_hit, n_items, items_sha256 and contaminated.

    Words inside any match are hit, each once. Items with the same id count
    once; a null id counts as an empty one.
    """
    terms = saved(phrase_terms(items), "phrases")
    # One column holds all that is kept, so that no name in it can clash with those used here.
    added = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    index = build_index(docs.select(F.struct(*(c for c in keep if c not in added)).alias("given"), "text"), terms, ["given"])
    matches = saved(phrase_matches(index, terms, window), "matches")
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, reached))
    hits = matches.select("row", "item_id", fresh.alias("fresh")).groupBy("row").agg(
        F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set(F.coalesce("item_id", F.lit("")))).alias("ids"))
    ends = index.where(F.col("term") == END).select("given", "row", F.col("pos").cast("long").alias("n_words"))
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return ends.join(hits, "row", "left").select(
        "given.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
