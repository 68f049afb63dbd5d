"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

A rule rejects texts in which a measure exceeds a cutoff. All rules are
tightened together, one cutoff at a time; after each step an exact binomial
test must show that the rules reject good documents of the stratum at no more
than the allowed rate. The first step that fails ends the ladder. Strata with
too few good documents for any proof are judged by those of all such strata
together. The error is shared among the strata, so all chosen cutoffs hold
together with the stated confidence.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagekit.llm.storage import saved
from usagekit.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED = 50       # per cent of the words
FALSE_REJECTIONS = 0.05  # of a stratum's good documents, over all rules
ERROR = 0.05            # chance that any chosen cutoff rejects more
STRATUM = "lang"

# Measures (all per word or per line) and their cutoffs, mildest first.
RULES: dict[str, list[float]] = {
    "symbols": [3.0, 2.0, 1.5, 1.0, 0.75, 0.5, 0.3, 0.2, 0.1],
    "shouted": [0.9, 0.75, 0.6, 0.45, 0.3, 0.2, 0.1],
    "repeated": [0.9, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "same_lines": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2],
    "word_length": [40.0, 25.0, 18.0, 14.0, 12.0, 10.0],
}
# All cutoffs in the order of tightening; each rule goes through its own at the same pace.
LADDER = [(rule, cut) for _, rule, cut in sorted(
    (((k + 1) / len(cuts), rule, cut) for rule, cuts in RULES.items() for k, cut in enumerate(cuts)), key=lambda step: step[0])]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside any three-word window that occurs twice or more."""

    def marked(windows: Column) -> Column:
        same = lambda k, other: F.get(windows, other)["gram"] == F.get(windows, k)["gram"]
        return F.filter(windows, lambda w, k: F.coalesce(same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))

    def count(at: Column) -> Column:
        # Windows in order of place: each adds the words that the one before it lacks.
        return F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda done, k: F.struct(
            (done["n"] + F.least(F.lit(3), k - done["last"])).alias("n"), k.alias("last")), lambda done: done["n"])

    grams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda k: F.struct(
        F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)).alias("gram"), k.alias("at")))
    found = let(F.sort_array(grams), lambda windows: F.sort_array(F.transform(marked(windows), lambda w: w["at"])))
    return F.when(F.size(words) >= 3, count(found)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word counts and rule measures of ``text``; a null text has no words. Earlier columns of these names go."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split("_body", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    kept = [c for c in docs.columns if c not in (*COUNTS, *RULES)]
    return (docs.select(*kept, body.alias("_body"))
            .withColumn("_words", F.array_remove(F.split("_body", r"[ \t-\r]+"), ""))
            .withColumn("_lines", F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct")))
            .select(*kept, F.size("_words").cast("long").alias("n_words"),
                    F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                    F.regexp_count("_body", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    (F.col("_lines.n") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
                    F.regexp_count("_body", F.lit(r"[A-Z]{2,}")).alias("_shouted"), F.col("_lines.n").alias("_n_lines"))
            .select(*kept, *COUNTS, per_word("n_symbols").alias("symbols"), per_word("_shouted").alias("shouted"),
                    per_word("n_repeat_words").alias("repeated"),
                    (F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1))).alias("same_lines"),
                    per_word("word_chars").alias("word_length")))


def log_gamma(x: Column) -> Column:
    """Stirling's series after a shift by eight, right to about 1e-9 for x >= 1."""
    y = x + 8
    shift = sum((F.log(x + k) for k in range(8)), F.lit(0.0))
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` or fewer successes in ``n`` trials; 1 where k is at or over the mean."""
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    # Terms fall below any sum that matters within twelve standard deviations.
    steps = F.sequence(F.lit(0), F.least(k, 12 * F.sqrt(n * p) + 50).cast("int"))
    total = F.aggregate(steps, F.struct(F.lit(0.0).alias("sum"), top.alias("term"), k.alias("k")), lambda a, _: F.struct(
        (a["sum"] + a["term"]).alias("sum"), (a["term"] * a["k"] / (n - a["k"] + 1) * ((1 - p) / p)).alias("term"),
        (a["k"] - 1).alias("k")), lambda a: a["sum"])
    return F.when(k < n * p, total).otherwise(1.0)


def safe_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = STRATUM,
                 false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """The strictest proven cutoff of each rule, one row per stratum; null where none is proven.

    ``labels`` (doc_id, quality) marks good documents with 1. Strata with too
    few of them share one proof; if they are too few even together, the next
    larger strata are added to it. Only where all strata together have too few
    does a stratum get no cutoff.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    # The first step that rejects a document; all later ones do so too.
    first = F.least(*(F.when(F.col(rule) > cut, k) for k, (rule, cut) in enumerate(LADDER)))
    counted = (measured.join(good, "doc_id").select(F.col(stratum).alias("stratum"), first.alias("first")).groupBy("stratum")
               .agg(F.count("*").alias("n"), F.array(*(F.count_if(F.col("first") <= k) for k in range(len(LADDER)))).alias("rejected")))
    # Strata without any good document have a part in the shared proof too.
    strata = measured.select(F.col(stratum).alias("stratum")).distinct().join(counted, "stratum", "left")
    none = F.array_repeat(F.lit(0).cast("long"), len(LADDER))
    rows = strata.select("stratum", F.coalesce("n", F.lit(0)).alias("n"), F.posexplode(F.coalesce("rejected", none)).alias("step", "rejected"))
    share = error / F.count("*").over(Window.partitionBy("step"))
    needed = F.log(share) / math.log(1 - false_rejections)  # good documents that prove a step if none is rejected
    smaller = Window.partitionBy("step").orderBy("n", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("share", share).withColumn("few", F.col("n") < needed)
            .withColumn("pooled", F.col("few") | (F.coalesce(F.sum("n").over(smaller), F.lit(0)) < needed)))
    together = lambda c: F.when(F.col("few"), F.sum(F.when(F.col("pooled"), F.col(c))).over(Window.partitionBy("step"))).otherwise(F.col(c))
    rows = rows.select("stratum", "step", "share", together("n").alias("n"), together("rejected").alias("rejected"))
    proven = binomial_tail(F.col("rejected"), F.col("n"), false_rejections) <= F.col("share")
    so_far = Window.partitionBy("stratum").orderBy("step")
    unbroken = rows.withColumn("proven", proven).withColumn("unbroken", F.min("proven").over(so_far)).where("unbroken")
    reached = unbroken.groupBy("stratum").agg(F.max("step").alias("last"))
    strictest = lambda rule: F.least(*(F.when(F.col("last") >= k, cut) for k, (name, cut) in enumerate(LADDER) if name == rule))
    return reached.select("stratum", *(strictest(rule).alias(f"max_{rule}") for rule in RULES))


def judge(docs: DataFrame, labels: DataFrame, keep: list[str], stratum: str = STRATUM) -> DataFrame:
    """Return the columns ``keep`` of ``docs`` with the counts, ``base_failed`` and ``kept`` for every row.

    Texts of fewer than 50 words, or with more than half of them in repeated
    windows, fail in any case. Rows with a null stratum form one of their own.
    """
    # One column holds all that is kept, so that no name in it can clash with those used here.
    given = F.struct(*(c for c in keep if c not in (*COUNTS, "base_failed", "kept"))).alias("given")
    source = docs.select(given, "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    rows = saved(measure(source).drop("text"), "measured")
    # Written, so that Spark knows how small the table is when it plans the join.
    cutoffs = saved(safe_cutoffs(rows.select("doc_id", "stratum", *RULES), labels, "stratum"), "cutoffs")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    passed = [F.coalesce(F.col(rule) <= F.col(f"max_{rule}"), F.lit(True)) for rule in RULES]
    fine = passed[0]
    for one in passed[1:]:
        fine = fine & one
    return rows.join(cutoffs, "stratum", "left").select("given.*", *COUNTS, base.alias("base_failed"), (~base & fine).alias("kept"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ["doc_id"])
