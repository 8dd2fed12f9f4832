"""Quality rules whose cutoffs keep the share of good texts they reject in bounds.

Each rule compares one measure of a text with a cutoff. The cutoff comes from
labelled texts: for every stratum and every possible cutoff, an exact binomial
test asks whether the rule rejects more than the allowed share of good texts.
Only cutoffs that pass with all tests corrected for their number are used, and
of those the strictest. A stratum with too few labels keeps everything.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tasks import store
from tallyframe.sources.readers import read_table

#: Measures lie on a scale of 0 to this many steps.
STEPS = 50
#: Natural logarithms of 0! to 9!; larger ones come from Stirling's series.
LOG_FACTORIALS = [math.log(math.factorial(n)) for n in range(10)]


def log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(9)).cast("double")
    series = (x * F.ln(x) - x + F.ln(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3)))
              + 1 / (1260 * F.pow(x, F.lit(5))))
    return F.when(n < 10, F.get(F.array(*map(F.lit, LOG_FACTORIALS)), n.cast("int"))).otherwise(series)


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` trials; 1 if ``k`` is not below the mean.

    Terms shrink from ``k`` down. The sum stops 40 standard deviations below,
    where they are far beyond the precision of a double.
    """
    first = (log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share))
    terms = F.least(k, F.ceil(40 * F.sqrt(n * share)) + 40).cast("int")
    sums = F.aggregate(
        F.sequence(F.lit(0), terms), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda s, i: F.struct((s["term"] * (k - i) * (1 - share) / ((n - k + i + 1) * share)).alias("term"),
                              (s["sum"] + s["term"]).alias("sum")))
    return F.when(k < n * share, F.exp(first) * sums["sum"]).otherwise(1.0)


def text_statistics(documents: DataFrame, id_col: str, text_col: str, stratum_col: str, window: int) -> DataFrame:
    """Counts of words, characters, repeats and symbols of each text; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = documents.select(
        F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    hashes = F.transform(F.slice("words", 1, F.greatest(F.size("words") - (window - 1), F.lit(0))), lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, window))))
    counted = base.select(
        "id", "stratum", "n_symbols", "n_shouts", "n_capitals", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), hashes.alias("hashes"))
    # Most texts repeat no window; only the others are sorted.
    order = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.array_sort(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = counted.select("*", order.alias("order")).drop("hashes")
    twice = F.filter("order", lambda s, i: F.coalesce(F.get("order", i - 1)["h"] == s["h"], F.lit(False))
                     | F.coalesce(F.get("order", i + 1)["h"] == s["h"], F.lit(False)))
    repeats = ordered.select("*", F.sort_array(F.transform(twice, lambda s: s["i"])).alias("repeats")).drop("order")
    covered = F.aggregate(
        "repeats", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct((i + window).cast("long").alias("end"),
                              (s["n"] + i + window - F.greatest(s["end"], i)).cast("long").alias("n")))["n"]
    return repeats.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("repeats")


def rule_steps() -> Column:
    """Each rule's measure on the scale of steps; more is worse."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {"symbols": F.col("n_symbols") / words, "shouts": F.col("n_shouts") / words,
              "capitals": F.col("n_capitals") / letters, "repeated words": F.col("n_repeat_words") / words,
              "repeated lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}
    return F.array(*(F.struct(F.lit(name).alias("rule"), F.least(F.lit(STEPS), F.ceil(share * STEPS)).cast("int").alias("step"))
                     for name, share in shares.items()))


def risk_controlled_cutoffs(labelled: DataFrame, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """Strictest safe cutoff of each rule in each stratum: ``stratum, rule, cutoff``.

    ``labelled`` has ``stratum``, ``steps`` (see :func:`rule_steps`) and
    ``good`` (boolean). With probability 1 - ``error``, no stratum loses more
    than ``most_rejected`` of its good texts to all rules together. Cutoffs
    that reject no larger share of the other texts than of good ones are left out.

    The error is divided by the number of strata and rules. The cutoffs of one
    rule need no further correction: they are tried from the mildest on, and
    the first that fails ends the search, as stricter ones only reject more.
    """
    rows = labelled.where("good is not null").select("stratum", "good", F.inline("steps"))
    counts = rows.groupBy("stratum", "rule", "step").agg(
        F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    every = Window.partitionBy("stratum", "rule")
    above = every.orderBy(F.desc("step"))
    tested = counts.where("step >= 0").select(
        "stratum", "rule", "step", F.sum("good").over(above).alias("good_out"), F.sum("good").over(every).alias("n_good"),
        F.sum("bad").over(above).alias("bad_out"), F.sum("bad").over(every).alias("n_bad"))
    strata = counts.select("stratum").distinct().agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))
    rules = 5
    return (tested.where("step > 0").crossJoin(F.broadcast(strata))
            .where(F.col("bad_out") * F.col("n_good") > F.col("good_out") * F.col("n_bad"))
            .where(binomial_tail(F.col("good_out"), F.col("n_good"), most_rejected / rules)
                   <= error / (F.col("strata") * rules))
            .groupBy("stratum", "rule").agg(F.min("step").alias("cutoff")))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics of each document, and whether to keep it.

    Documents of under ten words, or with over a fifth of their words in
    repeated passages, fail outright. The others are judged by the rules of
    their language, with cutoffs from the labelled documents.
    """
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    measured = store(text_statistics(documents, "doc_id", "text", "lang", 5).withColumn("steps", rule_steps()), "quality")
    good = labels.where("quality is not null").groupBy(F.col("doc_id").alias("id")).agg((F.min("quality") > 0).alias("good"))
    cutoffs = risk_controlled_cutoffs(measured.join(good, "id"))
    limits = cutoffs.groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rejected = F.exists("steps", lambda s: F.coalesce(s["step"] >= F.try_element_at("cutoffs", s["rule"]), F.lit(False)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.coalesce(rejected, F.lit(False))).alias("kept"))
