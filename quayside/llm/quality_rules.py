"""Learned decision lists over text statistics.

``with_statistics`` measures each text with Spark's own functions.
``learn_rules`` grows a decision list from labelled statistics by sequential
covering: it adds the threshold test with the best information gain until a
rule covers almost only bad texts, prunes the rule's last tests on rows held
back from growing, keeps it if it is precise there, and goes on with the rows
that no rule covers yet.  Each step is one Spark aggregation that returns a
small table of counts (features x bins x 4), so the rows stay distributed.
``passes`` turns the list into one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import free_names
from quayside.session import new_work_dir
from quayside.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals",
          "n_lines")

#: What rules test: shares and means, so that they hold for texts of any length.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


@dataclass(frozen=True)
class Test:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Test, ...]


def with_statistics(docs: DataFrame, text: str = "text", into: str = "statistics") -> DataFrame:
    """``docs`` with a struct column ``into`` of counts (see ``COUNTS``), all long.

    A null or empty text counts as one without words: every count is 0 but
    ``n_lines`` (lines with a word), 0 too.  An earlier column named ``into`` is
    replaced; all other columns and rows stay, repeated rows included.
    """
    words, lines, grams, order, places = free_names(docs, "words", "lines", "grams", "order", "places")
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.size(words)
    long = lambda c: c.cast("long")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != into.lower()]
    if text.lower() == into.lower():
        raise ValueError("the statistics cannot replace the text")
    # Each step reads the one before several times, so Spark keeps them as separate projections.
    inner = F.btrim(body, F.lit(" \t\n\v\f\r"))
    out = docs.select(*kept, F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE)).alias(words),
                      F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD)).alias(lines))
    out = out.withColumn(grams, F.when(n < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))))
    out = out.withColumn(order, F.when(F.size(F.array_distinct(grams)) == F.size(grams),
                                       F.array().cast("array<struct<gram:bigint,place:int>>"))
                         .otherwise(F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"),
                                                                                          i.alias("place"))))))
    out = out.withColumn(places, F.sort_array(F.transform(F.filter(
        order, lambda g, i: (F.get(order, i - 1)["gram"] == g["gram"]) | (F.get(order, i + 1)["gram"] == g["gram"])),
        lambda g: g["place"])))
    # A window covers three words; what the next repeated window also covers is left to that one.
    covered = F.aggregate(F.transform(places, lambda p, i: F.coalesce(
        F.least(F.lit(3), F.get(places, i + 1) - p), F.lit(3))), F.lit(0), lambda a, b: a + b)
    only = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    measured = F.struct(
        long(n).alias("n_words"), long(F.length(F.array_join(words, ""))).alias("word_chars"),
        long(only(r"[^#*$%&|<>]+")).alias("n_symbols"),
        long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"), long(covered).alias("n_repeat_words"),
        long(F.size(F.array_distinct(words))).alias("n_distinct_words"),
        long(only(r"[^\p{Lu}]+")).alias("n_capitals"),
        long(F.size(lines)).alias("n_lines"))
    # A filter on the statistics must not be pushed below: it would compute each step again for every element.
    return out.select(*kept, F.explode(F.array(measured)).alias(into))


def base_failed(statistics: str = "statistics") -> Column:
    """True for texts under 50 words, or with more than half of their words in repeated 3-word windows."""
    s = F.col(statistics)
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def feature(name: str, statistics: str = "statistics") -> Column:
    """The value of one of ``FEATURES``; 0 where its divisor is 0."""
    top, bottom = (F.col(statistics)[c] for c in FEATURES[name])
    return F.when(bottom > 0, top / F.nullif(bottom, F.lit(0))).otherwise(F.lit(0.0))


def passes(rules: list[Rule], statistics: str = "statistics") -> Column:
    """The decision list as one expression: false from the first rule that matches, else true."""
    verdict = None
    for rule in rules:
        match = F.lit(True)
        for t in rule:
            value = feature(t.feature, statistics)
            match = match & (value > t.threshold if t.above else value <= t.threshold)
        verdict = F.when(match, F.lit(False)) if verdict is None else verdict.when(match, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """Information gained on the bad rows that a further test keeps."""
    share = lambda b, g: math.log2(b / (b + g))
    return bad * (share(bad, good) - share(bad_before, good_before)) if bad else 0.0


def learn_rules(labelled: DataFrame, statistics: str = "statistics", quality: str = "quality", key: str = "doc_id",
                bins: int = 32, max_tests: int = 3, min_precision: float = 0.9, min_bad: int = 5) -> list[Rule]:
    """Decision list that marks bad texts (``quality`` 0) among ``labelled`` rows; other labels than 0 and 1 are skipped.

    Thresholds are the ``bins``-quantiles of each feature.  A third of the rows
    (by a hash of ``key``) only prune and judge rules: a rule needs
    ``min_precision`` and ``min_bad`` bad rows there.  Learning ends when the next
    rule fails this.  Without rows of both labels the list is empty.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col(quality).isin(0, 1)).select(
        (F.col(quality) == 0).alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("judge"),
        *[feature(n, statistics).alias(n) for n in names])
    steps = [k / bins for k in range(1, bins)]
    cuts = rows.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first()
    cuts = {n: sorted(set(cuts[n] or [])) for n in names}
    binned = rows.select("bad", "judge", *names, F.array(*[
        sum((F.when(F.col(n) > c, 1).otherwise(0) for c in cuts[n]), F.lit(0)) for n in names]).alias("bins")).cache()

    def matches(rule: Rule) -> Column:
        out = F.lit(True)
        for t in rule:
            out = out & (F.col(t.feature) > t.threshold if t.above else F.col(t.feature) <= t.threshold)
        return out

    def table(where: Column) -> dict:
        """Rows above each cut: {(judge, feature, bin): [good, bad]}."""
        counts = (binned.where(where).select("bad", "judge", F.posexplode("bins").alias("feature", "bin"))
                  .groupBy("judge", "feature", "bin").agg(F.count_if(~F.col("bad")), F.count_if("bad")).collect())
        return {(r[0], names[r[1]], r[2]): (r[3], r[4]) for r in counts}

    def best_test(left: Column, rule: Rule) -> Test | None:
        seen = table(left & matches(rule) & ~F.col("judge"))
        total = [sum(seen.get((False, names[0], b), (0, 0))[i] for b in range(bins)) for i in (0, 1)]
        found, best = 0.0, None
        if total[1] and total[0]:
            for n in names:
                good = bad = 0
                for b, cut in enumerate(cuts[n]):
                    good, bad = (x + y for x, y in zip((good, bad), seen.get((False, n, b), (0, 0)), strict=True))
                    for above, g, x in ((False, good, bad), (True, total[0] - good, total[1] - bad)):
                        if (gain := _gain(x, g, total[1], total[0])) > found:
                            found, best = gain, Test(n, above, float(cut))
        return best

    def pruned(left: Column, rule: Rule) -> tuple[Rule, int, int]:
        """The shortest beginning of ``rule`` with the best (bad - good) / (bad + good) on the judging rows."""
        heads = [rule[: k + 1] for k in range(len(rule))]
        seen = binned.where(left & F.col("judge")).agg(
            *[F.count_if(matches(h) & (F.col("bad") == b)) for h in heads for b in (False, True)]).first()
        worth = lambda k: ((seen[2 * k + 1] - seen[2 * k]) / max(1, seen[2 * k + 1] + seen[2 * k]), -k)
        k = max(range(len(heads)), key=worth)
        return heads[k], seen[2 * k], seen[2 * k + 1]

    rules: list[Rule] = []
    left = F.lit(True)
    while True:
        rule: Rule = ()
        while len(rule) < max_tests and (test := best_test(left, rule)):
            rule += (test,)
        if not rule:
            break
        rule, good, bad = pruned(left, rule)
        if bad < min_bad or bad < min_precision * (bad + good):
            break
        rules.append(rule)
        left = left & ~matches(rule)
    binned.unpersist()
    return rules


def single_labels(labels: DataFrame, column: str = "quality") -> DataFrame:
    """(doc_id, ``column``) of documents whose labels are 0 or 1 and agree; repeated rows count once."""
    return (labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
            .agg(F.min(column).alias(column), F.max(column).alias("_most")).where(F.col(column) == F.col("_most"))
            .drop("_most"))


def measured_with_rules(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[Rule]]:
    """(doc_id, statistics) of every document, saved once, and the rules learned from its labelled rows."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "text-statistics")
    with_statistics(docs.select("doc_id", "text")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    return measured, learn_rules(measured.join(single_labels(labels), "doc_id"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: ``kept`` if neither the base limits nor a learned rule rejects it."""
    measured, rules = measured_with_rules(read_table(spark, tables_dir, "documents"),
                                          read_table(spark, tables_dir, "labels"))
    s = F.col("statistics")
    return measured.select("doc_id", *[s[c].alias(c) for c in COUNTS[:5]], base_failed().alias("base_failed"),
                           (~base_failed() & passes(rules)).alias("kept"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the base limits or a learned rule rejects; columns unchanged.

    The rows are saved once together with their statistics, so each text is measured once.
    """
    [name] = free_names(docs, "statistics")
    path = new_work_dir(docs.sparkSession, "measured-documents")
    with_statistics(docs, into=name).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    rules = learn_rules(measured.select("doc_id", name).join(single_labels(labels), "doc_id"), name)
    return measured.where(~base_failed(name) & passes(rules, name)).drop(name)
