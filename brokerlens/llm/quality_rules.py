"""Quality filter by weak supervision: rules vote, and their accuracies are learned from all documents.

Each rule says good, bad or nothing about a document, and may well be crude.
Expectation maximisation over the counts of vote patterns estimates how often
each rule calls a good and a bad document good; the posterior probability of a
good document then weighs the votes, instead of demanding that every rule
passes.  How often a rule accuses a good document is read from a bounded sample
of labelled ones; otherwise the estimation would take a fault that comes alone
for noise.
The patterns are at most three to the number of rules, whatever the corpus,
so each round of the estimation is one small aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import SPACE, let, read
from brokerlens.paths import work_root

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents that tell how often the rules accuse good ones, at most.
LABELLED = 20_000

#: Each rule: its name, when it calls a document bad, and when it calls it good; otherwise it abstains.
RULES = {
    "length": ("n_words < 30", "n_words >= 50"),
    "symbols": ("n_symbols > 0.3 * n_words", "n_symbols < 0.05 * n_words"),
    "repeats": ("n_repeat_words > 0.2 * n_words", "n_repeat_words < 0.05 * n_words"),
    "lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.1 * n_lines"),
    "variety": ("n_distinct_words < 3 * sqrt(n_words) AND n_words >= 30", "n_distinct_words > 5 * sqrt(n_words)"),
    "word_length": ("word_chars < 2.5 * n_words OR word_chars > 15 * n_words",
                    "word_chars BETWEEN 3.5 * n_words AND 10 * n_words"),
}


def _repeat_words(hashes: Column) -> Column:
    """Words inside a window of five that occurs at least twice in the text."""
    # The last windows hold fewer words, each another number, so they equal no other.
    windows = F.transform(hashes, lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted; each repeated one covers the words up to the next, five at most.
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ordered, lambda s: F.array_sort(F.transform(F.filter(
            F.transform(s, lambda x, k: F.struct(x["i"].alias("i"), (
                x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"])).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["i"])))
        return let(repeated, lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda a, b: a + b))

    return F.coalesce(let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))),
                      F.lit(0).cast("bigint"))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that the rules read.  A null text counts as empty."""
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    words = F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, r"[ \t-\r]+", -1))
    of_words = let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(F.array_distinct(h)).alias("distinct"), _repeat_words(h).alias("repeat"))).alias("more")))
    of_lines = let(F.filter(F.split(F.coalesce("text", F.lit("")), "\n", -1),
                            lambda x: F.btrim(x, F.lit(SPACE)) != ""),
                   lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct")))
    return (docs.withColumns({"_words": of_words, "_lines": of_lines})
            .withColumns({
                "n_words": F.col("_words.n_words"),
                "word_chars": F.col("_words.word_chars"),
                "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint"),
                "n_dup_lines": (F.col("_lines.all") - F.col("_lines.distinct")).cast("bigint"),
                "n_repeat_words": F.col("_words.more.repeat"),
                "n_lines": F.col("_lines.all").cast("bigint"),
                "n_distinct_words": F.col("_words.more.distinct").cast("bigint"),
            }).drop("_words", "_lines"))


def votes(rules: dict[str, tuple[str, str]] = RULES) -> dict[str, Column]:
    """For each rule 1 (good), 0 (bad) or null (abstains)."""
    return {f"vote_{name}": F.when(F.expr(bad), 0).when(F.expr(good), 1) for name, (bad, good) in rules.items()}


def _log_odds(params: dict[str, float], names: list[str]) -> Column:
    """Log odds of a good document given its votes."""
    total = F.lit(math.log(params["share"] / (1 - params["share"])))
    for v in names:
        good, bad = params[f"{v}_good"], params[f"{v}_bad"]
        total = total + (F.when(F.col(v) == 1, math.log(good / bad))
                         .when(F.col(v) == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0))
    return total


def learn(voted: DataFrame, names: list[str], rounds: int = 40, tolerance: float = 1e-3) -> dict[str, float]:
    """Share of good documents, and each rule's chance to call a good and a bad document good when it votes.

    ``voted`` has the votes and ``label``: 1 (good), 0 (bad) or null.  Where
    there are documents labelled good, they alone set the rules' chances to
    call a good document good; all else is estimated from all documents.  The
    first round takes those without a label or a bad vote as probably good.
    Every chance gets half an imagined vote either way, which keeps it off 0
    and 1.
    """
    work_root(voted.sparkSession)
    patterns = voted.groupBy(*names, "label").agg(F.count("*").cast("double").alias("docs")).coalesce(1).checkpoint()
    good_label = F.when(F.col("label") == 1, F.col("docs"))
    seen = patterns.agg(*[x for v in names for x in (
        F.sum(F.when(F.col(v) == 1, good_label)).alias(f"{v}_yes"), F.sum(F.when(F.col(v).isNotNull(), good_label)).alias(v))]).first()
    told = {f"{v}_good": ((seen[f"{v}_yes"] or 0) + 0.5) / (seen[v] + 1) for v in names if seen[v]}
    none_bad = F.lit(True)
    for v in names:
        none_bad = none_bad & (F.coalesce(F.col(v), F.lit(1)) == 1)
    p: Column = F.when(none_bad, 0.95).otherwise(0.2)
    params: dict[str, float] = {}
    for _ in range(rounds):
        good, bad = F.col("docs") * F.col("_p"), F.col("docs") * (1 - F.col("_p"))
        sums = [((F.sum(good) + 1) / (F.sum("docs") + 2)).alias("share")]
        for v in names:
            for side, w in (("good", good), ("bad", bad)):
                yes = F.coalesce(F.sum(F.when(F.col(v) == 1, w)), F.lit(0.0))
                either = F.coalesce(F.sum(F.when(F.col(v).isNotNull(), w)), F.lit(0.0))
                sums.append(((yes + 0.5) / (either + 1)).alias(f"{v}_{side}"))
        new = {k: 0.5 if x is None else x for k, x in patterns.withColumn("_p", F.coalesce("label", p)).agg(*sums).first().asDict().items()} | told
        moved = max(abs(new[k] - params.get(k, 2)) for k in new)
        params = new
        if moved < tolerance:
            break
        p = 1 / (1 + F.exp(-_log_odds(params, names)))
    return params


def judge(measured: DataFrame, labels: DataFrame | None = None, min_probability: float = 0.5,
          max_labelled: int = LABELLED) -> DataFrame:
    """``measured`` with ``quality`` (probability of a good document), ``base_failed`` and ``kept``.

    Takes what ``measure`` returns.  Texts are measured twice, to learn and to
    judge; storing the measured rows instead would copy the corpus.
    ``labels`` (doc_id, quality 1 or 0) helps to learn; of more than
    ``max_labelled`` rows a fixed sample by hash counts.
    Documents with fewer than ten words, or with over a fifth of their words
    in repeated windows, fail whatever the votes say.  Null and empty texts
    fail.  Repeated rows are judged alike; an empty table stays empty.
    Columns that bear the names of the new ones are replaced.
    """
    named = votes()
    voted = measured.withColumns(named)
    if labels is None:
        labelled = voted.select(*named, F.lit(None).cast("double").alias("label"))
    else:
        sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
                  .agg(F.min("quality").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
        labelled = voted.select("doc_id", *named).join(F.broadcast(sample), "doc_id", "left").select(*named, "label")
    params = learn(labelled, list(named))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    quality = 1 / (1 + F.exp(-_log_odds(params, list(named))))
    return (voted.withColumns({"quality": quality, "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)).drop(*named))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    return judge(measure(docs), read(spark, base_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")
