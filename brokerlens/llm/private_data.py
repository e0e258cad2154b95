"""Personal data in texts: fixed patterns first, then identifiers found by the contexts they stand in.

The matches of the fixed patterns seed a graph between contexts (the two
words before an identifier-like token) and instances (the tokens).  In each
round a context is scored by the share of its instances believed to be
personal data, and an instance by the contexts it occurs in.  Instances that
end with a high score are reported although no fixed pattern knows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlens.llm.native_text import let, read, spans
from brokerlens.paths import new_run_dir

#: Kinds in the order in which spans with one start are listed.  Possessive repeats and the
#: look-behinds change no match; they keep the search linear on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(digits: Column) -> Column:
    """The sum over the digits, each second one from the right doubled, is a multiple of ten."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def fixed_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind as an array of (start, rank, end, kind)."""
    rank = list(PATTERNS).index(kind)
    found = F.transform(F.filter(spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"])), lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    if kind not in _NEEDS:
        return found
    return F.when(F.contains(text, F.lit(_NEEDS[kind])), found).otherwise(
        F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>"))


def listed(found: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def discover(mentions: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """Instances believed to be personal data: (instance, kind, score), from rows (context, instance, kind).

    ``kind`` is null where no fixed pattern matched the mention.  A context
    counts only with at least ``min_seeds`` different seed instances of the
    kind.  Its score is the share of its instances that are believed to be
    of that kind, and an instance's score is one less the product of what its
    contexts leave in doubt.
    """
    edges = mentions.groupBy("context", "instance").agg(F.max("kind").alias("seed"))
    sizes = edges.groupBy("context").agg(F.count("*").alias("size"))
    good = (edges.where("seed IS NOT NULL").groupBy("context", F.col("seed").alias("kind"))
            .agg(F.count("*").alias("seeds")).where(F.col("seeds") >= min_seeds).join(sizes, "context"))
    # Only contexts with enough seeds can ever score, so the graph shrinks to their edges.
    graph = edges.join(good, "context").select("context", "kind", "instance", "size",
                                               (F.col("seed") == F.col("kind")).alias("is_seed")).checkpoint()
    belief = graph.groupBy("instance", "kind").agg(F.max(F.col("is_seed").cast("double")).alias("score"))
    for _ in range(rounds):
        contexts = (graph.join(belief, ["instance", "kind"]).groupBy("context", "kind")
                    .agg((F.sum("score") / F.max("size")).alias("share")))
        belief = (graph.join(contexts, ["context", "kind"]).groupBy("instance", "kind").agg(F.greatest(
            F.max(F.coalesce(F.col("is_seed"), F.lit(False)).cast("double")),
            1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-9)))))).alias("score"))).checkpoint()
    best = belief.where(F.col("score") >= min_score).groupBy("instance").agg(
        F.max(F.struct("score", "kind")).alias("best"))
    return best.select("instance", "best.kind", "best.score")


def find_private_data(docs: DataFrame, rounds: int = 3, min_seeds: int = 5, min_score: float = 0.8) -> DataFrame:
    """For every row of ``docs`` its doc_id, ``fixed`` (spans of the patterns) and ``found`` (spans by context).

    A null or empty text has no spans.  Repeated rows each get their own
    result; an empty table gives an empty one; further columns are left out.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    tokens = F.transform(spans(text, _TOKEN), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lower(s["value"]).alias("instance"),
        F.lower(F.regexp_extract(s["before"], r"(\S+\s+\S+)\s+$", 1)).alias("context")))
    path = new_run_dir(spark, "private-data")
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                 F.flatten(F.array(*[fixed_spans(text, k) for k in PATTERNS])).alias("fixed"), tokens.alias("tokens"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    mentions = (stored.select("row", "fixed", F.explode("tokens").alias("t"))
                .select("row", "t.*", F.get(F.filter("fixed", lambda s: (s["start"] < F.col("t.end")) & (
                    s["end"] > F.col("t.start"))), F.lit(0))["kind"].alias("kind")))
    # Only mentions with two words before them can teach; what is learned holds for all.
    known = discover(mentions.where("context != ''").select("context", "instance", "kind"), rounds, min_seeds, min_score)
    rank = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind")).cast("int") - 1
    found = (mentions.where("kind IS NULL").drop("kind").join(known, "instance").groupBy("row").agg(
        F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind")).alias("found")))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    return stored.drop("tokens").join(found, "row", "left").withColumn("found", F.coalesce("found", none)).drop("row")


def private_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_private_data(read(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
                        listed(F.concat("fixed", "found")).alias("spans"))
