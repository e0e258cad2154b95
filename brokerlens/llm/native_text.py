"""Column expressions on text that several native operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
_MARK = "\x01"
SPAN_TYPE = "array<struct<start:bigint,end:bigint,value:string,before:string>>"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is.

    ``lower`` also folds accented capitals, so it serves only texts without any.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point positions, ends exclusive.

    One regex pass puts marks round the matches; cutting at the marks leaves
    matches at the odd places, and adding up lengths gives positions.  Each
    match also carries the text before it: up to 64 characters, from the end
    of the previous match at the earliest.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit("\x02")), f"({pattern})", f"{_MARK}$1{_MARK}")
    none = F.array().cast(SPAN_TYPE)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit(0).alias("i"), F.lit("").alias("last"),
                     none.alias("found"))

    def step(acc: Column, part: Column) -> Column:
        end = acc["at"] + F.length(part)
        hit = F.array(F.struct(acc["at"].alias("start"), end.alias("end"), part.alias("value"),
                               F.right(acc["last"], F.lit(64)).alias("before")))
        return F.struct(end.alias("at"), (acc["i"] + 1).alias("i"), part.alias("last"),
                        F.when(acc["i"] % 2 == 1, F.concat(acc["found"], hit)).otherwise(acc["found"]).alias("found"))

    return let(marked, lambda m: F.when(F.contains(m, F.lit(_MARK)), F.aggregate(
        F.split(m, _MARK, -1), start, step, lambda acc: acc["found"])).otherwise(none))
