"""Declared schemas of the source tables and a checked Parquet reader.

Every source is one Parquet dataset named ``<table>.parquet`` under a table
folder.  ``read_table`` compares the file schema with the declared one (names
and types, nullability ignored) before any job touches the data, so a file
written with the wrong layout fails fast instead of producing silent nulls.
The check reads footers only; the scan itself stays lazy, so filters and
column pruning still reach Parquet.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

_ORG = [
    ("advisor_code", _S), ("advisor_name", _S), ("branch_code", _L), ("branch_name", _S),
    ("territory_code", _L), ("territory_name", _S),
]
_CHANNEL = [
    ("channel1_code", _I), ("channel1_name", _S), ("channel2_code", _I), ("channel2_name", _S),
    ("channel3_code", _L), ("channel3_name", _S), ("agreement_id", _I), ("agreement_name", _S),
]


def _struct(cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PREMIUM_KINDS = ["new_policy", "new_endorsement", "renewal_policy", "renewal_endorsement", "total"]
PROJECTIONS = [
    "projection_individual_first_week", "projection_individual_no_monday",
    "projection_individual_with_monday", "projection_individual", "projection_truck",
    "projection_fleet", "projection_net_total",
]

SCHEMAS: dict[str, T.StructType] = {
    "hierarchy_history": _struct(
        [("snapshot_month", _D), ("broker_id", _L), ("broker_name", _S), ("tax_root", _S)]
        + _ORG + _CHANNEL
    ),
    "broker_classes": _struct([("broker_id", _L), ("auto_class", _S), ("updated_on", _D)]),
    "app_users": _struct([
        ("user_id", _I), ("active", _I), ("role_id", _I), ("service_type_id", _I),
        ("tax_id", _S), ("full_name", _S), ("phone", _S), ("created_at", _TS),
    ]),
    "premium_monthly": _struct(
        [("ref_month", _D), ("broker_id", _L), ("line_name", _S), ("sector_name", _S),
         ("broker_name", _S), ("tax_root", _S)]
        + _ORG + _CHANNEL
        + [("service_type_id", _I), ("service_type_name", _S)]
        + [(f"premium_{k}", MONEY) for k in PREMIUM_KINDS]
        + [(f"policies_{k}", _I) for k in PREMIUM_KINDS]
        + [(p, MONEY) for p in PROJECTIONS]
        + [("loaded_at", _TS)]
    ),
    "quotes_monthly": _struct(
        [("ref_month", _D), ("broker_id", _L), ("line_name", _S), ("sector_name", _S),
         ("quote_premium_refused", MONEY), ("quote_premium_net", MONEY), ("quote_premium_total", MONEY)]
        + [(f"{m}_{o}", _I) for m in ("quotes", "effort", "effort_multicalc")
           for o in ("refused", "net", "total")]
        + [("proposals_issued", _I), ("proposals_pending", _I), ("proposals_total", _I),
           ("policies_total", _I), ("loaded_at", _TS)]
    ),
    "renewals_monthly": _struct(
        [("ref_month", _D), ("broker_id", _L), ("line_name", _S), ("sector_name", _S),
         ("policies_expected", _I), ("policies_offered", _I), ("policies_renewed", _I),
         ("policies_expected_partial", _I), ("policies_offered_partial", _I),
         ("policies_renewed_partial", _I), ("premium_portfolio_expected", MONEY),
         ("premium_guaranteed_expected", MONEY), ("premium_portfolio_renewed", MONEY)]
    ),
    "budget_monthly": _struct([
        ("budget_month", _D), ("broker_id", _L), ("unit_name", _S), ("sector_name", _S),
        ("budget_amount", MONEY),
    ]),
    "life_portfolio": _struct(
        [("ref_month", _D), ("tax_root", _S), ("group_name", _S)]
        + _ORG + _CHANNEL
        + [("service_type_id", _I), ("service_type_name", _S), ("policies_total", _I)]
        + [(m, MONEY) for m in ("premium_total", "premium_cancelled", "premium_total_last_year",
                                "budget_amount", "projected_premium")]
        + [("policies_total_ytd", _I)]
        + [(f"{m}_ytd", MONEY) for m in ("premium_total", "premium_cancelled",
                                         "premium_total_last_year", "budget_amount",
                                         "projected_premium")]
    ),
    "daily_quotes": _struct([
        ("ref_date", _D), ("quote_date", _D), ("broker_id", _L), ("broker_name", _S),
        ("tax_root", _S), ("advisor_code", _S), ("advisor_name", _S), ("sector_name", _S),
        ("effort_quotes", _I), ("loaded_at", _TS),
    ]),
    "publications": _struct([
        ("publication_id", _S), ("alert_id", _I), ("user_id", _I), ("title", _S),
        ("rendered_template", _S), ("created_at", _TS), ("reference_at", _TS), ("active", _I),
    ]),
    "proposal_fact": _struct([
        ("system_code", _S), ("line_code", _S), ("proposal_no", _L), ("quote_no", _L),
        ("supplement_issued_at", _TS), ("document_sk", _I), ("proposal_state_sk", _I),
        ("supplement_sk", _I), ("snapshot_sk", _I),
    ]),
    "proposal_dims": _struct([
        ("dim_name", _S), ("sk", _I), ("name", _S), ("supplement_type", _S),
    ]),
}

SOURCE_TABLES = list(SCHEMAS)


class SchemaMismatch(ValueError):
    """A source file does not carry the declared columns and types."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Parquet timestamps without zone may surface as either timestamp flavour
    # depending on the writer; both carry the same microsecond value.
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(a, ts) and isinstance(b, ts):
        return True
    return a == b


def check_schema(name: str, actual: T.StructType, declared: T.StructType | None = None) -> None:
    """Same column names and types as declared; order may differ (partition columns come last)."""
    declared = declared or SCHEMAS[name]
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    if len(actual.fields) != len(got) or set(got) != set(want) or any(
        not _same_type(got[n], want[n]) for n in want
    ):
        raise SchemaMismatch(f"{name}: expected {sorted(want.items())}, found {sorted(got.items())}")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Month column of each source that a month-partitioned layout splits on.
PARTITION_COLUMNS = {
    "hierarchy_history": "snapshot_month", "premium_monthly": "ref_month", "quotes_monthly": "ref_month",
    "renewals_monthly": "ref_month", "budget_monthly": "budget_month", "life_portfolio": "ref_month",
    "daily_quotes": "ref_date", "proposal_fact": "snapshot_sk",
}


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Lazily scan one source table, after checking its schema against the declared one.

    The table may be one Parquet file or a folder partitioned by its month
    column (see ``write_month_partitioned``); either way the columns come back
    in declared order, and month filters prune partitions when there are any.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if check and name in SCHEMAS:
        check_schema(name, df.schema)
        df = df.select(*[f.name for f in SCHEMAS[name].fields])
    return df


def write_month_partitioned(spark: SparkSession, base_dir: str, out_dir: str,
                            tables: list[str] | None = None) -> None:
    """Rewrite source tables under ``out_dir`` partitioned by their month column.

    Rows are clustered by partition value first, so each month lands in a few
    files; readers of the new folder prune by month with no code change.
    """
    for name in tables or list(SCHEMAS):
        df = read_table(spark, base_dir, name)
        col = PARTITION_COLUMNS.get(name)
        w = df.repartition(col).write.mode("overwrite") if col else df.write.mode("overwrite")
        (w.partitionBy(col) if col else w).parquet(table_path(out_dir, name))


class Tables:
    """Lazy accessors for the source tables of one folder, read once per instance.

    ``shared`` builds an intermediate result once per instance.  With
    ``persist_shared`` it is also materialised once, through a checkpoint in
    the session's shared checkpoint folder: every branch of a large job then
    reads the stored result instead of recomputing it, the downstream plans
    stay small, and a lost executor costs a re-read rather than a recompute.
    """

    def __init__(self, spark: SparkSession, base_dir: str, persist_shared: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.persist_shared = persist_shared
        self._cache: dict[str, DataFrame] = {}
        self._shared: dict[tuple, DataFrame] = {}
        if persist_shared:
            from brokerlens.paths import work_root
            work_root(spark)

    def shared(self, key: tuple, build) -> DataFrame:
        if key not in self._shared:
            df = build()
            self._shared[key] = df.checkpoint(eager=True) if self.persist_shared else df
        return self._shared[key]

    def share_together(self, builds: list[Callable[[], DataFrame]]) -> None:
        """Run several ``shared`` calls at once, so that small jobs fill the cluster instead of queueing.

        Where nothing is materialised there is nothing to run.
        """
        if not self.persist_shared:
            return
        with ThreadPoolExecutor(len(builds)) as pool:
            for done in [pool.submit(inheritable_thread_target(self.spark)(build)) for build in builds]:
                done.result()

    def release(self) -> None:
        self._shared.clear()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS or name in ("shared", "share_together", "release"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
