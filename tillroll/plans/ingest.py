"""Appending daily deliveries past the stored date mark.

Rules, per delivery ``d`` and mark ``m`` (the latest stored header date):

* The gate opens when some conformed header of ``d`` is dated after ``m``
  (every dated header counts when there is no mark).  Line files never open it.
* If open, headers and lines dated after ``m`` are new; the rest are skipped.
* ``d`` is rejected, writing nothing, when any of its rows fails to conform, a
  new header id is null, repeats or is already stored, a new header names an
  unknown member, a new line an unknown product, or a new line's basket is
  neither stored nor new.
* Otherwise the new lines, then the new headers, are appended.

Storage and recovery.  Stored headers and lines are a base table plus one
folder per appended delivery and write attempt
(``<root>/tran_hdr/batch=<d>/attempt=<a>``).  Lines are written before
headers, and the ingest log row, written after both, names the attempt that
counts: folders of an attempt that died before its log row are never read, and
a retry simply writes a new attempt.  Nothing is overwritten or deleted, and
the log is append-only, one folder per run.  Delivery rows that are not appended
are kept in the same way, with the reason (``BasketStore.left_out``).

Only small metadata reaches the Spark driver: the mark, per-delivery counts of
rows per date, and the counts of violations.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators.joins import flag_membership
from tillroll.plans.deliveries import after_mark, conform_headers, conform_lines
from tillroll.sources import versions
from tillroll.sources.tables import RetailTables
from tillroll.sources.workspace import new_run_dir

HDR_COLS = [f.name for f in schemas.TRAN_HDR.fields]
DTL_COLS = [f.name for f in schemas.TRAN_DTL.fields]

LEFT_OUT_COLS = ["kind", "tran_id", "store_id", "member_id", "product_id", "qty", "amt", "tran_dt"]
LEFT_OUT_SCHEMA = ("kind string, tran_id string, store_id int, member_id bigint, product_id bigint, qty int, "
                   "amt decimal(10,2), tran_dt date, reason string, batch string")

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.IntegerType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("mark", T.DateType()),
        T.StructField("latest_dt", T.DateType()),
        T.StructField("gate_open", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("headers_appended", T.LongType()),
        T.StructField("lines_appended", T.LongType()),
        T.StructField("rows_skipped", T.LongType()),
        T.StructField("new_headers", T.LongType()),
        T.StructField("new_lines", T.LongType()),
        T.StructField("violations", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("origin", T.StringType()),
    ]
)

OUTCOME_COLUMNS = [
    "delivery", "mark", "gate_open", "status", "headers_appended", "lines_appended", "rows_skipped",
]


@dataclass
class Outcome:
    seq: int
    delivery: str
    mark: dt.date | None
    latest_dt: dt.date | None
    gate_open: bool
    status: str
    headers_appended: int = 0
    lines_appended: int = 0
    rows_skipped: int = 0
    new_headers: int = 0
    new_lines: int = 0
    violations: int = 0
    attempt: str | None = None
    origin: str | None = None


# Marks the runs in the log that recovered baskets instead of taking deliveries.
RECOVERY = "-recovery-"
# Most rows a side whose exact size is known may have to be broadcast.
BROADCAST_ROWS = 2_000_000


def flag_delivery_rows(typed_hdr: DataFrame, typed_dtl: DataFrame, base_hdr: DataFrame,
                       members: DataFrame, products: DataFrame) -> DataFrame:
    """All delivery rows in one typed table, with the checks that never change.

    ``static_bad`` marks rows that break a rule whatever the sequence: a null
    basket id, an unknown member or product, or (for headers) an id already in
    the base table.  ``in_base`` tells a line whose basket is a base header.
    """
    h = typed_hdr.select(
        "delivery", F.lit("header").alias("kind"), "tran_id", "store_id", "member_id",
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("int").alias("qty"),
        F.lit(None).cast("decimal(10,2)").alias("amt"), "tran_dt", "conform_ok",
    )
    d = typed_dtl.select(
        "delivery", F.lit("line").alias("kind"), "tran_id", F.lit(None).cast("int").alias("store_id"),
        F.lit(None).cast("bigint").alias("member_id"), "product_id", "qty", "amt", "tran_dt", "conform_ok",
    )
    # Checked before the union: afterwards all lines would share the null member, and all headers the null product.
    h = flag_membership(h, "member_id", members, "member_id", "_mem").withColumn("_prod", F.lit(False))
    d = flag_membership(d, "product_id", products, "product_id", "_prod").withColumn("_mem", F.lit(False))
    rows = flag_membership(h.unionByName(d), "tran_id", base_hdr, "tran_id", "in_base")
    is_h = F.col("kind") == "header"
    in_base = F.col("in_base")
    static_bad = F.col("tran_id").isNull() | F.when(
        is_h, (F.col("member_id").isNotNull() & ~F.col("_mem")) | in_base
    ).otherwise(F.col("product_id").isNotNull() & ~F.col("_prod"))
    return rows.select(
        "delivery", "kind", "tran_id", "store_id", "member_id", "product_id", "qty", "amt", "tran_dt",
        "conform_ok", in_base.alias("in_base"), static_bad.alias("static_bad"),
    )


@dataclass
class DateCounts:
    """Rows of one delivery and kind per date: all, unconformable, statically bad."""

    rows: dict = field(default_factory=dict)


def _is_after(day, mark):
    return day is not None and (mark is None or day > mark)


class DeliveryFacts:
    """Per delivery and kind (header/line), row counts per conformed date.

    This histogram is small (deliveries x dates) and lets the gate, the new and
    skipped row counts and most rejections be decided without another job.
    """

    def __init__(self, flagged: DataFrame):
        per = flagged.groupBy("delivery", "kind", "tran_dt").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum((~F.col("conform_ok")).cast("int")).alias("bad"),
            F.sum((F.col("conform_ok") & F.col("static_bad")).cast("int")).alias("static_bad"),
        )
        self.facts: dict[str, dict[str, DateCounts]] = {}
        for r in per.collect():
            kinds = self.facts.setdefault(r["delivery"], {"header": DateCounts(), "line": DateCounts()})
            kinds[r["kind"]].rows[r["tran_dt"]] = (int(r["n"]), int(r["bad"]), int(r["static_bad"]))

    def ensure(self, d):
        self.facts.setdefault(d, {"header": DateCounts(), "line": DateCounts()})

    def deliveries(self) -> list[str]:
        return sorted(d for d in self.facts if d is not None)

    def latest(self, d):
        days = [k for k in self.facts[d]["header"].rows if k is not None]
        return max(days) if days else None

    def count(self, d, kind, mark, new: bool, what: int = 0):
        return sum(v[what] for day, v in self.facts[d][kind].rows.items() if _is_after(day, mark) == new)

    def bad_rows(self, d):
        return sum(v[1] for kind in ("header", "line") for v in self.facts[d][kind].rows.values())

    def rows(self, d):
        return sum(v[0] for kind in ("header", "line") for v in self.facts[d][kind].rows.values())


class BasketStore:
    """Stored headers and lines: a base table plus one folder per appended delivery.

    Only the attempt the ingest log names (or that this process has just
    written and is about to log) is part of the table.
    """

    def __init__(self, spark: SparkSession, base_hdr: DataFrame, base_dtl: DataFrame, root: str):
        self.spark = spark
        self.base_hdr = base_hdr.select(*HDR_COLS)
        self.base_dtl = base_dtl.select(*DTL_COLS)
        self.root = root.rstrip("/")
        self._written: set[tuple[str, str]] = set()
        self._log_rows: list | None = None

    def committed(self) -> set[tuple[str, str]]:
        """(delivery, attempt) of every append; a delivery that came again with further rows has several."""
        return self._written | {(r["delivery"], r["attempt"]) for r in self.log() if r["status"] == "appended" and r["attempt"]}

    def appended(self, table: str) -> DataFrame | None:
        """Rows appended by deliveries, with their ``batch`` (delivery) and ``attempt``."""
        schema = schemas.TRAN_HDR if table == "tran_hdr" else schemas.TRAN_DTL
        path = f"{self.root}/{table}"
        committed = self.committed()
        if not committed or not versions.exists(self.spark, path):
            return None
        full = T.StructType(
            schema.fields + [T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())]
        )
        keys = [f"{d}/{a}" for d, a in committed]
        df = self.spark.read.schema(full).parquet(path)
        return df.where(F.concat_ws("/", "batch", "attempt").isin(*keys))

    def hdr(self) -> DataFrame:
        extra = self.appended("tran_hdr")
        return self.base_hdr if extra is None else self.base_hdr.unionByName(extra.select(*HDR_COLS))

    def dtl(self) -> DataFrame:
        extra = self.appended("tran_dtl")
        return self.base_dtl if extra is None else self.base_dtl.unionByName(extra.select(*DTL_COLS))

    def append(self, rows: DataFrame, deliveries: list[str]) -> str:
        """Write the given deliveries' lines, then their headers, as one new attempt.

        ``rows`` holds flagged delivery rows already narrowed to what is
        appended.  Returns the attempt id; the rows count once it is logged.
        """
        attempt = uuid.uuid4().hex
        for kind, table, cols in (("line", "tran_dtl", DTL_COLS), ("header", "tran_hdr", HDR_COLS)):
            (
                rows.where(F.col("kind") == kind)
                .select(*cols, F.col("delivery").alias("batch"), F.lit(attempt).alias("attempt"))
                .write.mode("append")
                .partitionBy("batch", "attempt")
                .parquet(f"{self.root}/{table}")
            )
        for d in deliveries:
            self._written.add((d, attempt))
        return attempt

    def cut(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write a derived table to a new folder under the store and read it back (cuts the lineage)."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_left_out(self, flagged: DataFrame, outcomes: list[Outcome]) -> None:
        """Keep every delivery row that is not appended, with its reason; the rows count once the outcomes are logged."""
        attempt = uuid.uuid4().hex
        for o in outcomes:
            o.attempt = o.attempt or attempt
        taken = self.spark.createDataFrame([(o.delivery, o.attempt, o.status, o.mark) for o in outcomes],
                                           "delivery string, attempt string, status string, _mark date")
        rows = flagged.join(F.broadcast(taken), "delivery").where(
            (F.col("status") != "appended") | ~_after_col(F.col("tran_dt"), F.col("_mark")))
        reason = F.when(F.col("status") == "appended", "not after the mark").when(F.col("status") == "closed", "delivery has no new header").when(
            ~F.col("conform_ok"), "value does not fit").when(F.col("static_bad"), "missing, unknown or stored key").otherwise("delivery rejected")
        rows.select(*LEFT_OUT_COLS, reason.alias("reason"), F.col("delivery").alias("batch"), "attempt").write.mode("append").partitionBy(
            "batch", "attempt").parquet(f"{self.root}/left_out")

    def left_out(self) -> DataFrame:
        """Delivery rows that were not appended: their typed values, kind, delivery (``batch``) and reason."""
        logged = self.spark.createDataFrame([(r["delivery"], r["attempt"]) for r in self.log() if r["attempt"]], "batch string, attempt string").distinct()
        if not versions.exists(self.spark, f"{self.root}/left_out"):
            return self.spark.createDataFrame([], LEFT_OUT_SCHEMA)
        full = f"{LEFT_OUT_SCHEMA}, attempt string"
        return self.spark.read.schema(full).parquet(f"{self.root}/left_out").join(F.broadcast(logged), ["batch", "attempt"], "left_semi").drop("attempt")

    # ------------------------------------------------------------ log

    def _log_schema(self):
        return T.StructType(LOG_SCHEMA.fields + [T.StructField("run", T.StringType())])

    def log(self) -> list:
        if self._log_rows is None:
            path = f"{self.root}/ingest_log"
            if not versions.exists(self.spark, path):
                self._log_rows = []
            else:
                self._log_rows = self.spark.read.schema(self._log_schema()).parquet(path).collect()
        return self._log_rows

    def log_frame(self, run: str) -> DataFrame:
        path = f"{self.root}/ingest_log"
        return self.spark.read.schema(self._log_schema()).parquet(path).where(F.col("run") == run)

    def write_log(self, run: str, outcomes: list[Outcome]) -> None:
        """Append one log row per delivery applied (one small file per call)."""
        if not outcomes:
            return
        rows = self.spark.createDataFrame([tuple(asdict(o).values()) for o in outcomes], LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/ingest_log/run={run}")
        self._log_rows = None
        for o in outcomes:
            self._written.discard((o.delivery, o.attempt))


def _bounded(df: DataFrame, known_rows: int) -> DataFrame:
    return F.broadcast(df) if known_rows <= BROADCAST_ROWS else df


def _after_col(day, mark):
    """Dated after a per-row mark column; every dated row where the mark is NULL."""
    return F.coalesce(F.when(mark.isNull(), day.isNotNull()).otherwise(day > mark), F.lit(False))


class DeliveryRisks:
    """Per delivery, the dates that decide whether a sequence-dependent rule can fire.

    For mark ``m`` a delivery needs the per-delivery check only if:

    * ``redated``: a header id seen in an earlier delivery with an earlier date
      comes again dated after ``m`` (it may already be stored);
    * ``repeat``: a header id occurs twice or more dated after ``m``;
    * ``orphan``: a line not in the base table is dated after ``m`` while no
      header of the same delivery and id is (its basket may be unknown).

    All three are small aggregates (dates per delivery), computed in one pass.
    """

    def __init__(self, flagged: DataFrame):
        h = flagged.where((F.col("kind") == "header") & F.col("tran_id").isNotNull())
        per_date = h.groupBy("tran_id", "delivery", "tran_dt").agg(F.count(F.lit(1)).alias("c"))
        newest_first = Window.partitionBy("tran_id", "delivery").orderBy(F.col("tran_dt").desc_nulls_last())
        per_date = per_date.withColumn("_cum", F.sum("c").over(newest_first))
        per = per_date.groupBy("tran_id", "delivery").agg(
            F.max("tran_dt").alias("hi"),
            F.min("tran_dt").alias("lo"),
            F.sum("c").alias("n"),
            # second largest date, counting repeats: an id dated after m twice repeats
            F.max(F.when(F.col("_cum") >= 2, F.col("tran_dt"))).alias("second"),
        )
        w = Window.partitionBy("tran_id").orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
        per = per.withColumn("earlier_lo", F.min("lo").over(w))
        redated = per.where(F.col("earlier_lo").isNotNull() & (F.col("hi") > F.col("earlier_lo"))).groupBy(
            "delivery"
        ).agg(F.max("hi").alias("d"))
        repeat = per.where(F.col("n") > 1).groupBy("delivery").agg(F.max("second").alias("d"))
        lines = flagged.where((F.col("kind") == "line") & ~F.col("in_base"))
        hdr_hi = per.select("tran_id", "delivery", F.col("hi").alias("hmax"))
        orphan = (
            lines.join(hdr_hi, ["tran_id", "delivery"], "left")
            .where(F.col("tran_dt").isNotNull() & (F.col("hmax").isNull() | (F.col("hmax") < F.col("tran_dt"))))
            .select("delivery", F.col("tran_dt").alias("line_dt"), "hmax")
            .distinct()
        )
        signals = (
            redated.select(F.lit("redated").alias("signal"), "delivery", F.col("d").alias("a"), F.lit(None).cast("date").alias("b"))
            .unionByName(repeat.select(F.lit("repeat").alias("signal"), "delivery", F.col("d").alias("a"), F.lit(None).cast("date").alias("b")))
            .unionByName(orphan.select(F.lit("orphan").alias("signal"), "delivery", F.col("line_dt").alias("a"), F.col("hmax").alias("b")))
        )
        self.redated, self.repeat, self.orphan = {}, {}, {}
        for signal, d, a, b in signals.collect():
            if signal == "redated":
                self.redated[d] = a
            elif signal == "repeat":
                self.repeat[d] = a
            else:
                self.orphan.setdefault(d, []).append((a, b))

    def risky(self, d, mark) -> bool:
        if _is_after(self.redated.get(d), mark) or _is_after(self.repeat.get(d), mark):
            return True
        return any(_is_after(line_dt, mark) and not _is_after(hmax, mark) for line_dt, hmax in self.orphan.get(d, []))


class Ingestor:
    """Applies deliveries one at a time, in name order, to a :class:`BasketStore`.

    Decisions are made per delivery, in order.  Accepted deliveries whose
    checks did not need the appended data are committed in groups: all their
    lines in one write, then all their headers in one write, each replacing
    only the partitions of those deliveries.  Pending writes are flushed before
    any check that reads appended data, so every check sees all earlier appends.
    """

    def __init__(self, store: BasketStore, members: DataFrame, products: DataFrame, run: str | None = None):
        self.store = store
        self.members = members
        self.products = products
        # Runs are named so that their order is that of their names.
        self.run = run or f"{len(store.log()):012d}-{uuid.uuid4().hex}"
        # Which caller step applied a delivery (a stream's micro-batch id), kept in the log.
        self.origin: str | None = None
        self._pending: list[Outcome] = []

    def prepare(self, typed_hdr: DataFrame, typed_dtl: DataFrame, name: str = "delivery_rows") -> DataFrame:
        """Flag and store the delivery rows once; later steps read them by delivery.

        Basket ids are checked against all stored headers, appended ones
        included, except those that this same step appended before it was repeated.
        """
        stored, appended = self.store.base_hdr, self.store.appended("tran_hdr")
        if appended is not None:
            own = [r["delivery"] for r in self.store.log() if r["run"] == self.run and r["origin"] == self.origin]
            stored = stored.unionByName(appended.where(~F.col("batch").isin(own)).select(*HDR_COLS))
        flagged = flag_delivery_rows(typed_hdr, typed_dtl, stored, self.members, self.products)
        return self.store.cut(flagged, name, partition_by="delivery")

    def _flush(self, flagged: DataFrame) -> None:
        if not self._pending:
            return
        marks = self.store.spark.createDataFrame(
            [(o.delivery, o.mark) for o in self._pending], "delivery string, _mark date"
        )
        rows = flagged.join(F.broadcast(marks), "delivery", "inner").where(
            _after_col(F.col("tran_dt"), F.col("_mark"))
        )
        attempt = self.store.append(rows, [o.delivery for o in self._pending])
        for o in self._pending:
            o.attempt = attempt
        self._pending = []

    def apply_all(self, flagged: DataFrame, names: list[str] | None = None) -> list[Outcome]:
        facts = DeliveryFacts(flagged)
        risks = DeliveryRisks(flagged)
        names = sorted(names) if names is not None else facts.deliveries()
        log = self.store.log()
        done_here = {r["delivery"]: r for r in log if r["run"] == self.run}
        logged = {}
        for r in log:
            logged.setdefault(r["delivery"], []).append(r["status"])
        mark = self._mark(log)
        appended_headers = sum(int(r["headers_appended"] or 0) for r in log)
        outcomes, new_log = [], []
        for seq, d in enumerate(names):
            if d in done_here:
                r = done_here[d]
                outcomes.append(Outcome(**{k: r[k] for k in LOG_SCHEMA.fieldNames()}))
                if r["status"] == "appended":
                    mark = r["latest_dt"] if mark is None else max(mark, r["latest_dt"])
                continue
            facts.ensure(d)
            o = self._decide(seq, d, mark, facts, risks, flagged, "rejected" in logged.get(d, []),
                             appended_headers)
            logged.setdefault(d, []).append(o.status)
            outcomes.append(o)
            new_log.append(o)
            if o.status == "appended":
                self._pending.append(o)
                mark = o.latest_dt if mark is None else max(mark, o.latest_dt)
                appended_headers += o.headers_appended
        self._flush(flagged)
        if new_log:
            self.store.write_left_out(flagged, new_log)
        self.store.write_log(self.run, new_log)
        return outcomes

    def _mark(self, log):
        """The mark: from the log when it has rows, else from the stored headers."""
        if not log:
            return self.store.hdr().agg(F.max("tran_dt")).first()[0]
        seen = [r["mark"] for r in log] + [r["latest_dt"] for r in log if r["status"] == "appended"]
        seen = [m for m in seen if m is not None]
        return max(seen) if seen else None

    def _dynamic_violations(self, flagged, d, mark, appended_headers, new_rows) -> int:
        """Conforming new rows breaking a rule that depends on earlier deliveries."""
        self._flush(flagged)
        new = flagged.where((F.col("delivery") == d) & after_mark(F.col("tran_dt"), mark)).select(
            "tran_id", "kind", "in_base", (F.col("conform_ok") & ~F.col("static_bad")).alias("ok")
        )
        is_h = F.col("kind") == "header"
        per_id = _bounded(new, new_rows).groupBy("tran_id").agg(
            F.sum(is_h.cast("int")).alias("h_all"),
            F.sum((is_h & F.col("ok")).cast("int")).alias("h"),
            F.sum((~is_h & F.col("ok") & ~F.col("in_base")).cast("int")).alias("l"),
        )
        app = self.store.appended("tran_hdr")
        if app is not None:
            ids = app.select("tran_id", F.lit(True).alias("_app")).where(F.col("tran_id").isNotNull())
            per_id = per_id.join(_bounded(ids, appended_headers), "tran_id", "left")
        else:
            per_id = per_id.withColumn("_app", F.lit(None).cast("boolean"))
        stored = F.col("_app").isNotNull()
        bad = F.when(stored | (F.col("h_all") > 1), F.col("h")).otherwise(0) + F.when(
            ~stored & (F.col("h_all") == 0), F.col("l")
        ).otherwise(0)
        return int(per_id.agg(F.coalesce(F.sum(bad), F.lit(0))).first()[0])

    def _decide(self, seq, d, mark, facts, risks, flagged, was_rejected, appended_headers) -> Outcome:
        latest = facts.latest(d)
        gate = _is_after(latest, mark)
        skipped = facts.count(d, "header", mark, False) + facts.count(d, "line", mark, False)
        new_h = facts.count(d, "header", mark, True)
        new_l = facts.count(d, "line", mark, True)
        o = Outcome(seq, d, mark, latest, gate, "closed", rows_skipped=skipped, new_headers=new_h, new_lines=new_l,
                    origin=self.origin)
        if was_rejected:
            o.status = "rejected"
            return o
        if not gate:
            return o
        static = facts.count(d, "header", mark, True, 2) + facts.count(d, "line", mark, True, 2)
        dynamic = 0
        if risks.risky(d, mark):
            dynamic = self._dynamic_violations(flagged, d, mark, appended_headers, new_h + new_l)
        o.violations = facts.bad_rows(d) + static + dynamic
        if o.violations:
            o.status = "rejected"
            return o
        o.status, o.headers_appended, o.lines_appended = "appended", new_h, new_l
        return o


# ---------------------------------------------------------------- jobs

def _ingest_setup(spark: SparkSession, tables_dir: str, purpose: str, store_dir: str | None = None):
    t = RetailTables(spark, tables_dir)
    store = BasketStore(spark, t.hdr, t.dtl, store_dir or new_run_dir(spark, purpose))
    ingestor = Ingestor(store, t.members.select("member_id"), t.products.select("product_id"))
    return t, store, ingestor


def ingest_all_deliveries(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply every delivery in name order against the mark left by the ones before it.

    ``store_dir`` names the folder of an earlier call's store to continue it; by
    default a new store begins at the stored tables.
    """
    t, store, ingestor = _ingest_setup(spark, tables_dir, "ingest_all_deliveries", store_dir)
    ingestor.apply_all(ingestor.prepare(conform_headers(t.daily_hdr), conform_lines(t.daily_dtl)))
    return store.log_frame(ingestor.run).select(*OUTCOME_COLUMNS)


def delivery_gate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery in order: the mark it met, its gate, new rows, violations and status."""
    t, store, ingestor = _ingest_setup(spark, tables_dir, "delivery_gate_history")
    ingestor.apply_all(ingestor.prepare(conform_headers(t.daily_hdr), conform_lines(t.daily_dtl)))
    return store.log_frame(ingestor.run).select(
        "delivery", "mark", "latest_dt", "gate_open", "new_headers", "new_lines", "violations", "status"
    )


def ingest_delivery(spark: SparkSession, tables_dir: str, delivery: str | None = None, store_dir: str | None = None) -> DataFrame:
    """Apply one delivery (by default the first by name) to the stored tables, or to the store in ``store_dir``."""
    t, store, ingestor = _ingest_setup(spark, tables_dir, "ingest_delivery", store_dir)
    typed_hdr, typed_dtl = conform_headers(t.daily_hdr), conform_lines(t.daily_dtl)
    if delivery is None:
        delivery = typed_hdr.agg(F.min("delivery")).first()[0]
    one = ingestor.prepare(
        typed_hdr.where(F.col("delivery") == delivery), typed_dtl.where(F.col("delivery") == delivery)
    )
    ingestor.apply_all(one, [delivery])
    return store.log_frame(ingestor.run).select(*OUTCOME_COLUMNS)
