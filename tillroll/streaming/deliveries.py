"""Ingest deliveries continuously as their files land.

Layout of a landing folder: ``<landing>/dtl/delivery=<name>/`` and
``<landing>/hdr/delivery=<name>/``, holding raw delivery text as Parquet files
or as CSV files with a header row (columns bound by name, in any order).
Producers publish a delivery's line files before its header files, so the
stream follows header files only and reads the sibling line files of the
deliveries in each micro-batch.  Deliveries in one micro-batch are applied one
at a time in name order by the same :class:`~tillroll.plans.ingest.Ingestor`
as batch ingestion, so stream and batch results are the same.

Progress is the stream checkpoint plus the ingest log.  A replayed micro-batch
finds its deliveries logged under the stream's run and skips them; a
delivery interrupted mid-write has partitions but no log row and is re-applied.
Every maintained output is a snapshot per micro-batch id, rebuilt from the
previous snapshot and written once as a new version, so replaying a
micro-batch adds an identical version and nothing is overwritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators.joins import rows_matching
from tillroll.plans.deliveries import conform_headers, conform_lines
from tillroll.plans.ingest import OUTCOME_COLUMNS, BasketStore, Ingestor
from tillroll.plans.reports import total_sales_by_member
from tillroll.sources import versions

RAW_HDR = schemas.DAILY_HDR
RAW_DTL = schemas.DAILY_DTL


class DeliveryStream:
    """A restartable stream that ingests landed deliveries into a :class:`BasketStore`.

    Optional outputs, maintained per micro-batch under the store's folder:

    * ``audit``        - every delivery row not appended, with the reason;
    * ``member_totals``- the member total-sales report, upserted for touched members;
    * ``store_days``   - per store and day, baskets and sales of appended baskets.
    """

    def __init__(self, spark: SparkSession, landing: str, store: BasketStore, members: DataFrame,
                 products: DataFrame, checkpoint: str, outputs: tuple[str, ...] = (), file_format: str = "parquet"):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"unsupported landing format {file_format}")
        self.file_format = file_format
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.store = store
        self.checkpoint = checkpoint
        run = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
        self.ingestor = Ingestor(store, members, products, run=f"stream-{run}")
        self.outputs = outputs

    # ------------------------------------------------------------ running

    def run_available(self, max_files_per_trigger: int | None = None) -> None:
        """Process every landed header file, then stop (restartable)."""
        if self.file_format == "parquet":
            reader = self.spark.readStream.schema(RAW_HDR)
        else:
            # Only delivery names are needed from the stream; rows are read per batch by name.
            reader = self.spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = reader.load(f"{self.landing}/hdr")
        names = source.select("delivery")
        query = (
            names.writeStream.foreachBatch(self._batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        names = sorted(r[0] for r in batch.select("delivery").distinct().collect() if r[0] is not None)
        # A delivery applied by an earlier micro-batch that lands again changes nothing;
        # a replay of this micro-batch redoes its own deliveries' outputs.
        earlier = {
            r["delivery"] for r in self.store.log()
            if r["run"] == self.ingestor.run and r["origin"] != str(batch_id)
        }
        names = sorted({n for n in names if n not in earlier} | self._lines_only(earlier, max(names, default="")))
        if not names:
            return
        self.ingestor.origin = str(batch_id)
        hdr = self._landed("hdr", RAW_HDR, names)
        dtl = self._landed("dtl", RAW_DTL, names)
        flagged = self.ingestor.prepare(conform_headers(hdr), conform_lines(dtl), name=f"delivery_rows/b={batch_id}")
        outcomes = self.ingestor.apply_all(flagged, names)
        appended = [o.delivery for o in outcomes if o.status == "appended"]
        if "audit" in self.outputs:
            self._audit(flagged, batch_id)
        if "member_totals" in self.outputs:
            self._member_totals(appended, batch_id)
        if "store_days" in self.outputs:
            self._store_days(appended, batch_id)

    def _lines_only(self, earlier: set[str], last: str) -> set[str]:
        """Deliveries before ``last`` that brought lines but no headers.

        Deliveries land in name order, so their headers will not come any more.
        """
        landed = [{f.removeprefix("delivery=") for f in versions.sub_folders(self.spark, f"{self.landing}/{kind}") if f.startswith("delivery=")}
                  for kind in ("dtl", "hdr")]
        return {d for d in landed[0] - landed[1] - earlier if d < last}

    def _landed(self, kind: str, schema: T.StructType, names: list[str]) -> DataFrame:
        """The named deliveries' landed rows as text columns, bound by column name.

        Parquet binds by name across files.  A CSV folder takes its column names
        from one file's header, so each delivery's CSV folder is read on its own.
        """
        path = f"{self.landing}/{kind}"
        if self.file_format == "parquet":
            return self.spark.read.schema(schema).parquet(path).where(F.col("delivery").isin(*names))
        data_cols = [f.name for f in schema.fields if f.name != "delivery"]
        parts = []
        for name in names:
            folder = f"{path}/delivery={name}"
            if not versions.exists(self.spark, folder):
                continue
            raw = self.spark.read.option("header", True).option("enforceSchema", False).csv(folder)
            parts.append(raw.select(F.lit(name).alias("delivery"), *[F.col(c).cast("string").alias(c) for c in data_cols]))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out.select(*[f.name for f in schema.fields])

    # ------------------------------------------------------------ outputs

    def log(self) -> DataFrame:
        return self.store.log_frame(self.ingestor.run).select(*OUTCOME_COLUMNS)

    def _log_statuses(self) -> DataFrame:
        return self.store.log_frame(self.ingestor.run).select("delivery", "status", F.col("mark").alias("_mark"))

    def _audit(self, flagged: DataFrame, batch_id: int) -> None:
        status = F.broadcast(self._log_statuses())
        rows = flagged.join(status, "delivery", "inner")
        appended_ids = self.store.appended("tran_hdr")
        if appended_ids is not None:
            earlier = appended_ids.select("tran_id", F.col("batch").alias("_by"))
            rows = rows.join(earlier, "tran_id", "left")
            stored_before = F.col("in_base") | (F.col("_by").isNotNull() & (F.col("_by") < F.col("delivery")))
        else:
            stored_before = F.col("in_base")
        kept = (F.col("status") == "appended") & F.col("tran_dt").isNotNull() & (
            F.col("_mark").isNull() | (F.col("tran_dt") > F.col("_mark"))
        )
        reason = (
            F.when(F.col("status") == "rejected", "rejected")
            .when(F.col("status") == "closed", "closed")
            .when(F.col("tran_dt").isNull(), "undated")
            .when(stored_before, "replay")
            .otherwise("late")
        )
        out = rows.where(~kept).select("delivery", "kind", "tran_id", "tran_dt", reason.alias("reason"))
        out.write.mode("errorifexists").parquet(versions.new_version(f"{self.store.root}/audit/b={batch_id}"))

    def audit(self) -> DataFrame:
        schema = T.StructType([
            T.StructField("delivery", T.StringType()), T.StructField("kind", T.StringType()),
            T.StructField("tran_id", T.StringType()), T.StructField("tran_dt", T.DateType()),
            T.StructField("reason", T.StringType()),
        ])
        paths = self._batches("audit").values()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.fieldNames())

    def _batches(self, name: str) -> dict[int, str]:
        """Micro-batch id -> newest finished version of that batch's snapshot."""
        out = {}
        base = f"{self.store.root}/{name}"
        for folder in versions.sub_folders(self.spark, base):
            if folder.startswith("b="):
                latest = versions.latest_version(self.spark, f"{base}/{folder}")
                if latest is not None:
                    out[int(folder[2:])] = latest
        return out

    def _snapshot(self, name: str, batch_id: int):
        """A new version path for this batch's snapshot, and the latest earlier snapshot (or None)."""
        done = self._batches(name)
        earlier = [b for b in done if b < batch_id]
        prev = done[max(earlier)] if earlier else None
        return versions.new_version(f"{self.store.root}/{name}/b={batch_id}"), prev

    def latest(self, name: str) -> DataFrame | None:
        done = self._batches(name)
        return self.spark.read.parquet(done[max(done)]) if done else None

    def _new_rows(self, appended: list[str]):
        hdr = self.store.appended("tran_hdr")
        dtl = self.store.appended("tran_dtl")
        new_h = hdr.where(F.col("batch").isin(*appended)) if hdr is not None else None
        new_l = dtl.where(F.col("batch").isin(*appended)) if dtl is not None else None
        return hdr, new_h, new_l

    def _orphan_base_lines(self) -> DataFrame:
        """Base lines whose basket is not a base header: they join headers appended later."""
        table = f"{self.store.root}/orphan_base_lines"
        if versions.latest_version(self.spark, table) is None:
            orphans = self.store.base_dtl.where(F.col("tran_id").isNotNull()).join(
                self.store.base_hdr.select("tran_id"), "tran_id", "left_anti"
            )
            orphans.write.mode("errorifexists").parquet(versions.new_version(table))
        path = versions.latest_version(self.spark, table)
        return self.spark.read.schema(schemas.TRAN_DTL).parquet(path)

    def _member_totals(self, appended: list[str], batch_id: int) -> None:
        path, prev = self._snapshot("member_totals", batch_id)
        if prev is None:
            base = total_sales_by_member(self.store.base_hdr, self.store.base_dtl)
        else:
            base = self.spark.read.parquet(prev)
        if appended:
            all_hdr, new_h, new_l = self._new_rows(appended)
            headers = self.store.base_hdr.select("tran_id", "member_id")
            if all_hdr is not None:
                headers = headers.unionByName(all_hdr.select("tran_id", "member_id"))
            parts = []
            if new_l is not None:
                owners = rows_matching(headers, "tran_id", new_l.select("tran_id"))
                parts.append(new_l.select("tran_id", "amt").join(owners, "tran_id", "inner"))
            if new_h is not None:
                parts.append(
                    self._orphan_base_lines().select("tran_id", "amt").join(
                        new_h.select("tran_id", "member_id"), "tran_id", "inner"
                    )
                )
            if parts:
                contrib = parts[0]
                for p_ in parts[1:]:
                    contrib = contrib.unionByName(p_)
                delta = contrib.groupBy(F.col("member_id").alias("_mid")).agg(F.sum("amt").alias("_d"))
                cur = base.select(F.col("member_id").alias("_cur"), "total_sale")
                merged = cur.join(delta, F.col("_cur").eqNullSafe(F.col("_mid")), "full_outer").select(
                    F.when(F.col("_cur").isNull() & F.col("total_sale").isNull(), F.col("_mid"))
                    .otherwise(F.col("_cur"))
                    .alias("member_id"),
                    F.when(F.col("total_sale").isNull(), F.col("_d"))
                    .when(F.col("_d").isNull(), F.col("total_sale"))
                    .otherwise(F.col("total_sale") + F.col("_d"))
                    .cast("decimal(20,2)")
                    .alias("total_sale"),
                )
                base = merged
        base.select("member_id", "total_sale").write.mode("errorifexists").parquet(path)

    def _store_days(self, appended: list[str], batch_id: int) -> None:
        """Per appended basket: its lines so far; per store and day: the baskets with lines."""
        path, prev = self._snapshot("basket_state", batch_id)
        schema = "tran_id string, store_id int, tran_dt date, n_lines bigint, sales decimal(20,2)"
        state = self.spark.read.parquet(prev) if prev else self.spark.createDataFrame([], schema)
        if appended:
            _, new_h, new_l = self._new_rows(appended)
            if new_h is not None:
                fresh = new_h.select("tran_id", "store_id", "tran_dt").join(
                    self._orphan_base_lines().groupBy("tran_id").agg(
                        F.count(F.lit(1)).alias("n_lines"), F.sum("amt").alias("sales")
                    ),
                    "tran_id",
                    "left",
                ).select(
                    "tran_id", "store_id", "tran_dt",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.col("sales").cast("decimal(20,2)").alias("sales"),
                )
                state = state.unionByName(fresh)
            if new_l is not None:
                adds = new_l.groupBy("tran_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amt").alias("_s"))
                state = state.join(adds, "tran_id", "left").select(
                    "tran_id", "store_id", "tran_dt",
                    (F.col("n_lines") + F.coalesce("_n", F.lit(0))).cast("bigint").alias("n_lines"),
                    F.when(F.col("sales").isNull(), F.col("_s"))
                    .when(F.col("_s").isNull(), F.col("sales"))
                    .otherwise(F.col("sales") + F.col("_s"))
                    .cast("decimal(20,2)")
                    .alias("sales"),
                )
        state.write.mode("errorifexists").parquet(path)

    def store_days(self) -> DataFrame:
        state = self.latest("basket_state")
        if state is None:
            return self.spark.createDataFrame([], "store_id int, tran_dt date, baskets bigint, sales decimal(20,2)")
        return state.where(F.col("n_lines") > 0).groupBy("store_id", "tran_dt").agg(
            F.count(F.lit(1)).cast("bigint").alias("baskets"), F.sum("sales").cast("decimal(20,2)").alias("sales")
        )

    def member_totals(self) -> DataFrame:
        return self.latest("member_totals")
