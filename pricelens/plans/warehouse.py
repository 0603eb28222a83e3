"""The stored star: full refresh, incremental merge keyed on fact_id, and the deals report view.

The fact is a snapshot table partitioned by calendar month and by buckets of products. A merge adds rows
whose fact_id is new and recomputes the monthly-low flag for every row of each partition that received a new
row: whole months with one bucket, else the months of products that share a bucket with new rows. All
observations of a product and month share a partition, so no other flag can change. Files are added, never replaced, and one step makes them the fact: a merge that stops
halfway leaves the fact as it was.

Many merges can be made in one pass. Rows then say which merge brought them and which one undercut their price, from
which the fact after each of these merges can be read.

The product dimension is a snapshot table in buckets of products, so a merge rewrites only buckets with new
observations. The date dimension is replaced by writing a new version beside the old ones; readers take the latest
complete one, so a writer that stops halfway loses nothing.

The rollup holds sums by brand and hour for each partition of the fact. It remembers which snapshots it describes, so
that a refresh reads only partitions of the fact that have changed since, or that hold products of another brand now.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.config import CALENDAR_END, CALENDAR_START
from pricelens.operators import deals as D
from pricelens.operators import dimensions as M
from pricelens.operators import fact as X
from pricelens.operators import rollup as R
from pricelens.operators.staging import gated_staging
from pricelens.plans.snapshots import COMPRESSION, SnapshotTable
from pricelens.plans.store import _exists, read_or_empty
from pricelens.session import prepare
from pricelens.sources.tables import FACT, FACT_COLUMNS

MONTH = T.StructField("month", T.DateType())
# What rows remember of merges made in one pass. Partitions that none of these touched have no such columns.
MERGES = (
    T.StructField("merged_in", T.LongType()), T.StructField("undercut_in", T.LongType()),
    T.StructField("reflagged_in", T.LongType()), T.StructField("was_lowest", T.BooleanType()),
)
PRODUCTS = T.StructType([T.StructField(name, T.StringType()) for name in M.DIM_PRODUCT_COLUMNS])


class RollupTable(SnapshotTable):
    """A table with the partitions of another one, whose rows say which bucket they came from."""

    def _bucket(self, buckets: int) -> Column:
        return F.col(self.key)


def fact_schema(extra: tuple[T.StructField, ...] = ()) -> T.StructType:
    return T.StructType([*FACT.fields, *extra, MONTH])


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one stored star. With more ``buckets``, merges of few products rewrite less of a month."""

    root: str
    buckets: int = 1

    @property
    def fact_table(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/fact_price_snapshots", key="product_key", by=("month",), buckets=self.buckets)

    @property
    def removed_path(self) -> str:
        return f"{self.root}/removed_facts"

    @property
    def product_table(self) -> SnapshotTable:
        return SnapshotTable(f"{self.root}/dim_product", key="product_key", buckets=self.buckets)

    @property
    def rollup_table(self) -> RollupTable:
        return RollupTable(f"{self.root}/metrics_rollup", key="bucket", by=("month",))

    @property
    def dim_date_path(self) -> str:
        return f"{self.root}/dim_date"

    def latest_version(self, spark: SparkSession, path: str, complete: bool = True) -> int:
        """The number of the latest version under a dimension's folder, 0 if there is none."""
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version-*" + ("/_SUCCESS" if complete else ""))
        found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
        versions = [(f.getPath().getParent() if complete else f.getPath()).getName() for f in found]
        return max((int(name.removeprefix("version-")) for name in versions), default=0)

    def write_dimension(self, spark: SparkSession, rows: DataFrame, path: str) -> None:
        """Stores a dimension as a new version; ``rows`` may read the present one."""
        rows.write.parquet(f"{path}/version-{self.latest_version(spark, path, complete=False) + 1}")

    def read_dimension(self, spark: SparkSession, path: str) -> DataFrame | None:
        """A dimension's latest complete version, or None."""
        version = self.latest_version(spark, path)
        return spark.read.parquet(f"{path}/version-{version}") if version else None

    @property
    def dim_time_path(self) -> str:
        return f"{self.root}/dim_time"

    def scratch(self, label: str) -> str:
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"

    def has_fact(self, spark: SparkSession) -> bool:
        return self.fact_table.snapshot(spark) is not None

    def read_fact(self, spark: SparkSession, extra: tuple[T.StructField, ...] = (), partitions: list[str] | None = None) -> DataFrame:
        """The stored fact, or some of its partitions, with its month column; columns added later read NULL in old files."""
        return self.fact_table.read(spark, fact_schema(extra), partitions)

    def fact(self, spark: SparkSession, extra: tuple[T.StructField, ...] = ()) -> DataFrame:
        """The stored fact's public columns."""
        return self.read_fact(spark, extra).select(*FACT_COLUMNS, *[f.name for f in extra])

    def dim_product(self, spark: SparkSession) -> DataFrame:
        return self.product_table.read(spark, PRODUCTS)

    def dim_date(self, spark: SparkSession) -> DataFrame:
        return self.read_dimension(spark, self.dim_date_path)

    def dim_time(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.dim_time_path)

    # Writes

    def load_existing_fact(self, spark: SparkSession, fact: DataFrame) -> None:
        """Stores an existing fact table (without month) as this warehouse's fact."""
        self.fact_table.write(spark, X.with_month(fact.select(*FACT_COLUMNS)))

    def full_refresh(self, spark: SparkSession, raw: DataFrame, control: DataFrame,
                     start: _dt.date = CALENDAR_START, end: _dt.date = CALENDAR_END) -> None:
        """Rebuilds the product, date and time dimensions and the fact from all raw rows of DONE batches.

        The gated staging rows are written once to scratch so the fact and the product dimension
        do not parse the payloads twice. The calendar covers the default range widened to every
        fact date.
        """
        prepare(spark)
        staged_path = self.scratch("staging")
        gated_staging(raw, control).write.parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        self.fact_table.write(spark, X.fact_from_staging(staged, keep_month=True))
        self.product_table.write(spark, M.dim_product_with_version(staged))
        stored = self.read_fact(spark)
        self.write_dimension(spark, M.dim_date_covering(stored, start, end), self.dim_date_path)
        M.dim_time(spark).write.mode("overwrite").parquet(self.dim_time_path)

    def deals_view(self, spark: SparkSession, name: str | None = "rpt_daily_deals", shared: bool = False) -> DataFrame:
        """The deals report as a view over the stored star; registered as a temp view by name.

        A ``shared`` view is global: all sessions of the application see it as ``global_temp.<name>``.
        """
        view = D.daily_deals(self.read_fact(spark), self.dim_product(spark), self.dim_date(spark), self.dim_time(spark))
        if name and shared:
            view.createOrReplaceGlobalTempView(name)
        elif name:
            view.createOrReplaceTempView(name)
        return view

    def merge(self, spark: SparkSession, candidates: DataFrame, flag_scope: str = "month",
              delta: str = "anti_join", extra: tuple[T.StructField, ...] = (),
              ids_within_month: bool = False) -> int:
        """Merges candidate fact rows (with month, flags not needed) into the stored fact; returns the new-row count.

        ``delta="high_water_mark"`` keeps only candidates newer than the fact's latest scrape time
        (all of them when the fact is empty). ``flag_scope="delta"`` flags new rows over the new rows
        only and leaves every stored row alone, as the legacy incremental model did.
        ``ids_within_month`` declares that every stored fact_id was derived from (id, scrape time), so
        a repeated fact_id can only be in the same partition: new rows are then checked against the
        touched partitions only, not against every fact_id of the table. Rows that ``remove`` took out stay out.
        """
        prepare(spark)
        cols = [*FACT_COLUMNS, *[f.name for f in extra], "month"]
        unflagged = [c for c in cols if c != "is_lowest_in_month"]
        candidates = self._not_removed(spark, candidates.select(*unflagged))
        if not self.has_fact(spark):
            self.fact_table.write(spark, X.flag_lowest_in_month(candidates).select(*cols))
            return self.read_fact(spark, extra).count()
        existing = self.read_fact(spark, extra)
        if delta == "high_water_mark":
            mark = existing.agg(F.max("scraped_at")).first()[0]
            if mark is not None:
                candidates = candidates.where(F.col("scraped_at") > F.lit(mark).cast("timestamp_ntz"))
        if ids_within_month:
            existing = self.read_fact(spark, extra, self.fact_table.touched(spark, candidates))
        new_path = self.scratch("new-rows")
        candidates.join(existing.select("fact_id"), "fact_id", "left_anti").select(*unflagged).write.option("compression", COMPRESSION).parquet(new_path)
        new_rows = spark.read.schema(candidates.schema).parquet(new_path)
        touched = self.fact_table.touched(spark, new_rows)
        if not touched:
            return 0
        if flag_scope == "delta":
            self.fact_table.write(spark, X.flag_lowest_in_month(new_rows).select(*cols), replaced=[])
        else:
            rows = self.read_fact(spark, extra, touched).select(*unflagged).unionByName(new_rows)
            self.fact_table.write(spark, X.flag_lowest_in_month(rows).select(*cols), replaced=touched)
        return new_rows.count()

    def merge_in_turn(self, spark: SparkSession, candidates: DataFrame, batches: DataFrame) -> None:
        """Merges closed batches one after the other, in order of closing, and publishes the fact after the last one.

        ``candidates`` are fact rows with month and batch_id; ``batches`` has one row for each batch, with its
        completed_at. The work doesn't grow with the number of merges: rows keep what ``fact_after`` needs to give the
        fact as each merge left it. The published fact equals one merge of all batches.
        """
        prepare(spark)
        order_path, new_path = self.scratch("merged-batches"), self.scratch("new-rows")
        # Numbers rise in order of closing, with gaps. They are stored, as a second run of the sort could give others.
        batches.orderBy(F.col("completed_at").asc_nulls_first(), "batch_id").select(
            (F.monotonically_increasing_id() + 1).alias("merged_in"), "batch_id", "completed_at").write.parquet(order_path)
        order = spark.read.parquet(order_path).select("batch_id", "merged_in")
        columns = [*(c for c in FACT_COLUMNS if c != "is_lowest_in_month"), "month", "merged_in"]
        fresh = self._not_removed(spark, candidates.join(order, "batch_id").select(*columns))
        fresh.join(self.read_fact(spark).select("fact_id"), "fact_id", "left_anti").select(*columns).write.option("compression", COMPRESSION).parquet(new_path)
        new_rows = spark.read.schema(fresh.schema).parquet(new_path)

        partition = self.fact_table.partition(spark).alias("partition")
        first = new_rows.groupBy(partition).agg(F.min("merged_in").alias("reflagged_in")).collect()  # a row for each month and bucket
        touched = [row["partition"] for row in first]
        stored = self.read_fact(spark, partitions=touched).withColumnRenamed("is_lowest_in_month", "was_lowest").withColumn("merged_in", F.lit(0).cast("long"))
        rows = X.with_undercut(stored.unionByName(new_rows, allowMissingColumns=True)).select("*", partition)
        rows = rows.join(F.broadcast(spark.createDataFrame(first, "partition string, reflagged_in long")), "partition")
        rows = rows.withColumn("is_lowest_in_month", self._lowest_after(F.lit(None)))
        self.fact_table.write(spark, rows.select(*FACT_COLUMNS, *(f.name for f in MERGES), "month"), replaced=touched, source={"batches": order_path})

    @staticmethod
    def _lowest_after(merge: Column) -> Column:
        """Whether a row was at its monthly low after a merge that touched its partition, or (NULL) after the last."""
        return F.col("sale_price").isNotNull() & (F.col("undercut_in").isNull() | F.coalesce(F.col("undercut_in") > merge, F.lit(False)))

    def merged_batches(self, spark: SparkSession, number: int | None = None) -> DataFrame:
        """The batches that ``merge_in_turn`` merged for the latest snapshot of the fact, or for one by number, with the number of each merge."""
        return spark.read.parquet(self.fact_table.snapshot(spark, number)["source"]["batches"])

    def fact_after(self, spark: SparkSession, merge: int, number: int | None = None) -> DataFrame:
        """The fact as one of the merges left it that made up the latest snapshot, or one by number; 0 is the fact before them."""
        rows = self.fact_table.read(spark, fact_schema(MERGES), number=number).where(F.coalesce("merged_in", F.lit(0)) <= merge)
        low = F.when(F.col("reflagged_in") <= merge, self._lowest_after(F.lit(merge))).when(F.col("reflagged_in") > merge, F.col("was_lowest"))
        return rows.withColumn("is_lowest_in_month", low.otherwise(F.col("is_lowest_in_month"))).select(*FACT_COLUMNS)

    def merge_products(self, spark: SparkSession, staged: DataFrame) -> None:
        """Gives products the attributes of their latest observation. Merging the same rows again changes nothing."""
        fresh = M.dim_product_with_version(staged)
        self.product_table.upsert(spark, fresh, M.latest_products)

    def removed(self, spark: SparkSession) -> DataFrame:
        """The fact_ids taken out of the fact for good."""
        return read_or_empty(spark, self.removed_path, T.StructType([T.StructField("fact_id", T.StringType())]))

    def _not_removed(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        if not _exists(spark, self.removed_path):
            return rows
        return rows.join(self.removed(spark), "fact_id", "left_anti").select(*rows.columns)

    def remove(self, spark: SparkSession, ids: DataFrame, extra: tuple[T.StructField, ...] = ()) -> None:
        """Takes the rows with the given ``fact_id`` out of the fact, and sets the flags of their products and months anew.

        The ids are remembered first, so that later merges don't bring the rows back. Removing them again changes nothing.
        """
        prepare(spark)
        ids.select("fact_id").join(self.removed(spark), "fact_id", "left_anti").write.parquet(f"{self.removed_path}/run={uuid.uuid4().hex[:12]}")
        removed = self.removed(spark)
        touched = self.fact_table.touched(spark, self.read_fact(spark, extra).join(removed, "fact_id", "left_semi"))
        if touched:
            rows = self.read_fact(spark, extra, touched)
            left = X.flag_lowest_in_month(rows.join(removed, "fact_id", "left_anti"))
            self.fact_table.write(spark, left.select(*rows.columns), replaced=touched)

    # Rollup

    def rollup(self, spark: SparkSession) -> DataFrame:
        """The stored sums by day, hour and brand, as of the last refresh."""
        return R.combined(self.rollup_table.read(spark, R.ROLLUP))

    def _rebranded(self, spark: SparkSession, facts: int, since: int, until: int) -> list[str]:
        """Partitions of the fact with products whose brand differs between two snapshots of the product dimension."""
        buckets = self.product_table.changed(spark, since, until)
        before, after = (self.product_table.read(spark, PRODUCTS, buckets, number).select("product_key", "brand") for number in (since, until))
        moved = after.exceptAll(before).union(before.exceptAll(after)).select("product_key").distinct()
        if not buckets or moved.isEmpty():
            return []
        fact, products = self.fact_table.snapshot(spark, facts), self.product_table.snapshot(spark, until)
        # Both tables deal keys to buckets alike, so with as many buckets a product has the same one in both.
        held = [name for name in fact["partitions"] if fact["buckets"] != products["buckets"] or name.split("/")[-1] in buckets]
        keys = self.fact_table.read(spark, fact_schema(), held, facts).select("product_key", "month")
        return self.fact_table.touched(spark, keys.join(moved, "product_key", "left_semi"))

    def refresh_rollup(self, spark: SparkSession) -> list[str]:
        """Brings the rollup up to date with the fact and the brands of products; returns the partitions it replaced.

        The first refresh reads the whole fact. One without any change since the last writes nothing.
        """
        prepare(spark)
        stored = self.rollup_table.snapshot(spark)
        known = stored["source"] if stored else {"facts": 0, "products": 0}
        fact = self.fact_table.snapshot(spark) or {"number": 0, "buckets": self.buckets}
        now = {"facts": fact["number"], "products": (self.product_table.snapshot(spark) or {"number": 0})["number"]}
        if now == known:
            return []
        changed = set(self.fact_table.changed(spark, known["facts"], now["facts"]))
        if stored:
            changed.update(self._rebranded(spark, now["facts"], known["products"], now["products"]))
        rows = self.fact_table.read(spark, fact_schema(), sorted(changed), now["facts"])
        products = self.product_table.read(spark, PRODUCTS, number=now["products"])
        rows = rows.withColumn("bucket", self.fact_table._bucket(fact["buckets"]))
        self.rollup_table.write(spark, R.partial_sums(rows, products), replaced=sorted(changed), source=now)
        return sorted(changed)
