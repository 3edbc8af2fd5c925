"""The streaming jobs: unified, sales, inventory, stock ledger and warehouse ingest.

Each job reads message envelopes as a stream, writes all of its outputs under
one run folder with a checkpoint per query, and returns its main table. A job
has one parse query (each message is parsed once and de-duplicated), one query
per windowed aggregation (update mode into a keyed revision log), and one
append query that computes every per-batch output (alerts, audit rows, dead
letters, stateful scores) from a single read of the micro-batch.

Runs use ``availableNow`` triggers: a run processes what is available and
stops; started again on the same folder it resumes from its checkpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.operators import alerts as A
from stockpulse.operators import events as E
from stockpulse.operators import parsing as P
from stockpulse.operators import sequence
from stockpulse.operators import windows as W
from stockpulse.sources.sinks import latest_revisions
from stockpulse.streaming.lateness import WindowedOutput
from stockpulse.streaming.pipeline import MESSAGE_ID, PipelineRun, envelope_stream

WINDOW_KEYS = ["window_start", "store_id", "product_id"]
KEYS = ["store_id", "product_id"]


def latest_state(spark: SparkSession, path: str, batch_id: int):
    """The newest ``batch_id=<n>`` state folder under ``path`` written before
    ``batch_id``, read alone (the folder names are listed, not the data), or
    None when there is none. A replayed batch reads the same folder again."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    prior = [i for i in ids if i < batch_id]
    if not prior:
        return None
    return spark.read.parquet(f"{path}/batch_id={max(prior)}")


class KeyedTail:
    """Per-key state carried across micro-batches: the last ``keep`` rows of
    each key in event order, stored as a table per batch id.

    A batch is scored together with the stored tails, and the new tails are
    written under the batch's id; replaying a batch reads the tails of the
    batch before it, so a replay gives the same result.
    """

    def __init__(self, path: str, keys: list[str], order: list[str], keep: int):
        self.path, self.keys, self.order, self.keep = path, keys, order, keep

    def previous(self, spark: SparkSession, batch_id: int, like: DataFrame) -> DataFrame:
        stored = latest_state(spark, self.path, batch_id)
        if stored is None:
            return like.limit(0)
        return stored.select(*like.columns)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        # row_number() <= keep lets Spark cut each key to its tail before the
        # shuffle, so a busy key does not move its whole batch.
        w = Window.partitionBy(*self.keys).orderBy(*[F.col(c).desc() for c in self.order])
        tail = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= self.keep)
        tail.drop("_r").write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


class ScoredBatches:
    """Scores each micro-batch once against the keyed tails of earlier batches,
    and serves the scored rows to several outputs of the same batch."""

    def __init__(self, state: KeyedTail, score):
        self.state, self.score = state, score
        self._batch_id, self._scored = None, None

    def get(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self._batch_id != batch_id:
            if self._scored is not None:
                self._scored.unpersist()
            prev = self.state.previous(batch.sparkSession, batch_id, batch)
            both = (prev.withColumn("_new", F.lit(False))
                    .unionByName(batch.withColumn("_new", F.lit(True))))
            self._scored = self.score(both).where(F.col("_new")).drop("_new").persist()
            self.state.save(both.drop("_new"), batch_id)
            self._batch_id = batch_id
        return self._scored


def _finish(run: PipelineRun, table: str, columns: list[str]) -> DataFrame:
    return latest_revisions(run.spark, run.path("tables", table), WINDOW_KEYS).select(*columns)


SALES_WINDOW_COLUMNS = ["window_start", "window_end", "store_id", "product_id",
                        "total_quantity", "total_revenue", "avg_unit_price", "transaction_count"]


def unified_stream_job(spark: SparkSession, source: str, run_root: str) -> DataFrame:
    """Both main topics as one stream: producer-form sales and movements into
    window metrics, one alert feed, a tagged audit log and dead letters."""
    run = PipelineRun(spark, run_root, "unified_stream_job")
    routed = P.route_main_topics(envelope_stream(spark, source))
    run.append_messages(routed, "routed", [
        WindowedOutput("sales_window_metrics", "kind = 'SALE'", "event_time", delay=60, slide=60),
        WindowedOutput("movement_window_metrics", "kind = 'MOVEMENT'", "event_time", delay=120, slide=120)])
    r = run.read_stream("routed", routed.schema)
    sales = P.sales_of(run.on_time("routed", routed.schema, "sales_window_metrics"))
    moves = P.movements_of(run.on_time("routed", routed.schema, "movement_window_metrics"))
    with run.together():
        run.upsert_windows(W.sales_window_metrics(sales), "sales_window_metrics")
        run.upsert_windows(W.movement_window_metrics(moves), "movement_window_metrics")
        run.append_outputs(r, "appends", {
            "alerts": lambda b, _: A.unified_alerts(P.sales_of(b), P.movements_of(b)),
            "audit_log": lambda b, _: E.audit_log(P.sales_of(b), P.movements_of(b)),
            "dead_letters": lambda b, _: P.dead_letters_of(b),
        })
    return _finish(run, "sales_window_metrics", SALES_WINDOW_COLUMNS)


def sales_stream_job(spark: SparkSession, source: str, run_root: str, z: float = 3.0
                     ) -> DataFrame:
    """Snapshot-form sales into window metrics, anomaly scores and spike alerts
    (last ten amounts per key kept across micro-batches) and an audit log."""
    run = PipelineRun(spark, run_root, "sales_stream_job")
    sales = P.snapshot_sales(envelope_stream(spark, source))
    run.append_messages(sales, "sales", [
        WindowedOutput("sales_window_metrics", "true", "sale_timestamp", delay=60, slide=60)])
    s = run.read_stream("sales", sales.schema)
    keep = 10
    order = ["sale_timestamp", "sale_id", "partition", "offset"]
    scores = ScoredBatches(KeyedTail(run.path("state", "anomaly"), KEYS, order, keep),
                           lambda df: A.sales_anomaly_scores(df, keep, z))

    def dated(b):
        return b.where(F.col("sale_timestamp").isNotNull())

    with run.together():
        run.upsert_windows(W.sales_window_metrics(run.on_time("sales", sales.schema, "sales_window_metrics")),
                           "sales_window_metrics")
        run.append_outputs(s, "appends", {
            "anomaly_scores": lambda b, i: scores.get(dated(b), i),
            "alerts": lambda b, i: A.sales_spike_alerts(scores.get(dated(b), i)),
            "audit_log": lambda b, _: E.sales_audit_rows(b),
        })
    return _finish(run, "sales_window_metrics", SALES_WINDOW_COLUMNS)


STOCK_WINDOW_COLUMNS = ["window_start", "window_end", "store_id", "product_id", "latest_stock",
                        "min_stock", "max_stock", "reorder_level", "update_count",
                        "min_observed_stock", "max_observed_stock", "stock_status",
                        "stock_percentage"]


def inventory_stream_job(spark: SparkSession, source: str, run_root: str) -> DataFrame:
    """Stock level snapshots into window metrics, stock alerts (previous level
    per key kept across micro-batches), turnover windows and an audit log."""
    run = PipelineRun(spark, run_root, "inventory_stream_job")
    levels = P.stock_snapshots(envelope_stream(spark, source))
    run.append_messages(levels, "levels", [
        WindowedOutput("stock_window_metrics", "true", "update_timestamp", delay=120, slide=120),
        WindowedOutput("turnover_windows", "true", "update_timestamp", delay=300, slide=300)])
    lv = run.read_stream("levels", levels.schema)
    order = ["update_timestamp", "inventory_id", "partition", "offset"]
    alerts = ScoredBatches(KeyedTail(run.path("state", "stock_alerts"), KEYS, order, 1),
                           A.stock_level_alerts)

    def dated(b):
        return b.where(F.col("update_timestamp").isNotNull() & F.col("current_stock").isNotNull())

    with run.together():
        run.upsert_windows(W.stock_window_metrics(run.on_time("levels", levels.schema, "stock_window_metrics")),
                           "stock_window_metrics")
        run.upsert_windows(W.turnover_window_metrics(run.on_time("levels", levels.schema, "turnover_windows")),
                           "turnover_windows")
        run.append_outputs(lv, "appends", {
            "stock_alerts": lambda b, i: alerts.get(dated(b), i),
            "audit_log": lambda b, _: E.level_audit_rows(b),
        })
    return _finish(run, "stock_window_metrics", STOCK_WINDOW_COLUMNS)


#: Windowed outputs of a replay by the hour, each from the messages of one form.
REPLAY_OUTPUTS = (
    WindowedOutput("sales_windows", "form = 'SALE'", "sale_timestamp", delay=60, slide=60),
    WindowedOutput("movement_windows", "form = 'MOVEMENT'", "update_timestamp", delay=120, slide=120),
    WindowedOutput("snapshot_sales_windows", "form = 'SALE_SNAPSHOT'", "sale_timestamp", delay=60, slide=60),
    WindowedOutput("stock_windows", "form = 'STOCK_SNAPSHOT'", "update_timestamp", delay=120, slide=120),
    WindowedOutput("turnover_windows", "form = 'STOCK_SNAPSHOT'", "update_timestamp", delay=300, slide=300))


def watermark_drops_stream(spark: SparkSession, source: str, run_root: str) -> DataFrame:
    """Replay stored messages hour by hour into five window tables, and tell per output and
    hour how many messages came late and how many its windows lack for that.

    ``source`` has one file per hour of broker time (see ``write_broker_hours``). The counts
    are read from the status rows that every micro-batch stores."""
    run = PipelineRun(spark, run_root, "watermark_drops_stream")
    messages = envelope_stream(spark, source, "broker_hour=*", max_files_per_trigger=1)
    forms = {"SALE": P.normalize_sales, "MOVEMENT": P.normalize_movements,
             "SALE_SNAPSHOT": P.parse_sale_snapshots, "STOCK_SNAPSHOT": P.parse_stock_snapshots}
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [parse(messages).withColumn("form", F.lit(form)) for form, parse in forms.items()])
    run.append_messages(events, "events", REPLAY_OUTPUTS, ids=[*MESSAGE_ID, "form"], whole_hours=True)
    metrics = (W.sales_window_metrics, W.movement_window_metrics, W.sales_window_metrics,
               W.stock_window_metrics, W.turnover_window_metrics)
    with run.together():
        for output, windows in zip(REPLAY_OUTPUTS, metrics):
            rows = run.on_time("events", events.schema, output.name).where(output.rows)
            run.upsert_windows(windows(rows), output.name)
    status = run.read("events_lateness")
    return status.select("output", F.date_trunc("hour", F.timestamp_micros("first_micros")).alias("batch_hour"),
                         "input_rows", "late_rows", "dropped_rows")


LEDGER_COLUMNS = ["event_id", "store_id", "product_id", "event_time", "change", "level"]


class LedgerState:
    """What the next micro-batch needs to go on with every (store, product), stored per batch id.

    That is the level after the last event behind the watermark (``delay`` behind the newest
    time seen), and every event since, with the level that was reported for it. An event that
    arrives late but ahead of the watermark takes its place among these, and the levels after
    it are reported again. Events behind the watermark are set aside and counted."""

    ORDER = ["event_time", "event_id", *P.MESSAGE_ID]

    def __init__(self, path: str, delay_seconds: int = 300):
        self.path, self.delay = path, F.expr(f"INTERVAL {delay_seconds} SECONDS")
        self._levels: DataFrame | None = None

    def apply(self, events: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """New and changed levels, and the events that were set aside."""
        spark = events.sparkSession
        columns = [*self.ORDER, *KEYS, "change", "previous_quantity"]
        rows, late = events.select(*columns), events.limit(0)
        prev = latest_state(spark, self.path, batch_id)
        newest = events.agg(F.max("event_time")).first()[0]
        if prev is not None:
            seen = prev.agg(F.max("newest")).first()[0]
            behind = F.col("event_time") < F.lit(seen) - self.delay
            rows, late = rows.where(~behind), events.where(behind)
            newest = max(filter(None, (seen, newest)), default=None)
            rows = prev.select(*columns, F.col("level").alias("reported")).unionByName(rows, allowMissingColumns=True)
        else:
            rows = rows.withColumn("reported", F.lit(None).cast("bigint"))
        levels = sequence.clamped_running_level(rows, KEYS, self.ORDER, "event_time", "change",
                                                "previous_quantity", "level").persist()
        if self._levels is not None:
            self._levels.unpersist()
        self._levels = levels
        ahead = F.coalesce(F.col("event_time") >= F.lit(newest) - self.delay, F.lit(False))
        state = levels.select(*columns, "level").withColumn("newest", F.lit(newest).cast("timestamp"))
        last = Window.partitionBy(*KEYS).orderBy(*[F.desc(c) for c in self.ORDER])
        settled = (state.where(~ahead).withColumn("place", F.row_number().over(last)).where("place = 1").drop("place")
                   .withColumns({"change": F.lit(0), "previous_quantity": F.col("level").cast("int")}))
        state.where(ahead).unionByName(settled).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        changed = levels.where(~F.col("level").eqNullSafe(F.col("reported")))
        return changed.select(*P.MESSAGE_ID, *LEDGER_COLUMNS), late.select("event_id", *KEYS, "event_time")


def stock_ledger_stream(spark: SparkSession, source: str, run_root: str) -> DataFrame:
    """Running never-negative stock level per store and product from movements
    and producer-form sales (a sale moves ``-quantity``), with the level state
    kept per key across micro-batches. A late event within five minutes corrects the levels
    after it; later ones are counted."""
    run = PipelineRun(spark, run_root, "stock_ledger_stream")
    routed = P.route_main_topics(envelope_stream(spark, source))
    run.append_messages(routed, "routed")
    r = run.read_stream("routed", routed.schema)
    state = LedgerState(run.path("state", "ledger"))
    cache = {}

    def ledger(b, i):
        if cache.get("id") != i:
            for old in ("levels", "late"):
                if old in cache:
                    cache[old].unpersist()
            moves = b.where((F.col("kind") == "MOVEMENT") & F.col("has_quantity_change"))
            levels, late = state.apply(A.ledger_events(moves, P.sales_of(b)), i)
            cache.update(id=i, levels=levels.persist(), late=late.persist())
        return cache

    run.append_outputs(r, "appends", {
        "ledger": lambda b, i: ledger(b, i)["levels"],
        "late_rows": lambda b, i: ledger(b, i)["late"],
    })
    return latest_revisions(spark, run.path("tables", "ledger"), P.MESSAGE_ID).select(*LEDGER_COLUMNS)


SALES_FACT_COLUMNS = ["sale_id", "date_key", "product_key", "store_key", "quantity", "revenue",
                      "cost", "profit", "transaction_time", "customer_id", "payment_method"]


def warehouse_topic_ingest(spark: SparkSession, source: str, run_root: str) -> DataFrame:
    """Compact-form sales and stock messages appended to warehouse fact tables;
    unparseable messages go to a dead-letter table."""
    run = PipelineRun(spark, run_root, "warehouse_topic_ingest")
    env = envelope_stream(spark, source)
    with run.together():
        run.append_messages(P.compact_sale_facts(env), "fact_sales")
        run.append_messages(P.compact_stock_facts(env), "fact_inventory")
        run.append_messages(P.dead_letters(env), "dead_letters")
    return run.read("fact_sales").select(*SALES_FACT_COLUMNS)
