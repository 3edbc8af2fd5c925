"""Stream jobs that keep history: raw events by date, and sales with their context.

A late message changes what earlier runs have stored here instead of being dropped, and a
run that is started again on its folder goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.common import as_timestamp
from stockpulse.operators import context as C
from stockpulse.operators import parsing as P
from stockpulse.sources.batch_store import BatchStore
from stockpulse.sources.sinks import append_revisions, latest_revisions
from stockpulse.streaming.pipeline import PipelineRun, envelope_stream

#: Table of each kind of event.
EVENT_TABLES = {"SALES": "sales", "INVENTORY": "stock"}
EVENT_SCHEMA = (
    "topic string, partition int, offset bigint, event_type string, event_id string, store_id string, "
    "product_id string, quantity int, unit_price double, total_amount double, customer_id string, "
    "payment_method string, quantity_change int, new_quantity int, reason string, event_timestamp timestamp, "
    "broker_timestamp timestamp, processing_batch string, processed_at timestamp, event_date date")
EVENT_COLUMNS = [c.split()[0] for c in EVENT_SCHEMA.split(", ") if not c.startswith("broker_timestamp")]


def event_store(spark: SparkSession, root: str) -> BatchStore:
    """The store below ``root``: a main folder, and a standby for when that cannot be written."""
    return BatchStore(spark, f"{root}/log", [f"{root}/tables", f"{root}/standby"])


def raw_event_store(spark: SparkSession, source: str, root: str, store: BatchStore | None = None) -> DataFrame:
    """Keep typed raw sales and stock events in two tables by event date.

    Every message is stored once, however late it or a copy of it arrives: a copy has the
    broker time of its message, so a batch is compared with stored messages of its own span of
    broker time only. Returns all stored events."""
    store = store or event_store(spark, root)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(P.MESSAGE_ID).persist()
        try:
            new, span = batch, batch.agg(F.min("broker_timestamp"), F.max("broker_timestamp")).first()
            if span[0] is None:
                return
            if batch_id:
                stored = stored_events(store).where(F.col("broker_timestamp").between(*map(F.lit, span)))
                new = batch.join(stored.select(*P.MESSAGE_ID), P.MESSAGE_ID, "left_anti")
            new = new.withColumns({"processing_batch": F.lit(f"batch_{batch_id}"), "processed_at": F.current_timestamp(),
                                   "event_date": F.to_date("event_timestamp")})
            store.write({table: new.where(F.col("event_type") == kind) for kind, table in EVENT_TABLES.items()},
                        batch_id, ["event_date"])
        finally:
            batch.unpersist()

    run = PipelineRun(spark, root, "raw_event_store")
    events = P.raw_events(envelope_stream(spark, source))
    run.run("events", events.writeStream.outputMode("append").foreachBatch(keep))
    return stored_events(store).select(*EVENT_COLUMNS)


def stored_events(store: BatchStore) -> DataFrame:
    """Sales and stock events of a raw event store."""
    sales, stock = (store.read(table, EVENT_SCHEMA) for table in EVENT_TABLES.values())
    return sales.unionByName(stock)


def stored_sales(spark: SparkSession, root: str, as_of, span: str = "1 hour") -> DataFrame:
    """Raw sales of the dates from ``span`` before ``as_of`` on, named as ``normalize_sales``
    names them. Files of other dates are not read."""
    sales = event_store(spark, root).read(EVENT_TABLES["SALES"], EVENT_SCHEMA)
    first = F.to_date(as_timestamp(as_of) - F.expr(f"INTERVAL {span}"))
    return (sales.where(F.col("event_date") >= first)
            .withColumnsRenamed({"event_id": "sale_id", "event_timestamp": "sale_timestamp"}))


def sale_context_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Each sale with the stock level and the announced price in force when it happened.

    Messages of all three topics are first stored, each once. A batch then works out its own
    sales and, again, those stored sales that its movements and price changes come before;
    of the rows written for a sale the newest counts. So any order of arrival gives what one
    join over all messages would. A batch also reads the earlier events of its products; the
    first batch has none."""
    run = PipelineRun(spark, root, "sale_context_stream")
    events = C.context_events(envelope_stream(spark, source))
    run.append_messages(events, "events")
    target = run.path("tables", "sale_context")

    def correct(batch: DataFrame, batch_id: int) -> None:
        stored = run.read("events").select(*batch.columns)
        # Events are stored in whole folders, numbered in order, and a batch has all new ones.
        earlier = (stored.where(F.col("batch_id") < batch.agg(F.min("batch_id")).first()[0]) if batch_id
                   else stored.limit(0))
        earlier = C.related_events(earlier, batch)
        sales = C.touched_sales(earlier, batch)
        append_revisions(C.sales_in_context(sales, batch.unionByName(earlier)), batch_id, target)

    stored_schema = T.StructType([*events.schema.fields, T.StructField("batch_id", T.LongType())])
    run.run("context", run.read_stream("events", stored_schema).writeStream.outputMode("append").foreachBatch(correct))
    return latest_revisions(spark, target, ["partition", "offset"]).select(*C.CONTEXT_COLUMNS)
