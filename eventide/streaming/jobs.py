"""Structured Streaming forms of the click-stream jobs.

Each ``*_stream`` function takes streaming DataFrames and returns a streaming
DataFrame; the ``start_*`` helpers attach a sink with a checkpoint so a
stopped query resumes where it left off.  Event time comes from ``ts_ms``
(converted to ``ts``); every event-time job is watermarked, so Spark evicts
window, session, join and timer state once the watermark passes it.  Jobs
that follow arrival order (previous action, running totals) keep one
fixed-size state row per key instead, and skip replayed rows by ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from eventide.functions.text import parse_click_line, space_tokens
from eventide.functions.time import DAY_MS, floor_to, ms_to_ts
from eventide.operators.joins import interval_join, rules_in_force
from eventide.operators.keyed import KeyedFunction, Own
from eventide.operators.ranking import top_n_from_counts
from eventide.operators.windows import duration, session_window_count
from eventide.plans.common import is_valid_click
from eventide.sinks.external import write_hash
from eventide.streaming.groups import by_key_group, key_by_key, load, plain, save, use_rocksdb_state
from eventide.streaming.keyed import ordered_rows

def watermarked_clicks(stream: DataFrame, delay_ms: int) -> DataFrame:
    """Valid clicks with event time ``ts`` and a watermark ``delay_ms`` behind."""
    return (
        stream.where(is_valid_click())
        .withColumn("ts", ms_to_ts("ts_ms"))
        .withWatermark("ts", duration(delay_ms))
    )


# -- Window jobs -----------------------------------------------------------------

def window_counts_stream(clicks: DataFrame, item: str, size_ms: int, slide_ms: int) -> DataFrame:
    """Final counts per item and sliding window, appended when the window
    closes.  Every count of one window is emitted in the same micro-batch,
    the one in which the watermark passes the window's end."""
    counts = clicks.groupBy(
        F.window("ts", duration(size_ms), duration(slide_ms)).alias("window"), item
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        item, F.unix_millis("window.start").alias("window_start"),
        F.unix_millis("window.end").alias("window_end"), "cnt")


def start_top_n(counts: DataFrame, item: str, n: int, path: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Rank each micro-batch of closed-window counts and append the top ``n``
    per window to ``path``.

    Because a window's counts all arrive in one micro-batch, ranking per batch
    is exact and needs no state beyond the counting aggregation; the ranking
    is the table job's ``row_number`` with its per-task pre-limit.
    """
    def rank(batch: DataFrame, batch_id: int) -> None:
        top = top_n_from_counts(batch, ["window_start", "window_end"], item, n)
        write_batch_partition(
            top.select("window_start", "window_end", F.col("rank").cast("int"), item, "cnt"),
            path, batch_id)

    return start_batches(counts, checkpoint, rank, mode="append", trigger=trigger)


def unique_visitors_stream(clicks: DataFrame, size_ms: int) -> DataFrame:
    """Exact distinct users per tumbling window: per (window, user), then per window."""
    per_user = clicks.groupBy(F.window("ts", duration(size_ms)).alias("window"), "user_id").agg(
        F.count(F.lit(1)).alias("views"))
    per_window = per_user.groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
    return per_window.select(
        F.unix_millis("window.start").alias("window_start"),
        F.unix_millis("window.end").alias("window_end"), "uv")


def session_counts_stream(clicks: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions per user, appended when the watermark passes the session end."""
    return session_window_count(clicks, "user_id", gap_ms)


# -- Joins -----------------------------------------------------------------------

PAIRS = "order_id string, user_id string, order_ts_ms long, click_seq long, url string, click_ts_ms long"


def start_interval_join(orders: DataFrame, clicks: DataFrame, lower_ms: int, upper_ms: int, delay_ms: int,
                        path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write orders with the same user's clicks in ``[order + lower, order + upper]`` below ``path``/pairs.

    A pair is written by the micro-batch that brings the later of its rows.  Rows that a later one can
    still meet are written below ``path``/held for the next micro-batch, and left out once the watermark,
    ``delay_ms`` behind the newest row of the slower stream, has passed them.  Each micro-batch is one
    sort-merge join, which costs far less per row than a look into a state store.
    """
    both = orders.select("user_id", "ts_ms", F.lit(True).alias("is_order"), "order_id").unionByName(
        clicks.select("user_id", "ts_ms", F.lit(False).alias("is_order"), "seq", "url"), allowMissingColumns=True
    ).where("ts_ms IS NOT NULL")

    def pair(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = spark.createDataFrame([], batch.schema) if batch_id == 0 else spark.read.schema(
            batch.schema).parquet(f"{path}/held/batch_id={batch_id - 1}")
        rows = batch.withColumn("new", F.lit(True)).union(held.withColumn("new", F.lit(False)))
        # both sides come from one table, so each needs columns of its own
        left = rows.where("is_order").selectExpr(
            "user_id AS user_id", "order_id AS order_id", "ts_ms AS order_ts_ms", "new AS new_order")
        right = rows.where("NOT is_order").selectExpr(
            "user_id AS user_id", "seq AS click_seq", "url AS url", "ts_ms AS click_ts_ms", "new AS new_click")
        pairs = interval_join(left, right, "user_id", lower_ms, upper_ms, "order_ts_ms", "click_ts_ms")
        write_batch_partition(pairs.where("new_order OR new_click").select(
            "order_id", "user_id", "order_ts_ms", "click_seq", "url", "click_ts_ms"), f"{path}/pairs", batch_id)

        # the newest row of each stream is always held, so the watermark needs no store of its own
        newest = rows.groupBy("is_order").agg(F.max("ts_ms")).collect()
        watermark = min(at for _, at in newest) - delay_ms if len(newest) == 2 else 0
        last_use = F.col("ts_ms") + F.when(F.col("is_order"), upper_ms).otherwise(-lower_ms)
        write_batch_partition(rows.where(last_use >= watermark).drop("new"), f"{path}/held", batch_id)

    return start_batches(both, checkpoint, pair, mode="append", trigger=trigger)


def history_join_stream(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """All pairs of rows with an equal ``key``, each emitted when the later of the two arrives.

    There is no time limit, so both sides' whole history stays in RocksDB state.
    """
    use_rocksdb_state(left.sparkSession)
    return left.join(right, key)


def reconcile_stream(app: DataFrame, provider: DataFrame, tolerance_ms: int) -> DataFrame:
    """App and provider payments matched within ``tolerance_ms``; a row with no
    partner is emitted (status ``missing_right`` / ``missing_left``) once the
    watermark shows its partner can no longer arrive."""
    tol = F.expr(f"INTERVAL {int(tolerance_ms)} MILLISECONDS")
    cond = (
        (app["a_order"] == provider["p_order"])
        & (provider["p_ts"] >= app["a_ts"] - tol)
        & (provider["p_ts"] <= app["a_ts"] + tol)
    )
    joined = app.join(provider, cond, "full_outer")
    status = (
        F.when(F.col("a_order").isNotNull() & F.col("p_order").isNotNull(), F.lit("matched"))
        .when(F.col("a_order").isNotNull(), F.lit("missing_right"))
        .otherwise(F.lit("missing_left"))
    )
    return joined.select(
        F.coalesce("a_order", "p_order").alias("order_id"), status.alias("status"),
        "app_ts_ms", "provider_ts_ms")


# -- Keyed state -----------------------------------------------------------------

class DeadlineReports(KeyedFunction):
    """Per user: a cumulative click count reported at deadlines armed by the
    user's own clicks (first click at ``t`` arms ``t + period``; the first click
    after a deadline arms the next)."""

    state = "clicks bigint"
    output = "user_id string, deadline bigint, cnt bigint"

    def __init__(self, period_ms: int):
        self.period = period_ms

    def on_row(self, own: Own, row) -> tuple:
        own.value = ((own.value[0] if own.value else 0) + 1,)
        if not own.timers:
            own.set_timer(row.ts_ms + self.period)
        return ()

    def on_timer(self, own: Own, at_ms: int) -> list[tuple]:
        return [(own.key[0], at_ms, own.value[0])]


def periodic_count_stream(clicks: DataFrame, period_ms: int, bucket_ms: int = 21_600_000) -> DataFrame:
    """Deadline reports per user from a watermarked click stream."""
    return ordered_rows(clicks, ["ts_ms"], ["user_id"], ["ts_ms"], DeadlineReports(period_ms), bucket_ms)


class RunningTotals(StatefulProcessor):
    """Per key: for every row in ``seq`` order, the key's running count, sum,
    least and greatest value, its first value, and the ``seq`` of the rows
    holding the greatest and least value so far (earliest wins ties).

    State per key has a fixed size, however long the history.  A row that
    arrives in a later batch than rows with a higher ``seq`` counts after them.
    """

    COLUMNS = ["key", "seq", "value", "cnt", "total", "least", "greatest", "first_value",
               "greatest_seq", "least_seq"]

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = ["cnt", "total", "least", "greatest", "first_value", "greatest_seq", "least_seq"]
        self.state = handle.getValueState(
            "totals", "keys array<string>, " + ", ".join(f"{f} array<bigint>" for f in fields))

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        totals = load(self.state)
        for part in key_by_key(rows, ["key", "seq", "value"], "seq"):
            out = []
            for k, seq, value in zip(*(plain(part[c]) for c in part)):
                cnt, total, least, greatest, first, g_seq, l_seq = totals.get(k) or (0, None, None, None, value, None, None)
                cnt += 1
                if value is not None:
                    total = value if total is None else total + value
                    if greatest is None or value > greatest:
                        greatest, g_seq = value, seq
                    if least is None or value < least:
                        least, l_seq = value, seq
                totals[k] = cnt, total, least, greatest, first, g_seq, l_seq
                out.append((k, seq, value, *totals[k]))
            yield pd.DataFrame(out, columns=self.COLUMNS, dtype=object)
        save(self.state, totals)

    def close(self) -> None:
        pass


def running_totals_stream(stream: DataFrame, key: str, value: str, seq: str = "seq") -> DataFrame:
    """Running per-key totals of a stream whose ``seq`` grows from batch to
    batch (see :class:`RunningTotals`); one output row per input row."""
    rows = stream.select(F.col(key).cast("string").alias("key"), F.col(seq).alias("seq"),
                         F.col(value).cast("long").alias("value"))
    return by_key_group(rows, ["key"]).transformWithStateInPandas(
        RunningTotals(),
        "key string, seq bigint, value bigint, cnt bigint, total bigint, least bigint, "
        "greatest bigint, first_value bigint, greatest_seq bigint, least_seq bigint",
        "append", "None")


class LatestWithExpiry(StatefulProcessor):
    """Per key: look up the latest row before each row in ``seq`` order, unless it has
    expired, then store the row in its place.

    An entry expires ``ttl_us`` after its own arrival, to the microsecond.  The look-up checks
    this itself; an event-time timer drops entries of keys that do not return.
    """

    COLUMNS = ["seq", "user_id", "live_seq", "live_url", "live_ts_ms"]

    def __init__(self, ttl_us: int):
        self.ttl = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.latest = handle.getValueState(
            "latest", "users array<string>, seq array<bigint>, url array<string>, ts_ms array<bigint>, arrival_us array<bigint>")

    def _keep(self, entries: dict, watermark: int) -> None:
        """Store the entries that a later row can still find, and wake up when the next one expires."""
        live = {k: e for k, e in entries.items() if e[3] is not None and e[3] + self.ttl > watermark * 1000}
        save(self.latest, live)
        if live:
            self.handle.registerTimer((min(e[3] for e in live.values()) + self.ttl) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        latest = load(self.latest)
        for part in key_by_key(rows, ["user_id", "seq", "url", "ts_ms", "arrival_us"], "seq"):
            out = []
            for user, *entry in zip(*(plain(part[c]) for c in part)):
                found = latest.get(user)
                live = found and None not in (found[3], entry[3]) and entry[3] < found[3] + self.ttl
                out.append((entry[0], user, *(found[:3] if live else (None, None, None))))
                latest[user] = entry
            yield pd.DataFrame(out, columns=self.COLUMNS, dtype=object)
        self._keep(latest, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._keep(load(self.latest), timerValues.getCurrentWatermarkInMs())
        return iter(())

    def close(self) -> None:
        pass


def latest_with_expiry_stream(clicks: DataFrame, ttl_ms: int, delay_ms: int) -> DataFrame:
    """Each click with its user's latest earlier click that had not expired on its arrival.

    ``seq`` should grow from batch to batch.  Clicks that arrive over ``delay_ms`` behind
    the newest one are dropped, and expired entries leave the store after as long.
    """
    rows = clicks.select("user_id", "seq", "url", "ts_ms", "arrival_ts",
                         F.unix_micros("arrival_ts").alias("arrival_us"))
    timed = rows.withWatermark("arrival_ts", f"{delay_ms} milliseconds")
    return by_key_group(timed, ["user_id"]).transformWithStateInPandas(
        LatestWithExpiry(ttl_ms * 1000),
        "seq bigint, user_id string, live_seq bigint, live_url string, live_ts_ms bigint",
        "append", "EventTime")


class FollowUps(StatefulProcessor):
    """Echo every row as an ``arrival`` and arm an event-time timer
    ``after_ms`` past the watermark in force when the row's batch ran; when
    the watermark passes it, emit a ``followup``.  Timers of one key at the
    same time are one timer, so equal follow-ups merge.  No row is armed
    before the first watermark exists."""

    COLUMNS = ["kind", "user_id", "at_ms", "seq"]

    def __init__(self, after_ms: int):
        self.after = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        watermark = timerValues.getCurrentWatermarkInMs()
        if watermark > 0:
            self.handle.registerTimer(watermark + self.after)
        yield pd.DataFrame({"kind": "arrival", "user_id": key[0],
                            "at_ms": batch["ts_ms"].astype("int64"), "seq": batch["seq"].astype("int64")})

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["followup"], "user_id": [key[0]],
                            "at_ms": [expiredTimerInfo.getExpiryTimeInMs()],
                            "seq": pd.array([None], dtype="Int64")})

    def close(self) -> None:
        pass


def followups_stream(clicks: DataFrame, after_ms: int) -> DataFrame:
    """Arrivals and watermark-anchored follow-ups from a watermarked stream."""
    use_rocksdb_state(clicks.sparkSession)
    return clicks.select("user_id", "seq", "ts_ms", "ts").groupBy("user_id").transformWithStateInPandas(
        FollowUps(after_ms), "kind string, user_id string, at_ms bigint, seq bigint", "append",
        "EventTime")


def clock_followups_stream(clicks: DataFrame, after_ms: int, slack_ms: int = 0) -> DataFrame:
    """Each click as an ``arrival``, and one ``followup`` per user and time ``after_ms`` after it.

    ``arrival_ts`` is the clock.  A follow-up waits in a streaming aggregation, which merges equal
    ones and releases them once the clock has passed their time by ``slack_ms``; clicks
    that arrive out of order by more than that ask for none.
    """
    at = clicks.select("user_id", "seq", F.unix_millis("arrival_ts").alias("at_ms"))
    due = at.select("user_id", ms_to_ts(F.col("at_ms") + after_ms).alias("due"))
    waiting = due.withWatermark("due", duration(after_ms + slack_ms)).groupBy("user_id", "due")
    followups = waiting.agg(F.count(F.lit(1)).alias("requests")).select(
        F.lit("followup").alias("kind"), "user_id", F.unix_millis("due").alias("at_ms"),
        F.lit(None).cast("long").alias("seq"))
    return at.select(F.lit("arrival").alias("kind"), "user_id", "at_ms", "seq").unionByName(followups)


class PreviousAction(StatefulProcessor):
    """Per user: each action with the action just before it in ``seq`` order.
    Only the last action is kept in state, however long the history.  An action that
    arrives in a later batch than its successors follows the last one seen."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq bigint, action string")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        _, prev = (self.last.get() if self.last.exists() else (None, None))
        actions = batch["action"].astype(object).tolist()
        batch = batch.assign(prev_action=[prev] + actions[:-1])
        self.last.update((int(batch["seq"].iloc[-1]), actions[-1]))
        yield batch[["user_id", "seq", "action", "ts_ms", "prev_action"]]

    def close(self) -> None:
        pass


def previous_action_stream(actions: DataFrame) -> DataFrame:
    """Each streamed action with the same user's previous action."""
    use_rocksdb_state(actions.sparkSession)
    return actions.select("user_id", "seq", "action", "ts_ms").groupBy("user_id") \
        .transformWithStateInPandas(
            PreviousAction(),
            "user_id string, seq bigint, action string, ts_ms bigint, prev_action string",
            "append", "None")


def match_rules(with_prev: DataFrame, rules: DataFrame) -> DataFrame:
    """Actions whose (previous, current) pair equals the rule in force."""
    ranged = F.broadcast(rules_in_force(rules))
    cond = (
        (with_prev["prev_action"] == ranged["action1"])
        & (with_prev["action"] == ranged["action2"])
        & (with_prev["ts_ms"] >= ranged["from_ms"])
        & (ranged["until_ms"].isNull() | (with_prev["ts_ms"] < ranged["until_ms"]))
    )
    return with_prev.join(ranged, cond, "inner").select("user_id", "seq", "rule_id", "action1",
                                                        "action2")


def start_pattern_matching(actions: DataFrame, load_rules: Callable[[SparkSession], DataFrame],
                           path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Match each user's consecutive actions against the rules in force.

    The previous action per user lives in keyed state; every micro-batch
    loads the rule table afresh with ``load_rules(spark)`` and broadcasts it,
    so a rule added while the query runs applies to all users from the next
    batch on.  Matches are appended under ``path``, one folder per batch.
    """
    with_prev = previous_action_stream(actions)

    def match(batch: DataFrame, batch_id: int) -> None:
        rules = load_rules(batch.sparkSession)
        write_batch_partition(match_rules(batch, rules), path, batch_id)

    return start_batches(with_prev, checkpoint, match, mode="append", trigger=trigger)


def start_hash_upserts(stream: DataFrame, field: str, value: str, order: str, checkpoint: str,
                       name: str = "clicks", client_factory: Callable | None = None,
                       table: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep a key-value hash current: per micro-batch, each field's latest
    value (by ``order``) is upserted through ``client_factory`` (see
    :func:`eventide.sinks.external.write_hash`) and/or written to ``table``
    (read back with :func:`read_latest`).  Upserts are idempotent, so a
    replayed micro-batch leaves the same state."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(field).agg(
            F.max_by(F.struct(F.col(order).alias(order), F.col(value).alias(value)), F.col(order))
            .alias("__r")
        ).select(field, f"__r.{order}", f"__r.{value}")
        if client_factory is not None:
            write_hash(latest, name, field, value, client_factory)
        if table is not None:
            write_batch_partition(latest, table, batch_id)

    return start_batches(stream.select(field, value, order), checkpoint, upsert, mode="append",
                         trigger=trigger)


# -- Text and feeds --------------------------------------------------------------

def word_count_stream(lines: DataFrame, line: str = "value") -> DataFrame:
    """Running word totals; in update mode each trigger emits changed words."""
    return lines.select(F.explode(space_tokens(line)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt"))


def parsed_line_stream(lines: DataFrame) -> DataFrame:
    """Click lines parsed into typed fields with ``ok``."""
    return lines.select("line_id", "received_at", parse_click_line("line").alias("p")).select(
        "line_id", "received_at", "p.user_id", "p.url", "p.ts_ms", "p.ok")


def start_line_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse a stream of raw click lines into the click table at ``table``,
    keyed by ``line_id``, and set malformed lines aside in ``quarantine``.

    Each micro-batch writes its own folder in both tables; the current table
    is the latest row per ``line_id`` (:func:`read_latest`), so a replayed
    line updates its row and a replayed micro-batch rewrites the same folder.
    """
    parsed = parsed_line_stream(lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch_partition(batch.where(~F.col("ok")).select("line_id", "received_at"),
                                  quarantine, batch_id)
            good = batch.where(F.col("ok")).dropDuplicates(["line_id"]).select(
                "line_id", "user_id", "url", "ts_ms")
            write_batch_partition(good, table, batch_id)
        finally:
            batch.unpersist()

    return start_batches(parsed, checkpoint, merge, mode="append", trigger=trigger)


CLICK_TABLE = "seq long, user_id string, url string, ts_ms long, batch_id int, day long"


def start_deduplicated_clicks(clicks: DataFrame, path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Append every click once to the table at ``path``, however often it is delivered.

    Deliveries agree in user, URL and time; the one with the least ``seq`` of the first batch
    stays.  The table is its own memory: a batch is compared with earlier ones on the days
    that it touches, so no state grows beside it.
    """
    click = ["user_id", "url", "ts_ms", "day"]

    def append(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", floor_to("ts_ms", DAY_MS)).persist()
        fresh = batch.groupBy(*click).agg(F.min("seq").alias("seq"))
        if batch_id:
            first, last = batch.agg(F.min("day"), F.max("day")).first()
            earlier = batch.sparkSession.read.schema(CLICK_TABLE).parquet(path).where(
                (F.col("batch_id") < batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
            fresh = fresh.join(earlier.select(click), click, "left_anti")
        fresh.write.mode("overwrite").partitionBy("day").parquet(f"{path}/batch_id={batch_id}")
        batch.unpersist()

    return start_batches(clicks.select("seq", "user_id", "url", "ts_ms"), checkpoint, append,
                         mode="append", trigger=trigger)


# -- Sinks with checkpoints ------------------------------------------------------

def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: Sequence[str] = (), trigger: dict | None = None) -> StreamingQuery:
    """Append results to files; the file sink's commit log makes each
    micro-batch's files appear exactly once, also across restarts."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start(path)


def write_batch_partition(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing what a
    replay of the same batch wrote before."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_batches(df: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  mode: str = "update", trigger: dict | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` per micro-batch (``foreachBatch``)."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        handle)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_latest(spark: SparkSession, path: str, keys: Sequence[str],
                order: Sequence[str] = ("batch_id",), schema: str | None = None) -> DataFrame:
    """The upserted table: per key, the row from the latest batch (and latest
    ``order`` within it) written by :func:`write_batch_partition`."""
    rows = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    cols = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols if c != "batch_id"])
