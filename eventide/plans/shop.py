"""Daily reports of a shop: how visitors move, return, order and pay."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventide.functions.time import DAY_MS, floor_to
from eventide.operators.prefix import Prefix, count_so_far, running_aggregate
from eventide.plans.common import VALID_CLICK, clicks
from eventide.sources.tables import read_table

SESSION_GAP_MS, STRETCH_MS = 10_000, 600_000
SEARCH, PRODUCT = "./search?q=", "./prod?id="
BLANKS = "".join(map(chr, range(33)))


def lower_ascii(text: Column) -> Column:
    """Only A to Z in lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _clicks_once(spark: SparkSession, folder: str) -> DataFrame:
    """Valid clicks, each once however often it was delivered, at its first arrival."""
    return clicks(spark, folder, with_ts=False).groupBy("user_id", "url", "ts_ms").agg(F.min("seq").alias("seq"))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often a page follows another within a session, and for how many users.

    Each user's time is cut into stretches of ten minutes, so a busy user's clicks spread over
    many tasks.  The last clicks of a stretch also open the next one.
    """
    once = _clicks_once(spark, folder)
    stretch = floor_to("ts_ms", STRETCH_MS)
    following = floor_to(F.col("ts_ms") + SESSION_GAP_MS, STRETCH_MS)
    spread = once.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, following))))
    before = Window.partitionBy("user_id", "stretch").orderBy("ts_ms", "seq")
    steps = spread.withColumns({
        "from_url": F.lag("url").over(before), "gap": F.col("ts_ms") - F.lag("ts_ms").over(before),
    }).where((stretch == F.col("stretch")) & (F.col("gap") <= SESSION_GAP_MS))
    per_user = steps.groupBy("from_url", F.col("url").alias("to_url"), "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("from_url", "to_url").agg(
        F.sum("n").alias("cnt"), F.count(F.lit(1)).alias("users"))


def visitor_retention_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Of the visitors first seen on a day, how many clicked on that and each later day."""
    days = clicks(spark, folder, with_ts=False).groupBy("user_id").agg(
        F.collect_set(floor_to("ts_ms", DAY_MS)).alias("days"))  # as long as the log has days
    cohorts = days.select(F.array_min("days").alias("cohort_start"), F.explode("days").alias("day"))
    offset = F.expr(f"CAST((day - cohort_start) DIV {DAY_MS} AS INT)")
    return cohorts.groupBy("cohort_start", offset.alias("day_offset")).agg(F.count(F.lit(1)).alias("users"))


def action_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the users who viewed an item, those who then filled a cart, and those who then paid.

    The first view and the last cart and payment tell who viewed and carted.  Whoever paid has a
    cart between the first view and the last payment.
    """
    place = F.struct("ts_ms", "seq")
    actions = read_table(spark, folder, "user_actions").where(F.col("action").isin("view", "cart", "pay"))
    actions = actions.withColumns({"day_start": floor_to("ts_ms", DAY_MS), "place": place})
    ends = actions.groupBy("day_start", "user_id").agg(
        F.min(F.when(F.col("action") == "view", F.col("place"))).alias("view"),
        F.max(F.when(F.col("action") == "cart", F.col("place"))).alias("cart"),
        F.max(F.when(F.col("action") == "pay", F.col("place"))).alias("pay"),
    ).where("view IS NOT NULL")
    paid = (
        actions.where("action = 'cart'")
        .join(ends.where("cart > view AND pay > view").select("day_start", "user_id", "view", "pay"),
              ["day_start", "user_id"])
        .where("place > view AND place < pay")
        .select("day_start", "user_id").distinct()
        .groupBy("day_start").agg(F.count(F.lit(1)).alias("paid"))
    )
    viewed = ends.groupBy("day_start").agg(
        F.count(F.lit(1)).alias("viewed"), F.count_if(F.col("cart") > F.col("view")).alias("carted"))
    return viewed.join(paid, "day_start", "left").select(
        "day_start", "viewed", "carted", F.coalesce("paid", F.lit(0)).cast("long").alias("paid"))


def provider_revenue_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and payment provider, the orders paid and their revenue.

    An order counts once, at its earliest successful callback.
    """
    first = F.min(F.struct("ts_ms", "provider")).alias("first")
    successes = read_table(spark, folder, "provider_payments").where(F.lower("status") == "success")
    paid = read_table(spark, folder, "order_events").select("order_id", "amount_cents").join(
        successes.groupBy("order_id").agg(first), "order_id")
    return paid.groupBy(
        floor_to("first.ts_ms", DAY_MS).alias("day_start"), F.col("first.provider").alias("provider")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_cents").alias("revenue_cents"))


def order_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the buyer's clicks since their order before: how many, on how many pages, and from where.

    Read backwards in time, the order a click leads to is the latest one passed.  That is a running
    minimum of order numbers, which splits busy buyers over many tasks.
    """
    orders = running_aggregate(
        read_table(spark, folder, "order_events").select("order_id", "user_id", "ts_ms"),
        ["user_id"], ["ts_ms", "order_id"], {"order_no": count_so_far()})
    once = _clicks_once(spark, folder)
    back = (-F.col("ts_ms")).alias("back")
    none = F.lit(None)
    events = once.select("user_id", back, F.lit(1).alias("kind"), "seq", "url", none.cast("long").alias("order_no")).union(
        orders.select("user_id", back, F.lit(0), -F.col("order_no"), none.cast("string"), "order_no"))
    led = running_aggregate(
        events, ["user_id"], ["back", "kind", "seq"], {"leads_to": Prefix("min", F.col("order_no"))})
    per_page = led.where("kind = 1 AND leads_to IS NOT NULL").groupBy("user_id", "leads_to", "url").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct((-F.col("back")).alias("ts_ms"), "seq", "url")).alias("entry"))
    journeys = per_page.groupBy("user_id", F.col("leads_to").alias("order_no")).agg(
        F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("pages"), F.min("entry").alias("entry"))
    zero = F.lit(0).cast("long")
    return orders.join(journeys, ["user_id", "order_no"], "left").select(
        "order_id", "user_id", "order_no", F.coalesce("clicks", zero).alias("clicks"),
        F.coalesce("pages", zero).alias("pages"), F.col("entry.url").alias("entry_url"),
        (F.col("ts_ms") - F.col("entry.ts_ms")).alias("took_ms"))


def search_terms_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and search term: searches, visitors, and searches whose next click opens a product.

    Each user's time is cut into stretches of ten minutes; the first clicks of a stretch also end
    the one before it.
    """
    once = _clicks_once(spark, folder)
    stretch = floor_to("ts_ms", STRETCH_MS)
    spread = once.withColumn("stretch", F.explode(F.array_distinct(
        F.array(stretch, floor_to(F.col("ts_ms") - SESSION_GAP_MS, STRETCH_MS)))))
    after = Window.partitionBy("user_id", "stretch").orderBy("ts_ms", "seq")
    followed = spread.withColumns({"next_url": F.lead("url").over(after), "next_ms": F.lead("ts_ms").over(after)})
    leads = F.startswith("next_url", F.lit(PRODUCT)) & (F.col("next_ms") - F.col("ts_ms") <= SESSION_GAP_MS)
    asked = F.substring_index(F.substring("url", len(SEARCH) + 1, 2**31 - 1), "&", 1)
    terms = F.array_distinct(F.split(lower_ascii(asked), "[+]"))
    per_user = (
        followed.where((stretch == F.col("stretch")) & F.startswith("url", F.lit(SEARCH)))
        .select("user_id", floor_to("ts_ms", DAY_MS).alias("day_start"), leads.alias("leads"), F.explode(terms).alias("term"))
        .where("term != ''")
        .groupBy("day_start", "term", "user_id").agg(F.count(F.lit(1)).alias("n"), F.count_if("leads").alias("led")))
    return per_user.groupBy("day_start", "term").agg(
        F.sum("n").alias("searches"), F.count(F.lit(1)).alias("visitors"), F.sum("led").alias("to_product"))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Accents and letters joined into single characters (NFC)."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def visitor_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visitor over clicks, actions and orders, however their id was spelled.

    Ids are compared without outer blanks, composed, and with A to Z in lower case.  Repeated
    deliveries of a click or an action count once.
    """
    def rows(table: str, *columns: str) -> DataFrame:
        known = read_table(spark, folder, table).where("user_id IS NOT NULL")
        visitor = lower_ascii(composed(F.btrim("user_id", F.lit(BLANKS))))
        return known.select(visitor.alias("visitor"), "user_id", "ts_ms", *columns).where("visitor != ''")

    def summed(events: DataFrame, count: str, spent: Column) -> DataFrame:
        return events.groupBy("visitor").agg(
            F.count(F.lit(1)).alias(count), F.sum(spent).alias("spent_cents"),
            F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))

    log, actions = rows("click_log", "url"), rows("user_actions", "action")
    orders = rows("order_events", "amount_cents")
    ids = [t.select("visitor", "user_id").distinct() for t in (log, actions, orders)]
    spelled = ids[0].union(ids[1]).union(ids[2]).distinct().groupBy("visitor").agg(F.count(F.lit(1)).alias("spellings"))
    nothing = F.lit(0).cast("long")
    parts = [summed(log.select("visitor", "url", "ts_ms").distinct(), "clicks", nothing),
             summed(actions.select("visitor", "action", "ts_ms").distinct(), "actions", nothing),
             summed(orders, "orders", F.col("amount_cents"))]
    everything = spelled
    for part in parts:
        everything = everything.unionByName(part, allowMissingColumns=True)
    counts = ["spellings", "clicks", "actions", "orders", "spent_cents"]
    return everything.groupBy("visitor").agg(
        *[F.coalesce(F.sum(c), nothing).alias(c) for c in counts],
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))


# --- Reference SQL (DuckDB dialect) -------------------------------------------

PAGE_TRANSITIONS_SQL = f"""
SELECT from_url, url AS to_url, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM (SELECT *, lag(url) OVER w AS from_url, ts_ms - lag(ts_ms) OVER w AS gap
      FROM (SELECT user_id, url, ts_ms, min(seq) AS seq FROM click_log WHERE {VALID_CLICK} GROUP BY ALL)
      WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq))
WHERE gap <= 10000 GROUP BY ALL
"""

VISITOR_RETENTION_DAILY_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day
              FROM click_log WHERE {VALID_CLICK})
SELECT cohort_start, CAST((day - cohort_start) // 86400000 AS INT) AS day_offset, count(*) AS users
FROM (SELECT day, min(day) OVER (PARTITION BY user_id) AS cohort_start FROM days) GROUP BY ALL
"""

ACTION_FUNNEL_DAILY_SQL = """
WITH a AS (SELECT *, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day_start,
                  row_number() OVER (ORDER BY ts_ms, seq) AS n FROM user_actions),
v AS (SELECT day_start, user_id, min(n) AS n FROM a WHERE action = 'view' GROUP BY ALL),
c AS (SELECT day_start, user_id, min(a.n) AS n FROM a JOIN v USING (day_start, user_id)
      WHERE action = 'cart' AND a.n > v.n GROUP BY ALL),
p AS (SELECT DISTINCT day_start, user_id FROM a JOIN c USING (day_start, user_id)
      WHERE action = 'pay' AND a.n > c.n)
SELECT v.day_start, count(*) AS viewed, count(c.n) AS carted, count(p.user_id) AS paid
FROM v LEFT JOIN c USING (day_start, user_id) LEFT JOIN p USING (day_start, user_id) GROUP BY ALL
"""

PROVIDER_REVENUE_DAILY_SQL = """
SELECT ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day_start, provider, count(*) AS orders,
       sum(amount_cents) AS revenue_cents
FROM (SELECT o.amount_cents, p.ts_ms, p.provider,
             row_number() OVER (PARTITION BY order_id ORDER BY p.ts_ms, p.provider) AS n
      FROM order_events o JOIN provider_payments p USING (order_id) WHERE lower(p.status) = 'success')
WHERE n = 1 GROUP BY ALL
"""

ORDER_JOURNEYS_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, order_id) AS order_no FROM order_events),
c AS (SELECT user_id, url, ts_ms, min(seq) AS seq FROM click_log WHERE {VALID_CLICK} GROUP BY ALL),
led AS (SELECT c.user_id, c.url, c.ts_ms, c.seq, min(o.order_no) AS order_no
        FROM c JOIN o ON c.user_id = o.user_id AND o.ts_ms >= c.ts_ms GROUP BY ALL),
j AS (SELECT user_id, order_no, count(*) AS clicks, count(DISTINCT url) AS pages,
             min(ts_ms) AS began, first(url ORDER BY ts_ms, seq) AS entry_url FROM led GROUP BY ALL)
SELECT order_id, user_id, order_no, coalesce(clicks, 0) AS clicks, coalesce(pages, 0) AS pages, entry_url,
       ts_ms - began AS took_ms
FROM o LEFT JOIN j USING (user_id, order_no)
"""

SEARCH_TERMS_DAILY_SQL = f"""
WITH c AS (SELECT *, lead(url) OVER w AS next_url, lead(ts_ms) OVER w AS next_ms
           FROM (SELECT user_id, url, ts_ms, min(seq) AS seq FROM click_log WHERE {VALID_CLICK} GROUP BY ALL)
           WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, seq)),
t AS (SELECT *, unnest(list_distinct(string_split(translate(split_part(substr(url, 12), '&', 1),
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '+'))) AS term
      FROM c WHERE starts_with(url, './search?q='))
SELECT ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS day_start, term, count(*) AS searches,
       count(DISTINCT user_id) AS visitors,
       count(*) FILTER (starts_with(next_url, './prod?id=') AND next_ms - ts_ms <= 10000) AS to_product
FROM t WHERE term != '' GROUP BY ALL
"""

VISITOR_DIRECTORY_SQL = """
WITH r AS (SELECT 'click' AS kind, user_id, url AS what, ts_ms, 0 AS cents, 0 AS n FROM click_log
           UNION ALL SELECT 'action', user_id, action, ts_ms, 0, 0 FROM user_actions
           UNION ALL SELECT 'order', user_id, order_id, ts_ms, amount_cents, row_number() OVER () FROM order_events),
v AS (SELECT *, translate(nfc_normalize(regexp_replace(user_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')),
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS visitor FROM r WHERE user_id IS NOT NULL),
once AS (SELECT DISTINCT visitor, kind, what, ts_ms, cents, n FROM v)
SELECT visitor, spellings, count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'action') AS actions,
       count(*) FILTER (kind = 'order') AS orders, sum(cents)::BIGINT AS spent_cents,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM once JOIN (SELECT visitor, count(DISTINCT user_id) AS spellings FROM v GROUP BY ALL) USING (visitor)
WHERE visitor != '' GROUP BY ALL
"""
