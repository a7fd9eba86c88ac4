"""Delivery paths: sinks through client factories, quarantines, routes,
per-task lifecycle and the approximate distinct-count bound."""

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators.udfs import map_with_lifecycle
from eventide.plans import clicks as C
from eventide.plans import sinks as S
from eventide.plans import windows as W
from tests.oracle import duck


class FileHash:
    """In-process stand-in for a key-value store: appends each HSET call to a
    JSON-lines file so the test can replay them in order."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"hset-{os.getpid()}-{id(self)}.jsonl")

    def hset(self, name, mapping):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps({"name": name, "mapping": mapping}) + "\n")


class FileIndex:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"bulk-{os.getpid()}-{id(self)}.jsonl")

    def bulk_index(self, index, docs):
        with open(self.path, "a", encoding="utf-8") as f:
            for doc_id, doc in docs:
                f.write(json.dumps({"index": index, "id": doc_id, "doc": doc}) + "\n")


class FileTopic:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"topic-{os.getpid()}-{id(self)}.jsonl")

    def send(self, topic, values):
        with open(self.path, "a", encoding="utf-8") as f:
            for v in values:
                f.write(json.dumps({"topic": topic, "value": v}) + "\n")


def _records(folder):
    out = []
    for p in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(p, encoding="utf-8") as f:
            out.extend(json.loads(line) for line in f)
    return out


def test_hash_sink_upserts_latest_page(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    latest = S.latest_url_kv_sink(spark, sf001, client_factory=lambda: FileHash(folder))
    state = {}
    for rec in _records(folder):
        assert rec["name"] == "clicks"
        state.update(rec["mapping"])
    assert state == {r["user_id"]: r["url"] for r in latest.collect()}
    # Replaying the same payload leaves the same state.
    S.latest_url_kv_sink(spark, sf001, client_factory=lambda: FileHash(folder))
    again = {}
    for rec in _records(folder):
        again.update(rec["mapping"])
    assert again == state


def test_index_sink_overwrites_by_id(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    S.click_search_index_sink(spark, sf001, client_factory=lambda: FileIndex(folder))
    S.click_search_index_sink(spark, sf001, client_factory=lambda: FileIndex(folder))
    recs = _records(folder)
    by_id = {r["id"]: r["doc"] for r in recs}
    _, rows = duck(sf001, "SELECT count(*) FROM click_log WHERE user_id IS NOT NULL")
    assert len(recs) == 2 * rows[0][0] and len(by_id) == rows[0][0]


def test_topic_relay_publishes_every_click(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")
    msgs = S.click_topic_relay(spark, sf001, client_factory=lambda: FileTopic(folder))
    sent = sorted(r["value"] for r in _records(folder))
    assert sent == sorted(r["value"] for r in msgs.collect())
    assert {r["topic"] for r in _records(folder)} == {"clicks"}


def test_batched_sink_writes_whole_batches(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-")

    def writer():
        def write(batch_no, rows):
            with open(os.path.join(folder, f"b-{batch_no}.json"), "w", encoding="utf-8") as f:
                json.dump([r["seq"] for r in rows], f)
        return write

    numbered = S.buffered_click_sink(spark, sf001, writer_factory=writer)
    total = numbered.count()
    sizes = {}
    for p in glob.glob(os.path.join(folder, "b-*.json")):
        with open(p, encoding="utf-8") as f:
            sizes[int(p.rsplit("-", 1)[1].split(".")[0])] = len(json.load(f))
    last = max(sizes)
    assert sum(sizes.values()) == total
    assert all(n == 10 for b, n in sizes.items() if b != last) and 1 <= sizes[last] <= 10


def test_text_file_sink_rerun_adds_no_lines(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    first = S.click_text_file_sink(spark, sf001, path).count()
    with pytest.raises(Exception):
        S.click_text_file_sink(spark, sf001, path)
    assert S.click_text_file_sink(spark, sf001, path, mode="overwrite").count() == first
    assert any(os.path.basename(p).startswith("bucket=2024-03-") for p in glob.glob(f"{path}/*"))


def test_load_clicks_quarantines_incomplete_rows(spark, odd):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "bad")
    good = C.load_clicks(spark, odd, quarantine_path=path).count()
    bad = spark.read.parquet(path)
    assert bad.where("user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL").count() == 0
    assert good + bad.count() == spark.read.parquet(f"{odd}/click_log.parquet").count()


def test_parse_fails_on_malformed_lines_unless_quarantined(spark, sf001):
    assert C.parse_click_lines(spark, sf001).where("NOT ok").count() > 0
    with pytest.raises(Exception, match="malformed click line"):
        C.parse_click_lines(spark, sf001, on_error="fail").collect()


def test_split_writes_one_folder_per_route(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "routes")
    routed = C.split_by_user(spark, sf001, path=path)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{path}/route=*")) == [
        "route=first", "route=other", "route=second"]
    assert spark.read.parquet(path).count() == routed.count()


def test_teardown_runs_once_per_task_even_on_failure(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    df = spark.range(0, 100, numPartitions=4).select(F.col("id").alias("seq"), F.col("id").alias("ts_ms"))

    def setup(index):
        return {"index": index}

    def teardown(state, index):
        with open(os.path.join(folder, f"down-{index}-{os.getpid()}-{id(state)}"), "w"):
            pass

    def boom(state, pdf):
        if (pdf["seq"] == 57).any():
            raise ValueError("boom")
        return pdf

    ok = map_with_lifecycle(df, setup, lambda s, pdf: pdf, teardown, "seq bigint, ts_ms bigint")
    assert ok.count() == 100
    downs = glob.glob(os.path.join(folder, "down-*"))
    assert sorted({os.path.basename(p).split("-")[1] for p in downs}) == ["0", "1", "2", "3"]
    with pytest.raises(Exception):
        map_with_lifecycle(df, setup, boom, teardown, "seq bigint, ts_ms bigint").collect()
    assert len(glob.glob(os.path.join(folder, "down-*"))) > len(downs)


@pytest.mark.parametrize("job,sql", [
    (W.approx_window_uv, "SELECT ts_ms - ((ts_ms % 60000) + 60000) % 60000 AS s, count(DISTINCT user_id) "
                         "FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1"),
    (W.approx_url_uv_daily, "SELECT url, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS s, count(DISTINCT user_id) "
                            "FROM click_log WHERE user_id IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2"),
])
def test_approximate_distinct_within_bound(spark, sf001, job, sql):
    _, exact = duck(sf001, sql)
    est = job(spark, sf001).collect()
    exact_by = {tuple(r[:-1]): r[-1] for r in exact}
    assert len(est) == len(exact_by)
    for r in est:
        key = (r["window_start"],) if "window_start" in r else (r["url"], r["day_start"])
        truth = exact_by[key]
        assert abs(r["approx_uv"] - truth) <= max(2, 0.05 * truth), (key, r["approx_uv"], truth)
