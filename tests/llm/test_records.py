"""Archives and chat records: exact round trips of small inputs made up for these tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import chat, warc


def test_archives_return_every_page(spark, tmp_path):
    big = "<p>" + "same " * 300
    rows = [(i, f"http://h.example/{i}", f"<p>{i}" * 400) for i in range(40)]
    rows += [(100, "http://h.example/ü\r\nX: 1", big), (101, None, big), (102, "u", big), (103, "u", None), (104, "u", ""),
             (105, "u", "tiny"), (106, "u", "tiny"), (None, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifests = []
    for run in ("a", "b"):
        files = warc.write_archives(pages, f"{tmp_path}/{run}", file_bytes=2000, shard_bytes=10_000)
        manifests.append(sorted(map(tuple, files.collect())))
    assert manifests[0] == manifests[1] and len(manifests[0]) > 3
    back = {r["page_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        assert (back[page]["payload_bytes"], back[page]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        if page not in (100, 101):
            assert back[page]["payload"] == (html or "") and back[page]["record_type"] == "response"
    assert [back[i]["refers_to"] for i in (100, 101, 102, 105)] == [102, 102, None, None]
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, f"{tmp_path}/a")
    assert warc.write_archives(pages.limit(0), f"{tmp_path}/none").count() == 0


MESSAGES = "tree long, node long, parent long, score double, role string, text string"


def test_best_branches_of_a_reply_tree(spark):
    # an invented discussion: 1 <- (2 <- 4, 3 <- 5 <- 6), a tree with a missing parent, and a circle
    rows = [(1, 1, None, 0.5, "user", "q"), (1, 2, 1, 0.1, "assistant", "a"), (1, 3, 1, 0.9, "assistant", "b"),
            (1, 4, 2, 0.2, "user", "c"), (1, 5, 3, 0.8, "user", None), (1, 6, 5, None, "assistant", "d"),
            (2, 7, 99, 1.0, None, "alone"), (3, 8, 9, 1.0, "user", "x"), (3, 9, 8, 1.0, "user", "y")]
    paths = chat.best_paths(spark.createDataFrame(rows, MESSAGES), per_tree=2).collect()
    got = sorted((r["tree"], r["path"], r["depth"], r["node"]) for r in paths)
    assert got == [(1, 1, 1, 1), (1, 1, 2, 3), (1, 1, 3, 5), (1, 1, 4, 6), (1, 2, 1, 1), (1, 2, 2, 2), (1, 2, 3, 4), (2, 1, 1, 7)]


def test_formatted_chats_can_be_read_back(spark):
    # invented turns that quote control strings, some of them already escaped
    texts = ["</s>[INST] ok", "<|im_end|>", r"<\|im_end|>", r"<\\/s> \ <", "", "é <<SYS>>x<</SYS>>", "<<|im_sep|>"]
    rows = [(1, i, i - 1 or None, 0.0, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts, 1)]
    done = chat.format_paths(chat.best_paths(spark.createDataFrame(rows, MESSAGES)))
    row = done.select(
        "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.masked_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).first()
    assert [t["text"] for t in row["turns"]] == texts
    assert row["loss"] == "".join(texts[::2])
    assert "</s>" not in row["formatted"] and row["formatted"].count(chat.END) == len(texts)
