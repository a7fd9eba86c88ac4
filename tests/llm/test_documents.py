"""Text operators against brute force, on small texts made up for these tests."""

import os
import random
import re
from collections import Counter

import pytest
import tokenizers
from pyspark.sql import functions as F

from eventide.llm import bpe, decontaminate, lines, perplexity, pii, quality, secrets, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber basil cedar dune ember fjord grove heron inlet jetty knoll larch mossy north otter".split()


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, null ids and clashing column names."""
    long = sentence(1, 60_000)
    rows = [
        (1, sentence(2, 80)), (2, sentence(2, 80)), (3, None), (4, ""), (5, " \n\t"), (6, long), (7, long + " end"),
        (None, sentence(3, 70)), (8, "x"), (9, "ÀÉÎ ñandú Σίσυφος <|endoftext|> aaaa it's 42"), (9, "x"), (10, sentence(4, 90)),
    ]
    docs = spark.createDataFrame([(i, t, None if i == 8 else "en", "s", len(t or "")) for i, t in rows], DOCS)
    return docs.withColumns({"kept": F.lit("mine"), "n": F.lit(0), "spans": F.lit("own")})


def test_tokens_equal_the_library(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, codec = tokenizers.Tokenizer.from_file(path), bpe.Codec(spark, path)
    rows = odd_docs.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()
    for r in rows:
        expected = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == expected
        assert r["back"] == library.decode(expected, skip_special_tokens=False)
    assert odd_docs.limit(0).withColumn("ids", codec.encode("text")).count() == 0


def test_simhash_groups_equal_brute_force(spark, odd_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    texts = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    prints = [simhash.simhash(t, 4) for _, t in texts]
    least = [i for i, _ in texts]
    for _ in texts:
        least = [min((least[b] for b in range(len(texts)) if least[b] is not None and (prints[a] ^ prints[b]).bit_count() <= 4),
                     default=None) for a in range(len(texts))]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = [(r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in found]
    assert sorted(got, key=order) == sorted(zip([i for i, _ in texts], prints, least), key=order)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids[1] == ids[3] == ids[6] == ids[None] == 1 and not {2, 4, 5, 7} & set(ids)


def test_dense_groups_are_split_and_stay_whole(spark):
    """A chain of fingerprints, each one bit from the next, in buckets cut into small parts."""
    prints = [(1 << i) - 1 for i in range(60)]
    table = spark.createDataFrame(list(zip(prints, range(60))), "fp long, rep long")
    links = simhash.near_links(table, max_bucket=5)
    roots = simhash.connected_components(links).collect()
    assert {r["node"] for r in roots} == set(range(60)) and {r["root"] for r in roots} == {0}


def test_benchmark_passages_are_found(spark):
    passages = [sentence(100 + i, 30) for i in range(3)]
    edited = passages[1].replace("otter", "otters", 2).upper()
    docs = spark.createDataFrame(
        [(1, sentence(7, 200) + "\n" + passages[0] + " " + sentence(8, 50)), (2, edited), (3, sentence(9, 400)),
         (4, None), (5, ""), (6, passages[2][:60])], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(passages), (3, None), (4, ""), (5, "tiny")], "item_id long, text string")
    for block in (20_000, 2):
        found = decontaminate.contaminated(docs, items, items_at_once=block).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 0), (2, 1)]
    hit = next(r for r in found if r["doc_id"] == 1)
    text = decontaminate.normalized(docs.first()["text"])
    assert text[hit["start"]:hit["end"]].decode() == passages[0] and hit["edits"] == 0
    left = decontaminate.drop_contaminated(docs, items)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6]


def test_alignment_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(40):
        text = "".join(rng.choices("abc", k=60))
        part = list(text[20:40])
        for _ in range(rng.randrange(3)):
            part[rng.randrange(len(part))] = rng.choice(["", "x", "ab"])
        passage = "".join(part)
        row = [0] * (len(text) + 1)
        for i, c in enumerate(passage, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        import numpy as np
        edits, _ = decontaminate.align([passage.encode()], text.encode(), np.array([10]), 20)
        assert edits[0] == min(row)


def test_rule_counts():
    text = "a b c a b c\n\n# | x\n# | x\n  \nlast"
    assert perplexity.rule_counts(text) == (13, 16, 4, 1, 12)
    assert perplexity.rule_counts(None) == perplexity.rule_counts("") == (0,) * 5


def test_perplexity_rejects_only_outliers(spark, odd_docs):
    rows = [(i, sentence(i, 120), "en", "s", 0) for i in range(200)]
    rows += [(900, " ".join("".join(random.Random(i).choices("qzxjvkwQZ", k=6)) for i in range(90)), "en", "s", 0)]
    # an ordinary text with some foreign words and codes in it
    rows += [(200, sentence(200, 90) + " Übergröße für Äpfel 7f3a9c0e Žluťoučký kůň 4417-0032", "en", "s", 0)]
    judged = {r["doc_id"]: r for r in perplexity.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(judged[i]["kept"] for i in range(201)) and not judged[900]["kept"]
    odd = perplexity.judge(odd_docs)
    assert odd.count() == odd_docs.count() and odd.where("kept AND n_words < 50").count() == 0
    assert perplexity.judge(odd_docs.limit(0)).count() == 0


def test_perplexity_rejects_symbols_throughout_but_not_foreign_passages(spark):
    other = "Straße grün über Käse Jäger zwölf Öl schön Füße Mädchen Brücke Nächte kühl Möwe Gemüse früh Schnee Weg Zug".split()
    # made-up texts: ordinary ones in two languages, tables torn apart, and one that is half a quotation
    rows = [(i, sentence(i, 400), "en", "s", 0) for i in range(200)]
    rows += [(300 + i, " ".join(random.Random(i).choices(other, k=400)), "de", "s", 0) for i in range(50)]
    rows += [(400 + i, re.sub(r"(\w+ \w+ \w+) ", r"\1| ", sentence(400 + i, 400)), "en", "s", 0) for i in range(5)]
    rows += [(500, sentence(500, 200) + " " + " ".join(random.Random(5).choices(other, k=220)), "en", "s", 0)]
    rejected = perplexity.judge(spark.createDataFrame(rows, DOCS)).where("NOT kept").select("doc_id", "base_failed").collect()
    assert sorted(tuple(r) for r in rejected) == [(400 + i, False) for i in range(5)]


def test_a_model_in_blocks_scores_like_a_whole_one(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(perplexity, "SYMBOLS_AT_ONCE", 5000)
    model = perplexity.train(odd_docs)
    whole, parts = (
        sorted((r["doc_id"] or 0, r["text"] or "", r["log_perplexity"] or 0.0)
               for r in perplexity.with_log_perplexity(odd_docs, model, entries_at_once=n).collect())
        for n in (1 << 24, max(1, model.count() // 3))
    )
    assert [w[:2] for w in whole] == [p[:2] for p in parts]
    assert [w[2] for w in whole] == pytest.approx([p[2] for p in parts]) and max(w[2] for w in whole) > 0


def test_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(sentence(i, 50), "en") for i in range(20)], "text string, lang string")
    model = perplexity.kneser_ney(perplexity.count_ngrams(docs))
    sums = model.groupBy(F.shiftright("gram", perplexity.SYMBOL_BITS)).agg(F.sum("p").alias("s"))
    assert sums.where("s > 1.000001 OR s <= 0").count() == 0


def test_boilerplate_lines(spark):
    menu = "Home | About"
    rows = [(i, f"{menu}\nstory {i}\n\nshared once" if i < 2 else f"{menu}\nstory {i}", "en", "a", 0) for i in range(20)]
    rows += [(100, menu, "en", "b", 0), (101, None, "en", "a", 0), (102, "", "en", None, 0)]
    out = {r["doc_id"]: r for r in lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), max_ratio=0.5).collect()}
    assert len(out) == len(rows)
    assert out[0]["text"] == "story 0\n\nshared once" and out[5]["n_dropped_lines"] == 1
    assert out[100]["text"] == menu and out[101]["text"] is None and out[102]["text"] == ""


def test_copied_pages_keep_their_lines(spark):
    copied = "first line\nsecond line\nthird line"
    rows = [(i, copied if i % 2 else f"Home | About\nstory {i}", "en", "a", 0) for i in range(40)]
    out = lines.drop_boilerplate(spark.createDataFrame(rows, DOCS), max_ratio=0.5).collect()
    assert all(r["text"] == (copied if r["doc_id"] % 2 else f"story {r['doc_id']}") for r in out)


def test_secret_forms_and_random_strings(spark):
    # invented credentials
    key = "".join(random.Random(3).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    text = f'Token: "abc123def" é AKIA{"Q7" * 10} {"0a" * 20} key {key} zzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzzz11 pass'
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "secret=ab")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs).collect()}
    values = [(s["kind"], text[s["start"]:s["end"]]) for s in found[1]]
    assert values[0] == ("assign", 'Token: "abc123def') and ("random", key) in values
    assert [k for k, _ in values if k != "random"] == ["assign", "access", "hex"]
    assert not any(v.startswith("zzzz") for _, v in values)
    assert found[2] == found[3] == found[4] == []


def test_random_keys_without_digits_are_secrets(spark):
    # invented keys
    keys = ["".join(random.Random(i).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", k=24)) for i in range(5)]
    names = ["getUserAccountSettings", "AbstractSingletonProxyFactoryBean", "src/main/java/MyClassName", "Incomprehensibilities"]
    docs = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(keys + names)], "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == {i: [("random", 4, 28)] if i < 5 else [] for i in range(9)}


def test_pseudonyms_keep_format_and_links(spark):
    # invented personal data
    values = ["4111 1111 1111 1111", "4111111111111111", "4111111111111112", "10.0.0.255", "+1 (212) 555-0100",
              "2024-02-29", "29.02.2024", "zoe@shop.example", "999.1.1.1", "31/31/2024"]
    docs = spark.createDataFrame([(i, f"see {v}, ok") for i, v in enumerate(values)] + [(98, None), (99, "no data 12")], "doc_id long, text string")
    out = {r["doc_id"]: r for r in pii.pseudonymize(docs, "key").collect()}
    new = [out[i]["text"][4:-4] for i in range(len(values))]
    digits = [re.sub(r"\D", "", v) for v in new]
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(values[:3] + values[4:7], new[:3] + new[4:7]))
    assert digits[0] == digits[1] != digits[2]
    luhn = spark.createDataFrame([(d,) for d in digits[1:3]], "d string").selectExpr("luhn_check(d)").collect()
    assert [r[0] for r in luhn] == [True, False]
    assert all(int(x) < 256 for x in new[3].split(".")) and new[5].split("-") == new[6].split(".")[::-1]
    assert new[8:] == values[8:] and not set(new[:8]) & set(values[:8])
    assert out[98]["text"] is None and out[99]["text"] == "no data 12" and out[99]["n_pseudonyms"] == 0


def test_national_numbers_get_pseudonyms(spark):
    # invented or published example numbers
    values = ["(212) 555-0100", "+1 212 555 0100", "030/1234567", "+49 30 1234567", "01 23 45 67 89", "123-45-6789",
              "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "AB12CDEFGHIJ", "000-12-3456"]
    docs = spark.createDataFrame([(i, f"see {v}, ok") for i, v in enumerate(values)], "doc_id long, text string")
    new = [r["text"][4:-4] for r in pii.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    assert [re.sub(r"\d", "0", v) for v in new] == [re.sub(r"\d", "0", v) for v in values]
    assert not set(new[:9]) & set(values) and new[9:] == values[9:]
    digits = [re.sub(r"\D", "", v) for v in new]
    assert "1" + digits[0] == digits[1] and "49" + digits[2][1:] == digits[3] and digits[6] == digits[7]
    assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", new[5])
    assert all(int("".join(str(int(c, 36)) for c in v[4:] + v[:4])) % 97 == 1 for v in (new[6], new[8]))


def test_pseudonyms_are_a_permutation(spark):
    pairs = spark.range(35).select((F.col("id") / 7).cast("long").alias("a"), (F.col("id") % 7).alias("b"))
    moved = pairs.select(pii.feistel(F.col("a"), F.col("b"), F.lit(5), F.lit(7), "k").alias("x"))
    assert moved.distinct().count() == 35 and moved.where("x.a >= 5 OR x.b >= 7").count() == 0


def test_flat_trees_score_like_the_model(spark):
    good = [(quality.statistics(sentence(i, 60).capitalize() + "."), 1) for i in range(60)]
    bad = [(quality.statistics("BUY!! " * (20 + i)), 0) for i in range(60)]
    rows = spark.createDataFrame(good[:40] + bad[:40], "statistics array<double>, label int")
    trees = quality.fit(rows)
    held_out = spark.createDataFrame(good[40:] + bad[40:], "statistics array<double>, label int")
    scored = held_out.withColumn("score", quality.score(trees, held_out)).collect()
    assert all((r["score"] >= 0.7) == (r["label"] == 1) for r in scored)
    assert quality.statistics(None) == quality.statistics(" ") == [0.0] * len(quality.STATISTICS)
