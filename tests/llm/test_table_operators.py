"""WARC archives, shards, mixes and the pipeline stages' keeping of columns."""

import base64
import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.llm import mixing, warc
from clickflow.llm.sharding import assign_shards

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, scratch):
    html = {1: "<p>é</p>", 2: "same", 3: "same", 4: None, 5: "", 7: "same",
            6: "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", 8: "line\n" * 1000}
    url = {1: "http://a/", 2: None, 3: "http://a/\r\nWARC-Type: x"}
    pages = spark.createDataFrame([(k, url.get(k, "http://b/"), v) for k, v in html.items()], PAGES)
    warc.write_archives(pages, f"{scratch}/warc")
    records = warc.read_archives(spark, f"{scratch}/warc")
    payloads = {int(r.key): bytes(r.payload) for r in records.collect() if r.record_type == "response"}
    rows = {int(r.key): r for r in warc.resolve_revisits(records).collect()}
    assert rows.keys() == html.keys()
    for key, text in html.items():
        payload = (text or "").encode()
        original = max(k for k, v in html.items() if (v or "") == (text or ""))
        assert payloads[original] == payload
        assert rows[key].payload_bytes == len(payload)
        assert rows[key].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[key].record_type == ("response" if key == original else "revisit")
        assert rows[key].refers_to == (None if key == original else str(original))
    assert rows[2].url is None and rows[3].url == "http://a/%0D%0AWARC-Type: x"


def test_large_pages_make_more_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_FILE", 10_000)
    pages = spark.createDataFrame([(i, None, "x" * 3000 + str(i)) for i in range(20)], PAGES).coalesce(1)
    warc.write_archives(pages, f"{scratch}/large")
    sizes = [os.path.getsize(f"{scratch}/large/{f}") for f in os.listdir(f"{scratch}/large") if f.startswith("part")]
    assert len(sizes) == 7 and max(sizes) < 12_500
    assert warc.read_archives(spark, f"{scratch}/large").count() == 20


def test_small_payloads_repeated_rows_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"),
                                   (4, "u", "abc"), (None, None, "z")], PAGES)
    warc.write_archives(pages, f"{scratch}/a", min_bytes=3)
    rows = warc.resolve_revisits(warc.read_archives(spark, f"{scratch}/a")).collect()
    assert Counter((r.key, r.record_type) for r in rows) == Counter({
        ("1", "response"): 1, ("2", "response"): 1, ("3", "revisit"): 1, ("4", "response"): 2,
        (None, "response"): 1})
    warc.write_archives(pages.limit(0), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0


def test_shards_are_contiguous_and_even(spark):
    sizes = [(i * 7 % 501, 16 + i * 13 % 90, "old") for i in range(501)] + [(None, 16, "old")] * 40
    df = spark.createDataFrame(sizes, "doc_id long, size long, shard string").repartition(5)
    rows = assign_shards(df, 7, "doc_id", "size").collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter(s[:2] for s in sizes)
    total = sum(s[1] for s in sizes)
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 7) <= 106
    assert assign_shards(df.limit(0), 7, "doc_id", "size").count() == 0


def capped_targets(sizes, weights, share, most):
    """Targets by plain resharing, for sizes in the order of their sources."""
    left, open_, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        total = sum(weights[i % len(weights)] for i in open_)
        for i in open_:
            targets[i] = left * weights[i % len(weights)] / total
        full = {i for i in open_ if targets[i] > most * sizes[i]}
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        open_ -= full
        if not full:
            break
    return targets


@pytest.mark.parametrize("share", [0.1, 1.5, 1.9, 3.0])
def test_targets_equal_plain_resharing(spark, share):
    names = ["", "Z", "a", "ab", "b", "é", "\uffee", "\U0001f600", None]  # by code point, NULL last
    sizes = [3, 1000, 0, 70, 500, 40, 8, 900, 25]
    rows = [(name, size, 0.5) for name, size in zip(names, sizes)][::-1]
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame(rows, "source string, size long, preference double"), share=share).collect()}
    assert [found[name] for name in names] == pytest.approx(capped_targets(sizes, (5, 2, 1), share, 2.0))


def test_draw_equals_a_plain_pareto_sample(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 30)
    rows = [(i, "ab"[i % 2], i * 37 % 101, (i * 7 % 11) / 10) for i in range(700)]
    frame = spark.createDataFrame(rows, "id long, source string, size long, preference double")
    numbers = {r.id: ((r.h % 2 ** 64 >> 11) + 0.5) / 2 ** 53
               for r in frame.select("id", F.xxhash64("id", F.lit(5)).alias("h")).collect()}
    drawn = {r.id: r for r in mixing.draw_copies(frame, share=1.0, seed=5).collect()}
    for source in "ab":
        own = [r for r in rows if r[1] == source]
        total, target = sum(r[2] for r in own), drawn[own[0][0]].target
        ratio, liking = target / total, sum(r[2] * r[3] for r in own) / total
        wanted = {r[0]: ratio + (r[3] - liking) * min(ratio, 2 - ratio) for r in own}
        copies = {i: int(w) for i, w in wanted.items()}
        left = target - sum(copies[r[0]] * r[2] for r in own)
        rank = lambda r: (numbers[r[0]] / (1 - numbers[r[0]])) / (wanted[r[0]] % 1 / (1 - wanted[r[0]] % 1))
        for r in sorted(own, key=rank):
            if r[2] <= left:
                copies[r[0]] += 1
                left -= r[2]
        assert {r[0]: drawn[r[0]].copies for r in own if r[2]} == {r[0]: copies[r[0]] for r in own if r[2]}


def test_copies_match_their_probabilities(spark):
    """Of many equal documents, each preference gets the share of copies that it asks for."""
    docs = spark.range(40_000).select("id", F.lit("a").alias("source"), F.lit(10).cast("long").alias("size"),
                                      (F.col("id") % 4 / 3).alias("preference"))
    means = mixing.draw_copies(docs, share=0.6).groupBy((F.col("id") % 4).alias("k")).agg(
        F.avg("copies").alias("mean")).orderBy("k").collect()
    assert [r["mean"] for r in means] == pytest.approx([0.3, 0.5, 0.7, 0.9], abs=0.02)


def test_mix_reaches_its_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    rows = [(i, "abc"[i % 3] if i % 7 else None, i * 37 % 101) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, source string, size long")
    drawn = mixing.draw_copies(df).collect()
    assert sorted((r.id, r.source, r["size"]) for r in drawn if r.source) == sorted(
        r for r in rows if r[1])
    assert len(drawn) == len(rows) and all(0 <= r.copies <= 2 for r in drawn)
    for source in ("a", "b", "c", None):
        own = [r for r in drawn if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 20
    again = mixing.draw_copies(df.repartition(3)).collect()
    assert {(r.id, r.copies) for r in again} == {(r.id, r.copies) for r in drawn}


def test_mix_goes_on_after_a_document_that_does_not_fit(spark, monkeypatch):
    """One document holds 45% of the words, and 40% are wanted."""
    monkeypatch.setattr(mixing, "SLICE_ROWS", 50)
    for long_one in range(0, 600, 150):
        rows = [(i, "a", 49_000 if i == long_one else 50 + i % 101) for i in range(600)]
        drawn = mixing.draw_copies(spark.createDataFrame(rows, "id long, source string, size long"),
                                   share=0.4).collect()
        assert len(drawn) == 600 and all(r.copies in (0, 1) for r in drawn)
        left = drawn[0].target - sum(r.copies * r["size"] for r in drawn)
        assert 0 <= left < min(r["size"] for r in drawn if not r.copies)


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(
        [(i, "w " * (i % 9), "ab"[i % 2], 1, 2) for i in range(60)] + [(99, None, None, 1, 2)],
        "doc_id long, text string, source string, copies int, n int")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    assert counts and max(counts.values()) <= 2
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_takes_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None if i % 2 else 7, f"text {i}", "a") for i in range(40)],
                                 "doc_id long, text string, source string")
    mixed = Counter(r.text for r in mixing.mix_documents(docs, share=2.0).collect())
    assert mixed == {f"text {i}": 2 for i in range(40)}
    some = Counter(r.text for r in mixing.mix_documents(docs, share=0.5).collect())
    assert sum(some.values()) == 20 and max(some.values()) == 1


def test_stages_handle_odd_documents(spark, scratch):
    """Made-up documents and labels, with NULLs, repeats and clashing column names."""
    pipeline = pytest.importorskip("corpus_pipeline")
    good = lambda i: " ".join(f"word{i * 100 + k}" for k in range(90)) + "."
    bad = lambda i: " ".join(f"word{i * 100 + k}###" for k in range(90))
    rows = [(i, good(i) if i % 3 else bad(i), "en", "s", 1) for i in range(90)]
    rows += [(100, None, None, None, None), (101, "", "en", "s", 0), (102, good(1), "en", "s", 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, stats string")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(60)] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    unlabelled = docs.where("doc_id >= 60 AND doc_id < 90")
    kept = pipeline.apply_quality_rules(spark, unlabelled, scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(60, 90) if i % 3]
    for _, stage in pipeline.STAGES[:3]:
        before, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == before
    assert sorted(r.doc_id for r in docs.collect()) == [i for i in range(90) if i % 3]
    empty = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0
