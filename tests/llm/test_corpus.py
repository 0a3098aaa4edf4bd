"""Corpus operators against brute force, round trips and their defined results for odd rows."""

import itertools
import math
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortkit.llm import (bpe, line_quality, near_duplicates, packing, quality_model, similar_vectors,
                           toxicity, url_lists, warc)
from cohortkit.llm.tokenizers_io import read_tokenizer
from cohortkit.operators.bitmaps import probably_in, surely_not_in

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "sh", "v", "po", "ga", "lim")]


def invented(seed: int, n: int) -> str:
    """Invented prose for the tests."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: plain, copied, edited, null, empty, blank, very long, and with odd characters."""
    base = invented(1, 200).split()
    edited = [*base[:100], "changed", *base[101:]]
    return [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited).upper()), (4, None), (5, ""), (6, " \n\t "),
            (7, "one"), (8, "One"), (9, invented(2, 30_000)), (10, "é ß <|endoftext|>x\x1c　I'll 12½ 🇩🇪"),
            (11, invented(3, 50))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "h", 0) for i, t in texts], "doc_id long, text string, source string, length int")


def test_packing_covers_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    spec = read_tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, spec, length=256, windows=4).collect()
    library = Tokenizer.from_str(spec)
    for doc, text in texts:
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        group = list(group)
        size = sum(r.length for r in group)
        assert size <= 256 and size & (size - 1) == 0
        assert [r.offset for r in group] == [0, *itertools.accumulate(r.length for r in group)][:-1]


def test_bpe_equals_the_library(docs, texts):
    from tokenizers import Tokenizer

    spec = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    encoded = docs.select("doc_id", bpe.encode_texts(F.col("text"), spec).alias("ids"))
    rows = {r.doc_id: r for r in encoded.withColumn("text", bpe.decode_ids(F.col("ids"), spec)).collect()}
    for doc, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[doc].ids == ids and rows[doc].text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, docs, width):
    rng = np.random.default_rng(width)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for i in range(100, 160):  # copies with a growing number of changed words
        words = invented(i // 20, 120).split()
        for at in rng.integers(0, 120, i % 12):
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().encode().split()
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    least = {d: d for d in sets}
    for a, b in sorted(itertools.combinations(sorted(sets), 2)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((least[a], least[b]))
            least = {d: low if x == high else x for d, x in least.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(s), least[d], least[d] == d) for d, s in sets.items()}


def test_near_duplicates_among_pages_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(155))
    rows = []
    for i in range(600):  # invented pages: i and i + 300 share 9 of their 25 own words, a similarity of 0.83; all others have 0.76
        own = [f"p{i % 300}x{k}" if k < 9 else f"q{i}x{k}" for k in range(25)]
        rows.append((i, f"{template} {' '.join(own)}"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 300 for i in range(600)}


def test_line_quality(spark):
    shared = "this line of several words stands in every document of the host as a footer"
    rows = [(i, f"{invented(i, 40)}\n{shared}") for i in range(100)]
    rows += [(150 + i, f"w{i}\n{shared}\n{shared}") for i in range(3)]
    rows += [(200 + i, invented(77, 60)) for i in range(40)]  # one document, copied often
    rows += [(300, "same words again and again here now " * 9), (301, None), (302, "a #%b\n\na #%b\n"),
             (303, f"{invented(9, 40)} {invented(9, 40).upper()}")]
    found = {r.doc_id: r for r in line_quality.quality_verdicts(
        spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, source string")).collect()}
    assert all(found[i].kept and found[i].removed_words == 15 for i in range(100))
    assert all(found[i].removed_lines == [1] for i in range(100)) and found[150].removed_lines == [1, 2]
    assert found[301].removed_lines is None and found[302].removed_lines is None
    assert all(found[150 + i].removed_words == 30 and not found[150 + i].kept for i in range(3))
    assert all(found[200 + i].kept and not found[200 + i].removed_words for i in range(40))
    assert found[300].base_failed and found[300].n_repeat_words == 63
    assert found[303].n_repeat_words == 0 and found[303].kept
    assert (found[301].n_words, found[301].kept) == (0, False)
    assert (found[302].n_words, found[302].word_chars, found[302].n_symbols, found[302].n_dup_lines) == (4, 8, 4, 1)


def test_pages_of_little_but_a_notice_are_no_copies(spark):
    rows = [(i, f"page number w{i}\n{invented(5, 60)}", "h") for i in range(50)]
    found = line_quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [(r.removed_words, r.kept) for r in found] == [(60, False)] * 50


def test_shared_lines_leave_the_pipeline(spark):
    shared = "this line of several words stands in every document of the host as a footer"
    rows = [(i, f"{invented(i, 40)}\n{shared}", "h", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = corpus_pipeline.drop_poor(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in found} == {i: (invented(i, 40), len(invented(i, 40))) for i in range(30)}


def test_rows_are_judged_one_by_one(spark):
    text = invented(8, 40)
    rows = [(1, text, "h", 5), (1, text, "h", 5), (1, None, "h", 5), (None, invented(10, 40), None, 5), (None, invented(9, 40), "h", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    found = line_quality.quality_verdicts(docs.withColumn("row", F.lit("x")).withColumn("line", F.lit(1))).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in found) == [(0, True), (0, True), (1, False), (1, True), (1, True)]
    kept = corpus_pipeline.drop_poor(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, rows[:2] + rows[3:]))
    assert sorted(map(str, map(tuple, corpus_pipeline.drop_copies(spark, docs, "").collect()))) == sorted(map(str, rows[1:]))


def test_listed_rows_are_told_from_the_others(spark):
    rows, keys = spark.range(0, 5000), spark.range(0, 5000, 10)
    listed, others = ({r.id for r in f(rows, keys, "id").collect()} for f in (probably_in, surely_not_in))
    assert listed | others == set(range(5000)) and not listed & others
    assert listed >= set(range(0, 5000, 10)) and len(listed) < 600
    assert surely_not_in(rows, keys.limit(0), "id").count() == 5000


def test_pipeline_runs_through(spark, tmp_path, monkeypatch):
    rows = [(i, f"{invented(i % 35, 60)} {'grobnak ' if i % 5 == 0 else ''}{invented(70 + i % 35, 30)}", "h", 9) for i in range(70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").withColumn("lang", F.lit("xx"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))  # invented insults and labels
    spark.createDataFrame([(i, int(i % 5 == 0), 1) for i in range(70)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id % 35 for r in packed.select("doc_id").distinct().collect()} == {i for i in range(35) if i % 5}
    assert packed.select("doc_id").distinct().count() == 28


def test_url_lists_hold_between_changes(spark):
    changes = spark.createDataFrame(
        [("a", "Bad.org", "add", "2024-01-10"), ("a", "bad.org", "remove", "2024-02-10"), ("a", "bad.org", "add", "2024-03-10"),
         ("b", "x.bad.org", "add", "2024-02-01"), ("b", None, "add", "2024-01-01")],
        "list_name string, domain string, action string, changed_at string").withColumn("changed_at", F.to_timestamp("changed_at"))
    captures = [(1, "http://x.bad.org/p", "2024-01-09"), (2, "https://u@X.bad.org:80/", "2024-01-10"),
                (3, "http://bad.org", "2024-02-10"), (4, "http://x.bad.org", "2024-03-11"), (5, None, "2024-03-11"),
                (6, "http://notbad.org", "2024-03-11"), (7, "http://bad.org", None)]
    rows = spark.createDataFrame(captures, "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    found = {r.page_id: (r.listed, r.n_entries, r.domain) for r in url_lists.listed_captures(rows, changes).collect()}
    assert found == {1: (False, 0, None), 2: (True, 1, "bad.org"), 3: (False, 0, None), 4: (True, 2, "x.bad.org"),
                     5: (False, 0, None), 6: (False, 0, None), 7: (False, 0, None)}


def test_archives_round_trip(spark, tmp_path):
    html = [f"<p>{invented(i % 30, 60)}</p>" for i in range(60)] + [None, "", "\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", x) for i, x in enumerate(html)], "page_id long, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "w"))
    found = {int(r.record_id.rsplit(":")[-1]): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for i, text in enumerate(html):
        first = next(j for j, x in enumerate(html) if (x or "") == (text or ""))
        payload = (text or "").encode()
        assert found[i].payload_bytes == len(payload)
        assert found[i].record_type == ("response" if first == i else "revisit")
        assert found[i].refers_to == (None if first == i else f"urn:page:{first}")
        assert bytes(found[i].payload) == (payload if first == i else b"")
    archive = next(p for p in sorted((tmp_path / "w").iterdir()) if p.name.startswith("part"))
    whole = archive.read_bytes()
    with pytest.raises(ValueError):  # an archive that was cut off for this test
        list(warc.read_frames(whole[:-20]))


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.2 * rng.normal(size=16)).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[0][1]) for i in range(5)]
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, []), (504, [None] * 16)]
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), leaf=60).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    got = np.array([found[i].n_links for i, _ in vectors])
    assert (got <= links).all() and got.sum() >= 0.98 * links.sum() and links.sum() > 400
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_toxic_words_are_found_in_disguise(spark):
    # invented insults, and labels made up for this test
    rows = [(i, invented(i, 60) + (" grobnak " if i % 4 == 0 else " ") + invented(900 + i, 20)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    tests = [invented(5, 50) + x for x in (" Gr0bnаk!", " grobnak-like", "")] + ["", None]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in tests], "t string").select(
        toxicity.toxicity_score(F.col("t"), lexicon)).collect()]
    assert min(scores[:2]) > 0.5 and max(scores[2:]) < 0.3
    spared = toxicity.lexicon_hits(F.col("t"), ["trash"], ("trash can",))
    assert [r[0] for r in spark.createDataFrame([("a trash can",), ("you trash",)], "t string").select(spared["hits"]).collect()] == [[], [0]]


def test_quality_model_on_held_out_texts(data_root, spark):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality_model.quality_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
