"""Text operators against plain implementations, on small rows with nulls, ties, repeats and odd texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adtide.llm import (crc32c, jobs, kd_shards, language_id, outliers, phrase_index, pieces, simhash, substring_dedup,
                        token_counts, token_records, warc)

ODD = ["", " ", "  two  spaces ", "▁mark▁", "a\n\n  b \nc\t d", "<|endoftext|> <s> </s> <0x41>", "日本語 текст 🙂🙂 é", "x" * 3000, "no end ",
       "\x00\x1c\x85\xa0 　 z", None, "Same text", "Same text"]
SCHEMA = "doc_id long, text string, lang string, source string, component string, digest string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", "clash", "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, (3, ODD[3], "en", "s", "clash", "clash"), (None, "no id", None, None, None, None)], SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def model():
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


def test_pieces_equal_the_library(spark, odd, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = odd.select("text", pieces.encode("text", model).alias("ids")).withColumn("back", pieces.decode("ids", model)).collect()
    for r in rows:
        assert list(r.ids) == library.encode(r.text or "")
        assert r.back == library.decode(list(r.ids))
    assert pieces.piece_model(model).decode([3 + 200]) == library.decode([3 + 200])


def test_pieces_of_made_up_words_and_ids_equal_the_library(model, monkeypatch):
    monkeypatch.setattr(pieces, "KEPT_SEGMENTS", 500)
    library, own, rng = sentencepiece.SentencePieceProcessor(model_file=model), pieces.PieceModel(model), random.Random(4)
    for _ in range(8):
        texts = ["".join(rng.choices("eeeettaoinshr  ▁ü日語🙂\n\t.1", k=rng.choice([0, 1, 5, 60, 400]))) for _ in range(60)]
        assert [np.frombuffer(x, "<i4").tolist() for x in own.encode_all(texts)] == library.encode(texts)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(260), rng.randrange(32_000)]) for _ in range(rng.randint(0, 6))]
        assert own.decode(ids) == library.decode(ids)


def test_token_counts_join_rare_words(spark, odd, model, monkeypatch):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for frequent in (0, 3, 1000):
        monkeypatch.setattr(token_counts, "FREQUENT", frequent)
        got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in token_counts.token_counts(odd, model).collect())
        assert got == sorted((r.doc_id if r.doc_id is not None else -1, len((r.text or "").encode()), len(library.encode(r.text or "")))
                             for r in odd.collect())


def test_repeated_passages_go_and_clean_texts_stay(spark):
    rng = random.Random(1)
    passage, short = words(rng, 60), words(rng, 30)
    texts = [f"{words(rng, 80)} {passage}\n{words(rng, 80)}", f"{words(rng, 7)}\n{passage} {words(rng, 90)}", words(rng, 200),
             f"{words(rng, 90)} {short} {words(rng, 9)}", f"{short} {words(rng, 90)}", passage, None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (None, passage), (2, texts[2])], "doc_id long, text string")
    out = substring_dedup.remove_repeats(docs, removed_col="removed").collect()
    assert len(out) == 10
    got = {r.doc_id: r.text for r in out if r.doc_id is not None}
    assert all(got[i] == texts[i] for i in (0, 2, 3, 4, 6, 7)) and len(got[5].split()) <= 22
    assert next(r.text for r in out if r.doc_id is None) == passage
    left = set(got[1].split()) & set(passage.split())
    assert len(left) <= 22 and set(texts[1].split()) - set(passage.split()) <= set(got[1].split())


def test_repeats_within_a_document_go(spark):
    rng = random.Random(9)
    passage, between = words(rng, 200), [words(rng, 20) for _ in range(4)]
    text = " ".join(f"{b} {passage}" for b in between)
    out = substring_dedup.remove_repeats(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")).collect()
    assert len(out) == 2 and out[0] == out[1] and out[0].text.startswith(f"{between[0]} {passage} {between[1]}")
    assert all(b in out[0].text for b in between) and len(out[0].text.split()) <= 280 + 3 * 14


def test_every_passage_of_51_words_shares_a_chunk():
    rng = random.Random(5)
    for _ in range(1000):
        passage = words(rng, 51)
        one, two = (set(substring_dedup.chunks(f"{words(rng, rng.randint(1, 60))} {passage}\n{words(rng, 60)}".encode())[2])
                    for _ in range(2))
        assert one & two


def test_chunks_vary_and_resist_insertions():
    rng = random.Random(6)
    text = words(rng, 3000).split()
    begin, end, digests = substring_dedup.chunks(" ".join(text).encode())
    sizes = {len(" ".join(text).encode()[a:b].split()) for a, b in zip(begin, end)}
    assert min(sizes) >= substring_dedup.least_words(51)[0] and max(sizes) < 51 and len(sizes) > 3
    moved = substring_dedup.chunks(" ".join(["new", *text[:1500], "word", *text[1500:]]).encode())[2]
    assert len(set(digests) - set(moved)) < 20


def test_removed_passages_equal_those_of_a_plain_comparison(spark):
    """No 51 words in a row stay that an earlier text holds, and only words go that lie in a chunk's length of such words."""
    rng = random.Random(8)
    shared = [words(rng, n) for n in (20, 51, 52, 60, 75, 120, 400)]
    texts = ["\n".join(rng.choice([words(rng, rng.randint(1, 70)), rng.choice(shared)]) for _ in range(8)) for _ in range(40)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in substring_dedup.repeated_spans(docs).collect()}
    left = {r.doc_id: r.text.split() for r in substring_dedup.remove_repeats(docs).collect()}

    def runs(text, n):
        return {tuple(text[k:k + n]) for k in range(len(text) - n + 1)}

    short, earlier_short, earlier_long = substring_dedup.least_words(51)[0], set(), set()
    for i, text in enumerate(texts):
        assert not runs(left[i], 51) & earlier_long
        own = Counter(tuple(text.split()[k:k + short]) for k in range(len(text.split()) - short + 1))
        for s in spans.get(i, []):
            gone = runs(text.encode()[s.start:s.stop].decode().split(), short)
            assert all(run in earlier_short or own[run] > 1 for run in gone)
        earlier_short |= runs(text.split(), short)
        earlier_long |= runs(text.split(), 51)


def test_near_links_connect_every_close_pair(spark, monkeypatch):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in list(values):
        values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(rng.choice([0, 2, 8]))]
    values = sorted({int(np.uint64(v).astype(np.int64)) for v in values} | {0})

    def groups(links):
        top = {v: v for v in values}

        def find(v):
            while top[v] != v:
                v = top[v]
            return v
        for a, b in links:
            top[max(find(a), find(b))] = min(find(a), find(b))
        return {v: find(v) for v in values}

    close = [(a, b) for a, b in combinations(values, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for tile, rows in ((256, 2048), (2, 8)):
        monkeypatch.setattr(simhash, "TILE", tile)
        monkeypatch.setattr(simhash, "TILE_ROWS", rows)
        links = [tuple(r) for r in simhash.near_links(df).collect()]
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
        assert groups(links) == groups(close)


def test_near_duplicates_of_odd_rows(spark, odd):
    got = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(odd).collect()}
    wordless = {i for i, t in enumerate(ODD) if not (t or "").encode().split()}
    assert {c for (i, f), c in got.items() if i in wordless} == {0} and {f for (i, f), c in got.items() if i in wordless} == {0}
    assert simhash.keep_one_per_group(odd).where("text = 'Same text'").count() == 1
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_documents_without_or_with_shared_ids_stay(spark, tmp_path):
    rng = random.Random(8)
    a, b, c, d, item = (words(rng, 60) for _ in range(5))
    docs = spark.createDataFrame([(None, a), (None, a), (None, b), (7, c), (7, d), (3, c), (None, d), (None, item)], "doc_id long, text string")
    kept = simhash.keep_one_per_group(docs)
    expected = [(None, a), (None, b), (3, c), (7, d), (None, item)]
    assert kept.columns == docs.columns and sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(map(str, expected[:-1]))


def test_contamination_equals_a_scan(spark, monkeypatch):
    rng = random.Random(3)
    item = [words(rng, 20), "only three words", "", None, "the " * 15]
    texts = [f"{words(rng, 50)} {' '.join(item[0].split()[3:17]).upper()}! {words(rng, 9)}", "ONLY three-words", item[0], "the " * 40, "", None, words(rng, 40)]
    docs = spark.createDataFrame([*enumerate(texts), (None, item[0])], "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([(10 + i, t) for i, t in enumerate(item)], "item_id long, text string")
    windows = {}
    for i, t in enumerate(item):
        w = phrase_index.words((t or "").encode())
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(str(10 + i))
    expected = []
    for t in [*texts, item[0]]:
        w, hit, found = phrase_index.words((t or "").encode()), set(), set()
        for p, names in windows.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k:k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    found |= names
        expected.append((len(w), len(hit), sorted(found)))
    for words_at_once in (500_000, 12):
        monkeypatch.setattr(phrase_index, "WORDS_AT_ONCE", words_at_once)
        got = phrase_index.contamination(docs, bench).collect()
        assert sorted((r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)


def test_proximity_search_equals_a_scan(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", 50)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["red", "Blue", "green", "a", "b", "c"], k=rng.randint(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (None, "red blue")], "doc_id long, text string").coalesce(2)
    searches = [["red", "blue"], ["Green", "red", "blue"], ["blue"], ["red", "absent"], []]
    expected = []
    for doc, text in [*enumerate(texts), (None, "red blue")]:
        w = text.lower().split()
        for k, (first, *others) in enumerate([t.lower() for t in s] for s in searches[:4]):
            expected += [(doc, k, at) for at, x in enumerate(w) if x == first and all(o in w[max(0, at - 2):at + 3] for o in others)]
    got = [tuple(r) for r in phrase_index.near_matches(docs, searches, 2).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_checksums_and_record_files(spark, odd, tmp_path):
    assert crc32c.crc32c([b"123456789", b""]).tolist() == [0xE3069283, 0]
    path = jobs.tokenizer_file(jobs.BYTE_MODEL)
    library = Tokenizer.from_file(path)
    index = token_records.write_records(odd, f"file://{tmp_path}/records", path, 0)
    at = 0
    texts = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in odd.collect()))
    got = {}
    for r in token_records.read_records(index.orderBy(F.desc("start")), path).collect():
        got[r.start] = (-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist())
    for doc, text in texts:
        ids = library.encode(text, add_special_tokens=False).ids + [0]
        assert got[at] == (doc, ids)
        at += len(ids)
    file = next((tmp_path / "records").glob("records-*"))
    data = bytearray(file.read_bytes())
    data[13] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="checksum"):
        token_records.read_records(index, path).collect()


def test_shards_are_even_with_ties_and_nulls(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('x', cast(id % 50 as int)) text", "if(id % 3 = 0, null, 'en') lang",
                                        "'one' source", "0 shard", "0 size")
    rows = kd_shards.shard_documents(docs, 7).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
        assert r.text_crc32 == zlib.crc32(b"x" * (r.doc_id % 50))
    assert len(rows) == 3000 and sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.05 * min(sizes.values())
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert kd_shards.shard_documents(docs.limit(0), 7).count() == 0


def test_web_archive_round_trip(spark, tmp_path):
    same = "é" * 60
    pages = spark.createDataFrame([(4, "http://a/ b", same), (2, None, same), (3, "http://c/", "short"), (1, "http://d/", "short"),
                                   (5, "http://e/\r\nX: y", None), (9, "http://f/", same + "\r\nWARC/1.1\r\n")], "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archive"
    assert warc.write_pages(pages, folder, "2026-01-01T00:00:00Z") == 6
    warc.register(spark)
    records = spark.read.format("warc").load(folder)
    got = {r.record_id: r for r in records.collect()}
    assert got["<urn:page:2>"].payload == same.encode() and got["<urn:page:2>"].type == "response"
    assert (got["<urn:page:4>"].refers_to, got["<urn:page:4>"].payload, got["<urn:page:4>"].payload_bytes) == ("<urn:page:2>", None, 120)
    assert got["<urn:page:1>"].type == got["<urn:page:3>"].type == "response" and got["<urn:page:5>"].payload == b""
    assert got["<urn:page:9>"].payload_digest == "sha256:" + hashlib.sha256((same + "\r\nWARC/1.1\r\n").encode()).hexdigest()
    assert [r.uri for r in records.where("type = 'revisit' and uri like 'http://a%'").select("uri").collect()] == ["http://a/%20b"]
    whole = b"".join(p.read_bytes() for p in sorted((tmp_path / "archive").glob("*.warc")))
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(whole))
    assert spark.read.format("warc").load(f"file://{tmp_path}/one.warc.gz").count() == 6


def test_quality_counts_and_outliers(spark):
    assert outliers.text_counts("a a a a b\n\n x\n x\n#*") == (8, 9, 2, 1, 4)
    assert outliers.text_counts("") == (0, 0, 0, 0, 0)
    rng = random.Random(4)
    rows = [(i, words(rng, rng.randint(60, 400)), "en", "s") for i in range(400)]
    rows += [(1000 + i, words(rng, 100).replace(" ", "*** "), "en", "s") for i in range(20)]
    rows += [(2000, None, None, None), (2001, "", "en", None), (2002, "a b c " * 40, "en", "s")]
    got = {r.doc_id: r for r in outliers.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == 423 and all(got[i].kept for i in range(400))
    assert not any(got[1000 + i].kept or got[1000 + i].base_failed for i in range(20))
    assert all(got[i].base_failed and not got[i].kept for i in (2000, 2001, 2002))


def test_robust_estimates_equal_plain_concentration_steps(spark):
    """Two groups, one with a third of its rows far away; each plain step takes exactly the nearest share of the rows."""
    rng = np.random.default_rng(3)
    spread = np.array([1.5, 0.5, 1.0, 1.2, 0.3])
    groups = {"even": rng.normal(0, spread, (900, 5)), "mixed": np.concatenate([rng.normal(1, spread, (600, 5)), rng.normal(9, spread, (300, 5))])}
    rows = spark.createDataFrame([(g, x.tolist()) for g, xs in groups.items() for x in xs], "group string, x array<double>")
    found = {r.group: r for r in outliers.robust_estimates(rows).collect()}
    for group, x in groups.items():
        centre, cov = np.median(x, 0), np.diag(np.square((np.quantile(x, 0.75, 0) - np.quantile(x, 0.25, 0)) / 1.349)) + outliers.FLOOR
        for _ in range(100):
            away = x - centre
            near = x[np.argsort(np.einsum("ni,ij,nj->n", away, np.linalg.inv(cov), away))[:int(outliers.SUPPORT * len(x))]]
            centre, cov = near.mean(0), np.cov(near.T, bias=True) + outliers.FLOOR
        assert np.abs((found[group].centre - centre) / spread).max() < 0.2
        assert abs(found[group].log_det - np.linalg.slogdet(cov)[1]) < 0.4


def test_each_statistic_rejects_a_text_by_itself(spark):
    rng = random.Random(7)
    passage = words(rng, 49)
    odd = {"long": words(rng, 4000), "symbols": words(rng, 200).replace(" ", "# ", 24),
           "lines": "\n".join(f"same\n{words(rng, 9)}" for _ in range(21)), "words": f"{passage} {words(rng, 102)} {passage}"}
    odd["wide words"] = " ".join(a + b for a, b in zip(words(rng, 200).split(), words(rng, 200).split()))
    rows = [(i, t, "en", "s") for i, t in enumerate([*odd.values(), *(words(rng, 200) for _ in range(300))])]
    got = {r.doc_id: r for r in outliers.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [name for i, name in enumerate(odd) if got[i].kept or got[i].base_failed] == []
    assert all(got[i].kept for i in range(len(odd), len(rows)))


def test_language_of_held_out_texts(spark):
    docs = jobs.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = language_id.train(docs.where(~held_out))
    nothing = F.lit(None).cast("string")
    alone = language_id.identify(docs.where(held_out), model, F.col("text"), nothing, nothing)
    right = alone.agg(F.avg((F.col("identified.language") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, "123 !", "en"), (2, None, "en"), (3, "der und die", "xx")], "doc_id long, text string, host string")
    got = {r.doc_id: r for r in language_id.identify(odd, model, F.col("text"), nothing, F.col("host")).collect()}
    assert got[1].identified is None and got[2].identified is None and got[3].identified.language == "de" and got[3].host == "xx"
    assert language_id.host_of(F.lit("")) is not None


def test_rare_languages_are_found_beside_common_ones(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 20)
    rng = random.Random(6)
    letters = {f"x{k:02}": rng.sample("abcdefghijklmnopqrstuvwxyz", 8) for k in range(70)}
    rows = [(lang, " ".join("".join(rng.choices(own, k=5)) for _ in range(60))) for lang, own in letters.items()
            for _ in range(2000 if lang == "x00" else 4 if lang == "x69" else 5)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string").coalesce(2)
    model = language_id.train(docs)
    assert model.languages == sorted(letters) and (np.ptp(model.weights, axis=0) > 1).all()
    few = docs.where("lang != 'x00'")
    found = language_id.identify(few, model, F.col("text"), F.col("lang"), F.lit("a.b")).collect()
    assert len(found) == 344 and all(r.identified.language == r.lang for r in found)


def test_hosts_and_declared_languages(spark):
    row = spark.range(1).select(language_id.host_of(F.lit("HTTPS://u:p@Www.A.de:80/x?y")).alias("h"),
                                language_id.declared_in(F.lit("<!doctype html><HTML class=a lang='de-AT'>")).alias("d")).first()
    assert (row.h, row.d) == ("www.a.de", "de")
