"""Every corpus operator on small rows, against a plain computation of the same
result.  All texts are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderpulse.llm import (byte_bpe, embedding_dedup, exact_dedup, line_dedup, packing, quality, simhash,
                            substring_dedup, url_filter, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id int, block int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(n))


BASE = words(1, 400)
TEXTS = [None, "", "", "   ", "one", BASE, BASE.replace(" ", " \n", 3), BASE + " tail", words(2, 50) + " " + BASE[:600],
         "x " * 90, words(3, 3000), words(3, 3000), "Ünï cödé 12 it's wide", "a\nb\nc\nd\ne\nf\ng\nh\ni\nj",
         "z\na\nb\nc\nd\ne\nf\ng\nh\ni\nj"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "made up", len(t or ""), 0, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("bits", [64, 3])
def test_exact_duplicates(docs, bits):
    """Short names collide all the time; the verified identifiers must not."""
    normal = [" ".join((t or "").replace("\n", " ").split(" ")) for t in TEXTS]
    while any("  " in t for t in normal):
        normal = [t.replace("  ", " ") for t in normal]
    for i, row in by_id(exact_dedup.exact_duplicates(docs, name_bits=bits)).items():
        same = [j for j, t in enumerate(normal) if t == normal[i]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), same[0] == i)
        assert row.text_sha256 == hashlib.sha256(normal[i].encode()).hexdigest()


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages(docs, window):
    split = [(t or "").encode().split() for t in TEXTS]
    count = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    for i, row in by_id(substring_dedup.repeated_passages(docs, window=window)).items():
        gone = {j + k for j in range(len(split[i]) - window + 1) if count[tuple(split[i][j:j + window])] > 1
                for k in range(window)}
        kept = b" ".join(w for j, w in enumerate(split[i]) if j not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(split[i]), len(gone), kept.decode())


def test_byte_bpe_merges_and_decodes(docs):
    """A small vocabulary, merged by the plain rule: lowest rank first."""
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b" a", b"cd", b"abcd", b"aa", b"aaa", b" ab", b"gh"]
    ranks = {t: i for i, t in enumerate(tokens)}

    def merged(word):
        parts = [word[i:i + 1] for i in range(len(word))]
        while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [ranks[p] for p in parts]

    bpe = byte_bpe.ByteBpe(tokens)
    for i, row in by_id(byte_bpe.encoded(docs, tokens)).items():
        text = TEXTS[i] or ""
        want = [x for t in bpe.split(text) for x in ([ranks[t.encode()]] if t.encode() in ranks else merged(t.encode()))]
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert bytes(row.decoded) == text.encode()


def test_near_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 20))
    x = [(centres[i % 6] + rng.normal(size=20) * 0.05).tolist() for i in range(120)]
    rows = [(i, v, i % 2) for i, v in enumerate(x + x[:10])] + [
        (900, None, 0), (901, [0.0] * 20, 0), (902, [None] + x[0][1:], 0), (903, [float("nan")] * 20, 0), (904, x[0], None)]
    got = by_id(embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")),
                "vec_id")
    v = np.array(x + x[:10], np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    label = np.arange(len(v)) % 2
    near = (v @ v.T >= 0.98) & (label[:, None] == label)
    component = np.arange(len(v))
    for _ in v:
        component = np.where(near, component, len(v)).min(1)
    assert near.sum() > len(v)
    for i in range(len(v)):
        assert (got[i].n_links, got[i].component_id) == (near[i].sum() - 1, component[i])
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))


def test_quality_on_held_out_documents(spark):
    good, bad = (lambda i: words(i, 60)), (lambda i: words(i, 60).upper().replace(" ", "!! "))
    rows = [(i, bad(i) if i % 4 == 0 else good(i)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)], "doc_id long, quality int")
    scored = by_id(quality.quality_scores(docs, labels))
    held = [i for i in range(400) if scored[i].held_out]
    assert held == [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([scored[i].predicted == int(i % 4 != 0) for i in held]) > 0.9
    assert all(0 <= scored[i].score <= 1 for i in (1000, 1001))


def test_url_rules(spark):
    urls = {"http://a.example.com/en/1?q": "block", "https://WWW.example.com/en/x": "allow", "http://b.net/es/": "block",
            "http://b.net/de/": "allow", "http://example.com": "allow", "no scheme": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = by_id(url_filter.judge_urls(pages, rules), "page_id")
    assert [got[i].verdict for i in range(len(urls))] == list(urls.values())
    assert (got[1].host, got[1].rule, got[3].rule, got[6].host) == ("www.example.com", "www.example.com/en/", None, "")


def test_archive_round_trip(spark):
    html = ["<p>" + words(i % 5, 60) for i in range(12)] + ["short", "short", None, ""]
    urls = ["http://h.example.com/a"] * 6 + [None] + [f"https://x{i}.example.org/?p={i}" for i in range(9)]
    pages = spark.createDataFrame(list(zip(range(16), urls, html)), "page_id long, url string, html string")
    got = by_id(warc.archived(pages), "page_id")
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = html.index(h) if len(data) >= 100 else i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_part_encoder_gives_the_tokenizers_ids():
    """Odd white space, made up for the test, decides where a text may be cut."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    model = Tokenizer.from_str(definition)
    model.encode_special_tokens = True
    encode = packing.part_encoder(definition)
    odd = ["", " ", "  ", "a ", "a  b c", "a\n\nb c d\n e", "x\u3000 y z", "a \x1c b", "don't  we'll it's", "\0 a\0b",
           "日本 語。 テ1２³", "tab\t x \t y", "<|endoftext|> hi", "e\u0301 a \u0301b"]
    for text in odd + [t or "" for t in TEXTS]:
        assert np.frombuffer(encode(text), "<u4").tolist() == model.encode(text, add_special_tokens=False).ids


def test_packing_plan_fills_windows_without_gaps():
    rng = random.Random(5)
    counts = Counter(rng.randint(1, 64) for _ in range(3000))
    spots = {}
    layout = packing.plan(dict(counts), 64)
    for length, first, per, sequence, offset in layout.tolist():
        after = [r[1] for r in layout.tolist() if r[0] == length and r[1] > first]
        for rank in range(first, min(after, default=counts[length])):
            spots.setdefault(sequence + (rank - first) // per, []).append((offset + (rank - first) % per * length, length))
    assert sum(map(len, spots.values())) == 3000
    for pieces in spots.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert sum(n * c for n, c in counts.items()) / (64 * len(spots)) > 0.99


def test_simhash_groups(docs):
    prints = []
    for text in TEXTS:
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    component = list(range(len(prints)))
    for _ in prints:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = by_id(simhash.near_duplicates(docs))
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(prints))] == \
        [(f"{p:016x}", c) for p, c in zip(prints, component)]


@pytest.mark.parametrize("bits", [64, 2])
def test_line_chunks(docs, bits):
    got = by_id(line_dedup.repeated_chunks(docs, name_bits=bits))
    assert got[11].n_removed == 0 and got[13].n_removed == 0  # single lines and first copies stay
    assert got[14].n_removed > 0 and got[14].n_lines == 11
    for i, row in got.items():
        lines = (TEXTS[i] or "").split("\n")
        assert row.n_lines == len(lines)
        if row.n_removed == 0:
            assert row.text == (TEXTS[i] or "")


def test_copies_of_several_lines_lose_every_line(spark):
    texts = ["\n".join(words(100 * n + i, 3) for i in range(n)) for n in range(2, 40)]
    rows = [(i, t) for i, t in enumerate(texts + texts)]
    got = by_id(line_dedup.repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in enumerate(texts):
        assert (got[i].n_removed, got[i].text) == (0, text)
        copy = got[i + len(texts)]
        assert (copy.n_removed, copy.text) == (copy.n_lines, "")


def test_documents_without_an_own_id_keep_their_texts(spark):
    shared = words(7, 40)
    texts = [(None, f"first {shared}"), (None, f"second {shared}"), (None, "short"), (None, None),
             (1, f"third {shared}"), (1, "other")]
    rows = [(i, t, "en", "made up", len(t or ""), 0, 0) for i, t in texts]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in got), key=str) == sorted(
        [(None, "first", 5), (None, "second", 6), (None, "short", 5), (None, None, 0), (1, "third", 5), (1, "other", 5)],
        key=str)


def test_one_of_equal_texts_stays_where_ids_repeat_or_are_null(spark):
    long = words(8, 300)
    texts = [(3, "A b"), (5, "A b"), (5, "C d"), (5, "C d"), (None, "E f"), (None, "E f"), (None, "E  f"), (None, "G h"),
             (7, long), (7, long.replace(" ", "  ", 1)), (7, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or ""), 0, 0) for i, t in texts], SCHEMA).repartition(3)
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        got = sorted(((r.doc_id, " ".join((r.text or "").split())) for r in drop(docs).collect()), key=str)
        assert got == sorted([(3, "A b"), (5, "C d"), (None, "E f"), (None, "G h"), (7, long), (7, "")], key=str)


def test_documents_that_are_all_repeated_text_are_dropped(spark):
    shared = words(9, 40)
    rows = [(i, t, "en", "made up", 0, 0, 0) for i, t in enumerate([shared, f"own {shared}", "", None])]
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "own"), (2, ""), (3, None)]


def test_cut_texts_keep_their_columns_without_a_join(spark):
    shared = words(12, 40)
    docs = spark.createDataFrame([(1, f"one {shared}", "en", "made up", 0, 0, 0), (2, f"{shared} two", "de", None, 0, 3, 1),
                                  (2, "kept  as is", None, "made up", 11, 0, 0)], SCHEMA) \
        .withColumns({"block": F.lit("b"), "seen at": F.lit("2026-01-01 10:00:00").cast("timestamp"), "tags": F.array("lang")})
    got = substring_dedup.drop_repeated_passages(docs)
    assert got.schema.simpleString() == docs.schema.simpleString()
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan, "joining the texts back to the documents would shuffle all of them again"
    new = {f"one {shared}": ("one", 3), f"{shared} two": ("two", 3), "kept  as is": ("kept  as is", 11)}
    wanted = [r.asDict() | dict(zip(("text", "n_chars"), new[r.text])) for r in docs.collect()]
    assert sorted((r.asDict() for r in got.collect()), key=str) == sorted(wanted, key=str)


def test_index_blocks_are_filled_across_batches(spark, tmp_path):
    captures = spark.range(5000).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("key"), F.lit("a").alias("file"),
                                        F.col("id").alias("start"), F.lit(1).cast("long").alias("size"))
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, 7)
    try:
        blocks = warc.write_index(captures, str(tmp_path / "index")).count()
    finally:
        spark.conf.set(name, usual)
    assert blocks <= 5000 // warc.BLOCK_CAPTURES + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for df in (exact_dedup.exact_duplicates(no_docs), substring_dedup.repeated_passages(no_docs),
               simhash.near_duplicates(no_docs), line_dedup.repeated_chunks(no_docs), packing.pack_documents(no_docs),
               quality.quality_scores(no_docs, labels), warc.archived(pages), embedding_dedup.near_vectors(vectors)):
        assert df.count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(15)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.names == docs.schema.names
        kept = spark.createDataFrame(kept.collect(), docs.schema)
    assert {5, 6}.intersection(r.doc_id for r in kept.collect()) == {5}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= kept.count()
