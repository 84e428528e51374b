"""Operators that compare documents with each other, against brute force on made-up rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplens.llm import chunks, line_dedup, near_duplicates, passage_dedup
from shoplens.operators.components import connected_components

WHITE = " \t\n\r\x0b\x0c"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies around one original, shared lines and passages, odd texts."""
    rng = random.Random(11)
    prose = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(n)]
    line = "A line that very many pages repeat"
    passage, original = prose(30), prose(120)
    texts = [None, "", " ", "tiny", "Tiny", "one two three four", "中文字中文字中文字中文字中文字中文字中文字", " ".join(original)]
    for i in range(30):
        edited = list(original)
        for _ in range(rng.randrange(1, 5)):
            edited[rng.randrange(len(edited))] = f"edit{i}"
        texts.append(" ".join(edited))
    for i in range(20):
        body = prose(rng.randrange(5, 80))
        texts.append(" ".join(body[:10] + passage[i % 9 :] + body[10:]) + f"\n {line.upper() if i % 2 else line}\t\n{line}")
    texts += [texts[7]] * 5 + [texts[-1]] * 3
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id bigint, text string, chunk int, hashes string")


@pytest.fixture(params=[300, chunks.CHUNK_CHARS])
def chunk_size(request, monkeypatch):
    """Many small chunks, then one."""
    monkeypatch.setattr(chunks, "CHUNK_CHARS", request.param)


def test_shared_lines_match_brute_force(documents, rows, chunk_size):
    holders = collections.defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[lower(line.strip(WHITE))].add(i)
    want = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(WHITE)) for line in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        want.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert sorted(map(tuple, line_dedup.drop_shared_lines(documents).collect())) == want
    assert sum(r[3] for r in want) > 20


def test_repeated_passages_match_brute_force(documents, rows, chunk_size):
    first = {}
    for i, text in rows:
        words = words_of(text)
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = {r["doc_id"]: r for r in passage_dedup.remove_repeated_passages(documents).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        words = words_of(text)
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert words_of(got[i]["text"]) == [w for k, w in enumerate(words) if k not in gone]
        assert gone or got[i]["text"] == text


def brute_components(rows):
    sets = {}
    for i, text in rows:
        words = words_of(lower(text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return [(i, len(sets[i]), root[i]) for i in sets]


@pytest.mark.parametrize("block", [6, near_duplicates.FAMILY_BLOCK])
def test_near_duplicates_match_brute_force(documents, rows, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", block)
    got = sorted(map(tuple, near_duplicates.near_duplicate_groups(documents).collect()))
    assert got == brute_components(rows)


def test_texts_that_share_a_notice_form_no_family(spark):
    """Made-up texts of 100 words that all end with the same notice of 12 words."""
    rng = random.Random(3)
    notice = " ".join(f"notice{k}" for k in range(12))
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(100)) + " " + notice) for i in range(120)]
    sets = [(i, len(own), own.tobytes()) for (i, _), own in zip(rows, near_duplicates.shingle_sets([t for _, t in rows]), strict=True)]
    sets = spark.createDataFrame(sets, "set_id bigint, n_shingles bigint, shingles binary")
    largest = near_duplicates._families(sets).groupBy("family").count().agg(F.max("count")).first()[0]
    assert (largest or 0) <= 3


def test_unconnected_sets_meet_every_block_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY_BLOCK", 20)
    cut = near_duplicates._deal(spark.range(400).selectExpr("id as set_id", "10L as n_shingles", "0L as family"), "block", "blocks")
    none = spark.createDataFrame([], "node bigint, component bigint")
    rows = near_duplicates._loose_against_blocks(cut, none).collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["block"], r["part"]].append(r["set_id"])
    assert max(map(len, groups.values())) < 80
    assert all(len(set(g)) == len(g) for g in groups.values())
    met = {(a, b) for g in groups.values() for a in g for b in g}
    assert len(met) == 400 * 400


def test_matching_sets_share_a_family_key():
    rng = np.random.default_rng(5)
    drawn = rng.integers(0, 2**64, size=(2000, 100), dtype=np.uint64)
    first, second = (near_duplicates.family_keys([np.sort(own[part]) for own in drawn]) for part in (slice(10, None), slice(90)))
    shared = (first == second).sum(axis=1)
    assert shared.min() > 0 and abs(shared.mean() - near_duplicates.KEYS * 0.8**near_duplicates.KEY_HASHES) < 0.5


def test_rows_without_id_and_empty_tables(spark, documents):
    lost = spark.createDataFrame([(None, "a text without an id"), (1, "kept"), (1, "kept")], "doc_id bigint, text string")
    for operator in (
        line_dedup.drop_shared_lines, passage_dedup.remove_repeated_passages, near_duplicates.near_duplicate_groups,
    ):
        assert [r["doc_id"] for r in operator(lost).collect()] == [1, 1]
        assert operator(documents.limit(0)).count() == 0


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 140)]
    star = [(1, i) for i in range(50, 60)] + [(55, 3), (60, 61), (61, 60)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(path + star, "a bigint, b bigint")).collect()))
    assert {found[i] for i in range(100, 141)} == {100}
    assert found[59] == found[3] == found[1] == 1 and found[61] == 60
    assert len(found) == 41 + 12 + 2


def test_perfect_hash_is_minimal():
    import numpy as np

    keys = np.unique(np.random.default_rng(2).integers(0, 2**63, 5000).astype(np.uint64))
    places = line_dedup.PerfectHash.build(keys)
    assert sorted(places.slots(keys)) == list(range(len(keys)))


def test_pipeline_keeps_one_copy_and_packs_everything(spark, small_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, small_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before.count()
    texts = [hashlib.md5(t.encode()).hexdigest() for (t,) in docs.where("n_chars > 200").select("text").collect()]
    assert len(texts) == len(set(texts))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_on_odd_documents(spark, workdir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made-up documents; there are no labels, so the classifier must not reject any.
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{workdir}/labels.parquet")
    texts = {1: None, 2: "", 3: "tiny", 4: "word " * 5000, 5: "word " * 5000, 6: "no spaces" * 3000}
    rows = [*texts.items(), (7, "a second text"), (7, "one text"), (None, "lost")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), "x") for i, t in rows], schema)
    for table, kept in ((docs, [1, 2, 3, 4, 6, 7]), (docs.limit(0), [])):
        out = table
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, out, workdir).cache()
            if name == "near duplicates" and kept:
                assert [r.text for r in out.where("doc_id = 7").collect()] == ["a second text"]
        assert sorted({r.doc_id for r in out.collect()}) == kept


def test_lines_of_more_than_255_documents_can_be_asked_for(spark):
    line = "a line that very many of these made-up documents share " * 2
    df = spark.range(300).select(F.col("id").alias("doc_id"), F.lit(line).alias("text"))
    for least, dropped in ((300, 299), (301, 0)):
        rows = line_dedup.drop_shared_lines(df, min_documents=least).collect()
        assert sum(r["n_dropped"] for r in rows) == dropped


def test_family_keys_are_made_for_few_sets_at_once(spark, monkeypatch):
    make_keys = near_duplicates.family_keys

    def make_few_keys(sets):
        assert len(sets) <= 500
        return make_keys(sets)

    monkeypatch.setattr(near_duplicates, "family_keys", make_few_keys)
    # Set 1,500 equals set 0; the others have nothing in common.
    rows = [(i, 2, np.array([2 * (i % 1500), 2 * (i % 1500) + 1], dtype=np.uint64).tobytes()) for i in range(1501)]
    sets = spark.createDataFrame(rows, "set_id bigint, n_shingles bigint, shingles binary").coalesce(1)
    families = near_duplicates._families(sets).collect()
    assert {tuple(row) for row in families} == {(0, 2, 0), (1500, 2, 0)}
