"""Operators that work on one text or page at a time, on small made-up rows."""

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoplens.llm import domain_scores, main_text, order_fingerprints, packing, quality_classifier, quality_rules
from shoplens.llm import subword_dropout as subwords
from shoplens.llm.words import hash_runs, hash_words, slices

# Made-up texts with the odd cases: null, empty, blank, rare white space, wide characters, repeats, a long one.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "two  words\n", "A b\x0bC d e f g", "中文 😀 word ▁ mark <|endoftext|> end",
    "same line\nsame line\n\nother", "a b c d e f g h a b c d e f g h i", "word " * 3000, "THE END!! $$$ ### | x",
]
SCHEMA = "doc_id bigint, text string, score string, words string"


@pytest.fixture
def odd_documents(spark):
    """The odd texts, one of them twice, with extra columns named like those of the operators."""
    rows = [(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_agree_with_words():
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in ODD_TEXTS]
    counts, hashes = hash_words(ODD_TEXTS, lower=True)
    assert counts.tolist() == [len(words_of(t)) for t in lowered]
    names = {}
    for word, value in zip(itertools.chain(*map(words_of, lowered)), hashes.tolist(), strict=True):
        assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)
    text, first, runs = hash_runs(counts, hashes, 5)
    seen = {}
    for i, k, value in zip(text, first, runs.tolist(), strict=True):
        assert seen.setdefault(tuple(words_of(lowered[i])[k : k + 5]), value) == value
    assert len(set(seen.values())) == len(seen)
    assert list(itertools.chain(*(range(a, b) for a, b in slices(ODD_TEXTS, 10)))) == list(range(len(ODD_TEXTS)))


def brute_measures(text):
    words, lines, seen = words_of(text), (text or "").split("\n"), set()
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, run in enumerate(runs) if len(words) < 500 and runs.count(run) > 1 for k in range(8)}
    if len(words) >= 500:
        repeated = range(len(words))
    duplicates = 0
    for line in filter(words_of, lines):
        duplicates += line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(repeated)


def test_quality_measures_match_brute_force(odd_documents):
    rows = quality_rules.apply_quality_rules(odd_documents).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == brute_measures(ODD_TEXTS[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_rules_use_no_user_function(odd_documents):
    plan = quality_rules.apply_quality_rules(odd_documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_boosted_trees_learn_and_flattened_walk_matches_a_plain_one():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    model = quality_classifier.fit_trees(x[:2000], y[:2000], trees=30)
    scores = model.score(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95
    total = model.prior
    for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf, strict=True):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(x[2000, feature[node]] > threshold[node])
        total += leaf[node - len(feature)]
    assert scores[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_scores_on_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(8, 1), (10, 0), (None, 1), (3, None), (99, 1)], "doc_id bigint, quality int")
    for given in (labels, labels.limit(0)):
        model = quality_classifier.fit_quality_model(odd_documents, given)
        rows = quality_classifier.score_quality(odd_documents, model).collect()
        assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in rows} == {0.5}


def test_held_out_quality_on_the_tables(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    scores = quality_classifier.document_quality_scores(spark, data)
    rows = scores.where("held_out").join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows)


def test_fingerprints_follow_edits(spark, odd_documents):
    assert order_fingerprints.with_fingerprint(odd_documents, "text", "f").count() == odd_documents.count()
    base = " ".join(f"w{i * 7 % 501}" for i in range(400)).split()
    # The same words, lightly edited, half replaced, and in another order.
    texts = [base, [*base[:200], "new", *base[200:]], [*base[:200], *(f"v{i}" for i in range(200))], sorted(base), base]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    prints = order_fingerprints.with_fingerprint(df, "text", "f").select("doc_id", "f")
    first = prints.where("doc_id = 0").select(F.col("f").alias("g"))
    near = {r[0]: r[1] for r in prints.join(first).select("doc_id", order_fingerprints.likeness("f", "g")).collect()}
    assert near[4] == 1 and near[1] > 0.85 > near[2] > 0.15 > near[3]


def test_fingerprints_tell_how_often_a_passage_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(100))
    df = spark.createDataFrame([(n, " ".join([passage] * n)) for n in (2, 3, 100)], "n int, text string")
    prints = order_fingerprints.with_fingerprint(df, "text", "f").select("n", "f")
    first = prints.where("n = 2").select(F.col("f").alias("g"))
    near = {r[0]: r[1] for r in prints.join(first).select("n", order_fingerprints.likeness("f", "g")).collect()}
    assert near[2] == 1 and near[3] > near[100] and near[100] < 0.2


def test_fingerprints_of_texts_without_spaces(spark):
    words = [f"w{i * 7 % 501}" for i in range(300)]
    signs = [chr(0x4E00 + i * 37 % 2000) for i in range(300)]
    texts = ["\n".join(words), "\n".join([*words[:150], *words[180:]]), "".join(signs), "".join([*signs[:150], *signs[180:]])]
    df = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "k int, text string")
    pairs = order_fingerprints.with_fingerprint(df, "text", "f").groupBy("k").agg(F.min("f").alias("a"), F.max("f").alias("b"))
    assert all(0.6 < r[0] < 1 for r in pairs.select(order_fingerprints.likeness("a", "b")).collect())


def test_fingerprints_run_without_python(odd_documents):
    plan = order_fingerprints.with_fingerprint(odd_documents, "text", "f")._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


PAGE = """<!doctype html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header class="site"><h1>Shop</h1></header><nav><a href=/>Home</a></nav><!-- <p>gone</p> -->
<div id='cookie-notice'>We use cookies for many things that are good for you.</div>
<div class=post-body><h2>News &amp; more</h2><p>First  paragraph with <b>bold</b>ness,<br>and a <a href=x>link</a>.
<p>Short.</div><div class="comments"><p>A reader writes a long comment that reads like prose.</p></div>
<aside>Also</aside><form><label>Mail</label></form><footer>&copy; us</footer>"""  # made up for this test


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (4, "<p")], "page_id int, html string")
    texts = [r["text"] for r in main_text.extract_main_text(pages).orderBy("page_id").collect()]
    assert texts == ["News & more First paragraph with boldness, and a link. Short.", "", "", "", ""]


def test_main_text_inside_wrappers_that_name_a_sidebar():
    # Made-up pages.
    text = "<p>A paragraph of the article that is long enough to be read as prose by anyone.</p>"
    for wrapper in ("has-sidebar", "with-ads"):
        for inner in ("article", "main", "main class=no-sidebar"):
            page = f"<div class='{wrapper}'><{inner}>{text}</{inner.split()[0]}><div class=sidebar><p>Other things</div></div>"
            assert main_text.main_text(page) == text[3:-4]
    for outer in ("aside", "div hidden", "footer"):
        assert main_text.main_text(f"<{outer}><div class=wide><article>{text}</article></div></{outer.split()[0]}>") == ""


def test_main_text_inside_unusual_markup():
    # Made-up pages.
    text = "A paragraph of the article that is long enough to be read as prose by anyone."
    article = f"<article><p>{text}</p></article>"
    for page in (
        f"<form action=/page><nav><a href=/>Home</a></nav>{article}</form>",
        f"<div class='overflow-hidden'>{article}</div>",
        f"<div style='overflow:hidden' data-state=hidden>{article}</div>",
        f"<svg/><svg class='icon' />{article}",
        f"<title-bar>{article}</title-bar>",
        f"<script src='/a.js'></script><iframe title=\"x\"/>{article}",
        f"{article}<form><p>{text}</p><input></form><div style='display: none'><p>{text}</p></div>",
    ):
        assert main_text.main_text(page) == text


def test_cut_overrules_scores_on_pages_without_names():
    # A made-up page whose elements say nothing about their content.
    prose = "This paragraph is written in full sentences, and it runs on for long enough to look like prose."
    page = (
        "<div><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li>Stop now, all of you there.</li>"
        f"<li><a href=/c>Contact</a></li></ul></div><div><h2>A short heading</h2><p>{prose}</p><h3>Next</h3>"
        f"<p>{prose}</p></div><div><div><a href=/t>Terms</a></div></div>"
    )
    blocks = main_text.split_blocks(page)
    scores = [main_text.block_score(block) for block in blocks]
    kept = main_text.minimum_cut(scores, main_text.smoothness_edges(blocks))
    overruled = [b.text for b, score, label in zip(blocks, scores, kept, strict=True) if (score > 0) != label]
    assert overruled == ["Stop now, all of you there.", "A short heading", "Next"]
    assert main_text.main_text(page) == f"A short heading {prose} Next {prose}"


def test_minimum_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 1.5)) for i in range(n) for j in range(i) if rng.random() < 0.5]

        def cost(labels, scores=scores, edges=edges):
            given_up = sum(max(-s, 0) if kept else max(s, 0) for s, kept in zip(scores, labels, strict=True))
            return given_up + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert cost(main_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_words_merged_together_equal_words_merged_alone():
    model = subwords.SubwordModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), dropout=0.3)
    random = np.random.default_rng(5)
    # Invented words of letters, bytes outside the vocabulary and marks that look like spaces.
    words = [" " + "".join(random.choice(list("aeinrstlou\n\0é日▁"), size)) for size in range(1, 60)] + ["   ", "  two"]
    skips = [()] * len(words)
    for _ in range(4):
        alone = [model._encode_part(word, skips=own) for word, own in zip(words, skips, strict=True)]
        assert model._encode_together(words, skips) == alone
        paths = [np.frombuffer(path, "<i8").tolist() for _, path in alone]
        skips = [(*own, int(random.choice(path))) if path else own for own, path in zip(skips, paths, strict=True)]


def test_every_occurrence_of_a_word_skips_its_own_merges():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = subwords.SubwordModel(path, dropout=0.1)
    texts = ["segmentation " * 500 + "internationalizations", "segmentation " * 500 + "of"]
    one, two = model.encode_all(texts, [1, 2])
    assert one.tolist() != two.tolist() and model.encode(texts[0], 1).tolist() == one.tolist()
    keys = model._keys(np.repeat([1, 2], 501), np.tile(np.arange(501), 2))
    words = [" " + word for text in texts for word in text.split(" ")]
    # The remembered result without dropout stands only where merging anew would give the same.
    anew = [model._encode_part(word, int(key))[0] for word, key in zip(words, keys, strict=True)]
    assert b"".join(anew) == one.tobytes() + two.tobytes()
    assert len(set(anew[:500])) > 5
    skipped = model._skipped(np.repeat(model._keys(np.arange(20_000), np.arange(20_000)), 4), np.tile([2, 258, 3, 1028], 20_000))
    assert skipped.mean() == pytest.approx(0.1, abs=0.01)
    assert (skipped.reshape(-1, 4).sum(axis=1) == 0).mean() == pytest.approx(0.9**4, abs=0.02)


def test_subwords_without_dropout_equal_the_library_and_round_trip_with_it(odd_documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = subwords.SubwordModel(path, dropout=0.0)
    for text in ODD_TEXTS:
        if text and "▁" not in text:
            assert plain.encode(text).tolist() == library.encode(text)
    a, b = (subwords.SubwordModel(path, dropout=0.3, seed=s) for s in (1, 2))
    long = "several perfectly ordinary sentences about segmentation " * 3
    assert a.encode(long).tolist() != b.encode(long).tolist()
    encoded = subwords.encode_documents(odd_documents, path, dropout=0.3)
    back = subwords.decode_documents(encoded, path).collect()
    assert all(r["decodes"] and r["text"] == (ODD_TEXTS[r["doc_id"]] or "") for r in back)
    assert len(back) == len(ODD_TEXTS) + 1


def test_domain_scores_prefer_the_target(spark, odd_documents):
    rows = [(i, f"{'red green blue' if i % 2 else 'one two three'} {'tree' if i % 2 else 'four'} " * 5 + " " * i, i % 2 == 1) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean")
    targets = df.where("is_target")
    scores = {r["doc_id"]: r["score"] for r in domain_scores.score_domain(df, targets).collect()}
    assert len(scores) == 40 and all((s > 0) == (i % 2 == 1) for i, s in scores.items())
    together = df.select("doc_id", "text").union(odd_documents.select(F.col("doc_id") + 100, "text"))
    together = together.union(spark.createDataFrame([(None, "red green"), (None, None)], "doc_id bigint, text string"))
    rows = domain_scores.score_domain(together, targets).collect()
    odd = [r for r in rows if r["doc_id"] is None or r["doc_id"] >= 100]
    assert len(odd) == len(ODD_TEXTS) + 3 and len(rows) == len(odd) + 40
    assert all(r["score"] == 0 and r["target_loss"] is None for r in odd if not r["n_words"])
    assert {r["doc_id"]: r["n_words"] for r in odd if r["doc_id"]} == {i + 100: len(words_of(t)) for i, t in enumerate(ODD_TEXTS)}


def test_domain_scores_do_not_tell_which_texts_were_counted(spark):
    random = np.random.default_rng(3)
    # Invented words; every text is of one kind, and every second text is a target document.
    words = [f"w{n}" for n in range(3000)]
    rows = [(i, " ".join(random.choice(words, 100))) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = domain_scores.score_domain(df, df.where("doc_id % 2 = 0")).toPandas().set_index("doc_id")["score"]
    assert abs(scores[scores.index % 2 == 0].mean() - scores[scores.index % 2 == 1].mean()) < 0.05


def test_domain_scores_rest_on_exact_counts_of_a_growing_vocabulary(spark):
    random = np.random.default_rng(4)
    # Invented words: over 60,000 that are frequent enough, some rare ones, and more than 500,000 pairs.
    texts = [[f"w{n}" for n in random.integers(0, 70_000, 2000)] + [f"rare{i}", "the", "end"] for i in range(300)]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    half = {r[0]: r[1] for r in df.select("doc_id", F.expr("pmod(xxhash64(text), 2)")).collect()}
    frequency = Counter(itertools.chain(*texts))
    known = {w for w, n in frequency.items() if n >= domain_scores.MIN_COUNT} | {"<start>"}
    assert len(known) > 60_000
    texts = [["<start>", *(w if w in known else "<unknown>" for w in t)] for t in texts]

    def mean_loss(i, targets_only):
        single, pairs = models[1 - half[i], targets_only]
        total, size = 0, single.total() + 0.5 * (len(known) + 1)
        for pair in itertools.pairwise(texts[i]):
            share = (single[pair[1]] + 0.5) / size
            total -= np.log((pairs[pair] + 5 * share) / (single[pair[0]] + 5))
        return total / (len(texts[i]) - 1)

    models = {}
    for h, targets_only in itertools.product((0, 1), (False, True)):
        own = [t for i, t in enumerate(texts) if half[i] == h and (i % 3 == 0 or not targets_only)]
        models[h, targets_only] = Counter(itertools.chain(*own)), Counter(itertools.chain(*map(itertools.pairwise, own)))
    for r in domain_scores.score_domain(df, df.where("doc_id % 3 = 0")).where("doc_id < 10").collect():
        assert r["background_loss"] == pytest.approx(mean_loss(r["doc_id"], False))
        assert r["target_loss"] == pytest.approx(mean_loss(r["doc_id"], True))
        assert r["score"] == pytest.approx(r["background_loss"] - r["target_loss"])


def test_packed_pieces_carry_the_library_ids(odd_documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd_documents, folder, capacity=64).orderBy("sequence_id", "offset").collect()
    want = []
    for i in [*range(len(ODD_TEXTS)), 4]:
        ids = np.array([*library.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        cuts = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(itertools.pairwise(cuts))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    for _, pieces in itertools.groupby(rows, key=lambda r: r["sequence_id"]):
        end = 0
        for piece in pieces:
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 64


def test_plan_is_near_the_lower_bound():
    rng = random.Random(5)
    histogram = {}
    for _ in range(20_000):
        length = min(int(rng.lognormvariate(5.5, 1)) + 1, 2048)
        histogram[length] = histogram.get(length, 0) + 1
    groups = packing.plan_sequences(dict(histogram))
    placed = {}
    for group in groups:
        assert group.size <= 2048
        for length, times in group.content:
            placed[length] = placed.get(length, 0) + times * group.count
    assert placed == histogram
    assert sum(g.count for g in groups) <= 1.005 * sum(k * n for k, n in histogram.items()) / 2048 + 1


def test_empty_tables(spark, odd_documents):
    empty = odd_documents.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert quality_rules.apply_quality_rules(empty).count() == 0
    assert order_fingerprints.with_fingerprint(empty, "text", "f").count() == 0
    assert packing.pack_documents(empty, folder).count() == 0
    assert subwords.encode_documents(empty, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    assert quality_classifier.score_quality(empty, quality_classifier.fit_trees(np.zeros((0, 3)), np.zeros(0))).count() == 0
    assert domain_scores.score_domain(empty, empty).count() == 0
