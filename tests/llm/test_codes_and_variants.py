"""Vector codes, spelling variants and SimHash groups against brute force on made-up rows."""

import collections
import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from shoplens.llm import simhash_groups, spelling_variants, vector_codes

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def codebook_search(numbers, parts, entries, rounds):
    """Codes, squared errors and codebooks of a plain Lloyd search over all distances."""
    split = numbers.reshape(len(numbers), parts, -1)
    books = split[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distances = ((split[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for part, entry in itertools.product(range(parts), range(books.shape[1])):
                own = split[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return codes, distances.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("size", [3, 40, 1500])
def test_vector_codes_match_plain_search(spark, size, monkeypatch):
    monkeypatch.setattr(vector_codes, "ENTRIES", 32)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, 8)) * 4
    vectors = (centres[rng.integers(6, size=size)] + rng.normal(size=(size, 8)) * 0.2).astype(np.float32)
    vectors[size // 2 :: 3] = vectors[0]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0] * 4]
    rows += [(size + i, v, 1, "x") for i, v in enumerate(odd)] + [(None, rows[0][1], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, code string")
    got, books = vector_codes.compress_vectors(table)
    codes, errors, expected = codebook_search(np.floor(vectors.astype(float) * 1024).astype(np.int64), 4, 32, 4)
    assert (books == expected).all()
    want = [(i, rows[i][2], codes[i].astype(np.uint8).tobytes().hex(), errors[i]) for i in range(size)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_vector_codes_of_huge_components_and_nothing(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    huge = spark.createDataFrame([(1, [3e38, -3e38, 0.0], 1), (2, [3e38, -3e38, 1.0], 1)], schema)
    assert [r.error for r in vector_codes.compress_vectors(huge)[0].collect()] == [0, 0]
    assert vector_codes.compress_vectors(huge.limit(0))[0].count() == 0


def test_clustered_vectors_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(3)
    points = np.repeat(rng.integers(-900, 900, size=(8, 4)), 64, axis=0).astype(float)
    points = points[vector_codes.tree_order(points, vector_codes.LEAF_POINTS)]
    found = list(vector_codes.nearest_entries(points, np.unique(points, axis=0)))
    assert sum(end - begin for begin, end, _ in found) == len(points)
    assert all(isinstance(entry, int) for _, _, entry in found)


def edits(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def spelled():
    """Made-up words around a few stems, with counts that form chains."""
    rng = random.Random(5)
    words = {}
    for stem in ("aaaaaa", "banana", "straße", "überaus", "letters", "abcdefgh"):
        for _ in range(40):
            word = list(stem)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(word))
                word[at : at + 1] = rng.choice(["", "a", "é", "zz", word[at] * 2])
            words["".join(word)] = rng.randrange(1, 60)
    return words


@pytest.mark.parametrize("shard", [20, 20_000])
def test_spelling_variants_match_brute_force(spark, spelled, shard, monkeypatch):
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", shard)
    rows = [(i, f"{word.capitalize() if i % 2 else word}, 7" * n, "x") for i, (word, n) in enumerate(spelled.items())]
    documents = spark.createDataFrame([*rows, (-1, None, "x"), (-2, "", "x")], "doc_id bigint, text string, word string")
    counted = collections.Counter()
    for _, text, _ in rows:
        counted.update(re.findall("[A-Za-zÀ-ÿ]+", lower(text)))
    kept = {w: n for w, n in counted.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in kept if edits(w, v)] for w in kept}
    best = {w: min(v, key=lambda x: (-kept[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if kept[v] >= 2 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    got = spelling_variants.group_spelling_variants(spelling_variants.word_counts(documents)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert len(form) > 20 and any(form.get(v) for v in form.values())


def plain_simhash(text):
    words = re.findall(WORD, lower(text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("shard", [30, 100_000])
def test_simhash_groups_match_brute_force(spark, shard, monkeypatch):
    monkeypatch.setattr(simhash_groups, "SHARD_ROWS", shard)
    rng = random.Random(2)
    original = [f"w{rng.randrange(900)}" for _ in range(300)]
    texts = [None, "", " ", "One two", "one\ttwo", "中文 字", " ".join(original).upper()]
    for i in range(150):
        edited = list(original)
        for _ in range(rng.randrange(1, 14)):
            edited[rng.randrange(300)] = f"e{i}"
        texts.append(" ".join(edited))
    texts += [texts[9]] * 4
    prints = [plain_simhash(text) for text in texts]
    group = list(range(len(texts)))
    links = [(i, j) for i, j in itertools.combinations(group, 2) if (prints[i] ^ prints[j]).bit_count() <= 4]
    for _ in texts:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    schema = "doc_id bigint, text string, fingerprint int"
    documents = spark.createDataFrame([*((i, t, 0) for i, t in enumerate(texts)), (None, "gone", 0)], schema)
    got = simhash_groups.group_by_simhash(documents).collect()
    assert sorted(map(tuple, got)) == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group, strict=True))]
    assert 2 < len(set(group)) < 150
    assert simhash_groups.group_by_simhash(documents.limit(0)).count() == 0


@pytest.mark.parametrize("total", [100, 10**7, 10**9])
def test_every_partition_plan_finds_random_neighbours(total):
    """With any plan, a value and one within four bits of it share a key in some partition."""
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 1 << 63, size=200, dtype=np.uint64)
    plan = simhash_groups.plan_partitions(sample, total)
    assert len(plan) > 1 and sum(mask for mask, _ in plan) <= (1 << 64) - 1
    for value in sample[:40]:
        other = value ^ np.uint64(sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False)))
        assert any(int((value ^ other) & np.uint64(mask)).bit_count() <= threshold for mask, threshold in plan)
