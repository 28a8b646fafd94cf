"""MinHash near-duplicates, spelling variants and the filter audit against plain versions."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from lakemart.llm import filter_audit, minhash, spelling

WORDS = [a + b + c for a in ("ta", "lo", "mi", "zu") for b in ("ren", "sak", "vol") for c in ("o", "im", "esta")]
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def near_copies(seed: int, groups: int = 12) -> list[str]:
    """Made-up texts with copies that differ from each other by ever more words."""
    rng, texts = random.Random(seed), []
    for _ in range(groups):
        words = rng.choices(WORDS, k=rng.choice([1, 3, 8, 40, 200]))
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(WORDS)
    return texts


def shingles(text, length):
    words = [w for w in SPACE.split((text or "").translate({c: c + 32 for c in range(65, 91)})) if w]
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def smallest_reachable(keys, linked):
    """The smallest key linked to each, directly or not."""
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_comparing_all_pairs(spark, length):
    odd = [None, "", " \n\t ", "one", "ONE", "one two", "\x1c one", "long " * 30_000, "a b c d e f g h i j", "A B C D E F G H I J K"]
    texts = near_copies(length) + odd + ["one two"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, key int").repartition(5)
    sets = {i: shingles(t, length) for i, t in enumerate(texts)}
    linked = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    assert linked
    found = {r["key"]: (r.n_shingles, r.component) for r in minhash.near_duplicates(docs, shingle=length).collect()}
    root = smallest_reachable(sets, linked)
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    text = "some words that are the same in all of these made up rows"
    rows = [(5, text), (5, text), (5, "another text that shares nothing with it at all"), (None, text), (None, None), (None, "alone"), (9, text.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["key"], r.component) for r in minhash.near_duplicates(docs).collect())
    assert found == {(5, 5): 3, (None, 5): 1, (None, None): 2, (9, 5): 1}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [512, 7])
def test_groups_that_meet_in_one_bucket_are_told_apart_and_joined(spark, monkeypatch, block):
    """All nodes share one bucket, and only some pairs, none with the centre, have enough in common."""
    import numpy as np

    monkeypatch.setattr(minhash, "BLOCK_NODES", block)
    monkeypatch.setattr(minhash, "SMALL_BUCKET", block)
    sets = {i: list(range(100 * (i // 3), 100 * (i // 3) + 50)) + [10_000 + i] for i in range(60)}
    sets[-5] = [7]
    packed = spark.createDataFrame(
        [(k, bytearray(np.array(sorted(s), np.uint64).tobytes())) for k, s in sets.items()], "node long, shingles binary"
    )
    members = spark.createDataFrame([(1, k, len(s), -5, len(sets)) for k, s in sets.items()], "bucket long, node long, n_shingles long, centre long, size long")
    # Every set counts as equally large, so that only the comparison of whole sets tells them apart.
    found = minhash.links(members.selectExpr("bucket", "node", "50L n_shingles", "centre", "size"), packed, 80)
    root = smallest_reachable(sets, [(r.a, r.b) for r in found.collect()])
    assert root == {k: k if k < 0 else k // 3 * 3 for k in sets}


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]):
    form, n_near = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        n_near[word] = len(near)
        form[word] = best if best is not None and counts[best] >= 10 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, n, n_near[word], form[word], counts.get(form[word]), root))
    return rows


def test_variants_equal_comparing_all_words(spark):
    rng, counts = random.Random(3), {}
    for _ in range(60):  # made-up words, misspelt again and again
        word, n = "".join(rng.choices("abé", k=rng.randrange(7, 12))), 100_000
        while n:
            counts.setdefault(word, n)
            at, letter = rng.randrange(len(word)), rng.choice("abé")
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word + letter])
            word, n = word if len(word) > 6 else word + "abé", n // rng.choice([1, 9, 10, 11])
    counts |= {"x" * 300: 50, "x" * 301: 5, "x" * 150 + "y" + "x" * 149: 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_variants(words).collect()}
    assert found == plain_variants(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_pairs_of_near_words_are_shuffled_once(spark):
    words = spark.createDataFrame([("lettering", 30), ("letterings", 2), ("lettexing", 3)], "word string, n long")
    counts = spelling.neighbours(words).groupBy("word").count()
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {tuple(r) for r in counts.collect()} == {("lettering", 2), ("letterings", 1), ("lettexing", 1)}


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Hundert hundert-HUNDERT1hundert", "ÀHUNDERT àhundert àhundert", "Łhundert \U0001f600 hundertx", "hundertx", "a×bcdefg a×bcdefg"]
    texts.append("verylongrun" * 2_000 + " " + "verylongrun" * 2_000)
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = Counter()
    for text in texts:
        want.update(re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate({c: c + 32 for c in range(65, 91)})))
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def plain_audit(documents, labels):
    """Applies the filters in every order, one document at a time."""
    words = [[w for w in SPACE.split(t or "") if w] for _, t, _ in documents]
    failed = []
    for (key, text, _), w in zip(documents, words):
        text = text or ""
        fails = {
            "short": len(w) < 100,
            "repetitive": 100 * len(set(w)) < 80 * len(w),
            "shouting": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "symbol": bool(re.search("[#$%&*|]", text)),
            "copy": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in documents),
        }
        failed.append({name for name, fail in fails.items() if fail})
    rows, shapley = {}, defaultdict(int)
    for part in {p for _, _, p in documents}:
        mine = [(k, f) for (k, _, p), f in zip(documents, failed) if p == part]
        for order in permutations(filter_audit.CHECKS):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [k for k, f in left if name in f]
                redundant = sum(name in f for _, f in mine) - len(gone)
                left = [(k, f) for k, f in left if name not in f]
                shapley[part, name] += len(gone)
                lost = [sum(labels.get(k, (0, 0))[i] == 1 for k in gone) for i in (0, 1)]
                rows[part, order, step] = (len(left), len(gone), redundant, sum(f == {name} for _, f in mine), *lost)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_equals_applying_the_filters_in_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", "LOUD", "#", " ".join(WORDS * 3), " ".join(f"w{i}" for i in range(120)), " ".join(f"W{i}" for i in range(99)) + " %"]
    texts += [" ".join(f"{w}{rng.randrange(30)}" for w in rng.choices(WORDS, k=rng.randrange(90, 200))) + rng.choice(["", " $", " ABCDEFGH" * 20]) for _ in range(8)]
    documents = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(90)]
    documents += [(3, documents[3][1], "en"), (None, "", "en"), (None, "LOUD", None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 90, 2)}
    docs = spark.createDataFrame([(*d, 1, "clash") for d in documents], "doc_id long, text string, lang string, n int, state string").repartition(4)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    outcomes = filter_audit.count_outcomes(docs, marks)
    found = filter_audit.audit(outcomes, filter_audit.CHECKS, "part", losses=["good", "toxic"])
    got = {(r.part, tuple(r.filter_order), r.step): tuple(r)[3:] for r in found.collect()}
    assert found.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert got == plain_audit(documents, labels)
    assert filter_audit.audit(outcomes.limit(0), ["short"], "part").count() == 0
