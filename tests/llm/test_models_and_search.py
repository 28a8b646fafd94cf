"""Page text, sharding, classifier, byte encoding, vector search and packing against plain versions."""

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemart.llm import byte_bpe, classifier, packing, queries, vector_topk
from lakemart.llm.html_text import extract_text, main_text
from lakemart.llm.sharding import assign_shards, lookup_table
from lakemart.session import read_table

#: Odd texts, made up for these tests.
ODD_TEXTS = [
    None,
    "",
    " \n\t \n",
    "one",
    "ONE. two, Três! \U0001f600<|endoftext|> </w> it's",
    "a\x00b\x1c c d İstanbul ßﬁ é",
    "unbroken" * 3_000,
    "many words of a long text, " * 4_000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, 7, "x") for i, text in enumerate(ODD_TEXTS)] + [(3, "one", 7, "x"), (None, "one", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int, score string").cache()


#: A made-up page.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p > a {}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as others do, to make this page work better.</p></div>
<article><h1>Rivers &amp; lakes</h1>
<p>The first   paragraph, with <b>bold</b> text,
 and a <a href="/b">link</a>, is long enough.</p><script>var x = "<p>no</p>";</script>
<p>The second one&#8212;also long, with commas, and more words in it.</p></article>
<section class="comments"><p>Great article, thanks, I have read every word of it!</p></section>
<footer><p>Copyright, all rights reserved, by those who made this page.</p></footer></body></html>"""


def test_page_text_is_the_article_alone():
    assert main_text(PAGE).split("\n") == [
        "Rivers & lakes",
        "The first paragraph, with bold text, and a link, is long enough.",
        "The second one—also long, with commas, and more words in it.",
    ]


def test_short_sections_beside_a_long_one_are_kept():
    # Made-up paragraphs, long enough for the most points.
    long = [f"Paragraph {i}, " + "with commas, and words, " * 15 for i in range(12)]
    parts = ["".join(f"<p>{x}</p>" for x in long), "<p>One, two, three, and a few more words.</p>", "<h2>End</h2><p>Short.</p>"]
    text = [" ".join(x.split()) for x in long] + ["One, two, three, and a few more words.", "End", "Short."]
    menu = '<div><a href="/">Home</a> | <a href="/a">All about us and our pages</a></div>'
    sections = "".join(f"<section>{x}</section>" for x in parts)
    nested = "".join(f"<div><div>{x}</div></div>" for x in parts)
    articles = "".join(f"<article>{x}</article>" for x in parts)
    for body in (f"<article>{sections}</article>", f"<main><div>{nested}</div></main>", sections, f"<div>{nested}</div>", articles):
        assert main_text(f"<body>{menu}{body}{menu}</body>").split("\n") == text, body[:30]


def test_names_of_an_articles_own_parts_do_not_remove_them():
    # Made-up sections whose ids and classes come from their headings.
    long = "<p>" + "A long paragraph, with commas, and words in it. " * 8 + "</p>"
    body = f"""{long}<h2 id="related-work">Related work</h2><p>Others, too, have written much about this.</p>
<section id="social-history"><h3 class="notice">Social history</h3><p>It is short.</p></section>
<ul><li><a href="/1">First source</a></li><li><a href="/2">Second source</a></li></ul>
<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><div class="share-buttons">Share this</div>"""
    want = ["Related work", "Others, too, have written much about this.", "Social history", "It is short."]
    want += ["First source", "Second source", "So x=2 holds."]
    assert main_text(f"<article>{body}</article><div>Buy now.</div>").split("\n")[1:] == want
    loose = main_text(f"<div>Buy now.</div><div>{long}<p>And the end.</p></div><div>Buy now.</div><div class='main-nav'>{long}</div>")
    assert loose.split("\n")[1:] == ["And the end."] and loose.startswith("A long")


def test_deep_pages_take_time_in_proportion():
    started = time.process_time()
    assert main_text("<div>" * 100_000 + "deep text" + "</p></i></div>" * 100_000) == "deep text"
    assert time.process_time() - started < 30


def test_odd_pages(spark):
    pages = [None, "", "<p>", "<", "no markup & no end", "<div>" * 2_000 + "deep text", "</p></div><p>stray ends", PAGE[:700]]
    rows = [(i, page, "clash") for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r for r in extract_text(frame).collect()}
    assert len(found) == len(pages)
    assert [found[i].text for i in range(7)] == ["", "", "", "<", "no markup & no end", "deep text", "stray ends"]
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert extract_text(frame.limit(0)).count() == 0


def test_lookup_table_is_even_and_moves_little():
    shards = [f"shard {i}" for i in range(10)]
    before, after = lookup_table(shards), lookup_table(shards[:-1])
    shares = Counter(before).values()
    assert len(shares) == 10 and max(shares) - min(shares) <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.1 * len(before)
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(wrong)
    with pytest.raises(ValueError):
        lookup_table(["a"], 10)


def test_shards_of_odd_rows(spark):
    rows = [(i % 50, f"text {i}", "clash") for i in range(500)] + [(None, f"text {i}", None) for i in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = assign_shards(spark, frame, ["doc_id"], ["a", "b", "c"])
    found = placed.collect()
    assert Counter(r.text for r in found) == Counter(text for _, text, _ in rows)
    by_key = defaultdict(set)
    for r in found:
        by_key[r.doc_id].add(r.shard)
    assert by_key.pop(None) == {"a", "b", "c"}
    assert all(len(s) == 1 for s in by_key.values())
    assert assign_shards(spark, frame.limit(0), ["doc_id"], ["a"]).count() == 0


def test_quality_scores_agree_with_labels_held_out(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scores = {r.doc_id: r for r in queries.quality_scores(spark, folder).collect()}
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    held = [key for key, r in scores.items() if r.held_out and labels.get(key) is not None]
    assert all(scores[key].held_out == (zlib.crc32(str(key).encode()) % 3 == 1) for key in scores)
    right = sum(scores[key].predicted == labels[key] for key in held)
    assert right / len(held) > 0.9


def test_classifier_of_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1), (7, 0), (7, None), (None, 1), (99, 1)], "doc_id long, label int")
    weights = classifier.train(odd, labels)
    scored = classifier.score(odd, weights)
    assert sorted(scored.columns) == sorted(odd.columns)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert not classifier.train(odd, labels.limit(0)).any()
    assert classifier.score(odd.limit(0), weights).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_byte_encoding_equals_a_known_encoder_and_decodes(spark, data_dir, odd, ranks):
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    documents = read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    rows = byte_bpe.decode(byte_bpe.encode(documents, ranks), ranks).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert byte_bpe.encode(odd, ranks).dtypes[-1] == ("ids", "array<int>")
    assert byte_bpe.encode(odd.limit(0), ranks).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(3_000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(3_000))
    assert {table.slot(b"x" + key) for key in keys} == {-1}
    assert byte_bpe.PerfectHash([]).slot(b"a") == -1


def plain_top(rows, query, k):
    own, weights = query
    scores = [(-sum(a * b for a, b in zip(v, weights)), i) for i, v in rows if i != own]
    return [(i, -score) for score, i in sorted(scores)[:k]]


def test_vector_search_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "ROWS", 64)
    monkeypatch.setattr(vector_topk, "QUERIES", 8)
    random = np.random.default_rng(5)
    rows = [(i, random.normal(size=6).round(1).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 360)] + [(400, [0.0] * 6), (400, [0.0] * 6), (-20, [-1.0] * 6)]
    broken = [(401, None), (420, [float("nan")] * 6), (403, [float("inf")] + [0.0] * 5), (440, [None] * 6), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + broken, "vec_id long, embedding array<float>")
    vectors = frame.select("vec_id", vector_topk.quantise("embedding").alias("vector")).cache()
    whole = [(r.vec_id, r.vector) for r in vectors.dropna().collect()]
    assert len(whole) == len(rows)
    for k in (1, 20, 1_000):
        found = defaultdict(list)
        for r in vector_topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, k).orderBy("query_id", "rank").collect():
            found[r.query_id].append((r.vec_id, r.score))
        assert found == {i: plain_top(whole, (i, v), k) for i, v in whole if i % 20 == 0}
    assert vector_topk.top_k(vectors.limit(0), vectors).count() == 0
    assert vector_topk.top_k(vectors, vectors.limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark, data_dir, odd):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    documents = read_table(spark, f"{data_dir}/sf0.01", "documents").where("doc_id between 10 and 300").select("doc_id", "text")
    documents = documents.unionByName(odd.select("doc_id", "text"))
    expected = Counter()
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[r.doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    packed = packing.pack_documents(spark, documents, file).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == expected
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= 1.05 * sum(ends.values()) / 2048 + 1
    assert packing.pack_documents(spark, odd.limit(0), file).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40), max_size=25))
def test_packing_plan_places_every_piece_without_overlap(counts):
    placed, used = Counter(), defaultdict(list)
    for length, first, last, sequence, each, offset in packing.plan(dict(counts), 60):
        for n in range(last - first + 1):
            placed[length, first + n] += 1
            used[sequence + n // each].append((offset + n % each * length, length))
    assert placed == Counter({(length, n): 1 for length, count in counts.items() for n in range(count)})
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 60
    assert sorted(used) == list(range(len(used)))


def test_remembered_words_split_as_the_whole_text_does():
    """Texts are drawn from white space, marks and letters that meet at word starts."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.Encoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        tokens = packing.Tokens(file.read())
    parts = [" ", "  ", "\n", " \n", "\t", "\x1c", "\xa0", "a", "Word", "é", "日本", "'s", "1", "²", "!", "_", "$$$", "<|endoftext|>"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 8))) for _ in range(5000)]
    assert [encoder.encode(t).tolist() for t in texts] == [plain.encode_ordinary(t) for t in texts]
    whole = tokens.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)] == [t.ids for t in whole]


def test_memory_of_words_is_bounded(monkeypatch):
    """Made-up texts without spaces and with ever new words leave little behind."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(f"{folder}/byte_bpe_multi_50k.tiktoken")
    encoder = byte_bpe.Encoder(ranks)
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        tokens = packing.Tokens(file.read())
    monkeypatch.setattr(byte_bpe.Encoder, "MOST", 2_000)
    monkeypatch.setattr(packing.Tokens, "MOST", 2_000)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i in range(60):
        text = "".join(f"日本{j}語" for j in range(40 * i, 40 * i + 40)) + f" word{i} " + "x" * 500
        assert encoder.encode(text).tolist() == plain.encode_ordinary(text)
        assert np.frombuffer(tokens.encode([text])[0], "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert sum(map(len, (*encoder, *encoder.pieces))) < 4_000
        assert sum(map(len, tokens.known)) < 4_000


def test_vectors_without_components_score_nothing(spark):
    rows = spark.createDataFrame([(1, []), (2, []), (3, [])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_topk.top_k(rows.where("vec_id = 2"), rows).collect())) == [(2, 1, 1, 0), (2, 2, 3, 0)]
