"""Each operator against a brute-force version, on small rows that hold the odd cases too.

All texts are made up for the tests: some are corrupted, insulting or repeated on purpose.
"""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from bankpanel.llm.bit_sliced import top_k
from bankpanel.llm.components import connected_components
from bankpanel.llm.decontaminate import find_contamination, words_of
from bankpanel.llm.html_blocks import read_blocks
from bankpanel.llm.main_text import extract_main_text, train_labeller
from bankpanel.llm.packing import evolve, fewest_sequences, pack_documents
from bankpanel.llm.passage_dedup import byte_anchors, remove_shared_passages
from bankpanel.llm.quality import grams, score_quality, train_quality
from bankpanel.llm.repeat_dedup import remove_repeated_passages
from bankpanel.llm.shared_contexts import packed_spans, shared_spans, starts_around
from bankpanel.llm.simhash import close_prints, fingerprint, near_duplicates
from bankpanel.llm.suffix_order import suffix_order
from bankpanel.llm.tokens import WordTokenizer, tokenizer_definition
from bankpanel.llm.toxicity import score_toxicity, train_toxicity
from bankpanel.llm.url_rules import judge_urls

WORDS = [a + b for a in ("the", "on", "ré", "st", "ing", "zu") for b in ("an", "le", "", "or", "ß", "42", ",", ".")]


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, a shared passage, empty, null and long ones."""
    chance = random.Random(seed)
    make = lambda n: " ".join(chance.choices(WORDS, k=n))
    passage = make(45)
    found = [make(chance.randint(1, 120)) for _ in range(count)]
    found += [found[3], found[3], found[5] + " end", f"{make(20)} {passage} {make(9)}", f"{passage}\t\n{make(30)}", passage]
    return [*found, None, "", " \n ", "x", make(4000), "the " * 300]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that operators use inside must not get in the way.
    rows = [(i, t, None, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, bits string").repartition(5)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def cut(parts, gone):
    return [p for p, g in zip(parts, gone) if not g]


@pytest.mark.parametrize("largest_group", [2000, 2, 0])
def test_shared_byte_passages(documents, largest_group):
    seen, expected = {}, {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if seen.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        expected[i] = (len(data), int(gone.sum()), int(np.diff(np.r_[0, gone]).clip(0).sum()) if len(data) else 0, bytes(cut(data, gone)))
    found = by_id(remove_shared_passages(documents, largest_group=largest_group))
    assert {k: (*v[:3], bytes(v[3])) for k, v in found.items()} == expected


@pytest.mark.parametrize("largest_group", [2000, 2, 0])
def test_repeated_word_passages(documents, largest_group):
    split = [(t or "").encode().split() for t in texts()]
    count = Counter(tuple(w[at : at + 35]) for w in split for at in range(len(w) - 34))
    expected = {}
    for i, words in enumerate(split):
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 34):
            if count[tuple(words[at : at + 35])] > 1:
                gone[at : at + 35] = True
        expected[i] = (len(words), int(gone.sum()), b" ".join(cut(words, gone)).decode())
    assert by_id(remove_repeated_passages(documents, largest_group=largest_group)) == expected


def test_common_passages_do_not_meet_in_one_group(spark):
    chance, line = random.Random(5), "the same line of more than fifty bytes in many texts"
    rows = [(i, f"{chance.random()} {chance.random()} {line} {chance.random()} {chance.random()}".encode()) for i in range(400)]

    def group_sizes(found):
        sizes = np.diff(found.anchors)
        yield packed_spans(np.full(len(sizes), -1), sizes, sizes)

    def surroundings(text, places):
        return ((min(p, 26), text[max(0, p - 26) : p + 50]) for p in places.tolist())

    def passages(text, places):
        starts = starts_around(places, 26, len(text) - 50)
        return starts, [text[s : s + 50] for s in starts.tolist()]

    found = by_id(shared_spans(spark.createDataFrame(rows, "id long, text binary"), byte_anchors(50, 24), surroundings, passages, group_sizes, 50, True, 100))
    assert max((s >> 32 for s in found.pop(-1, ([],))[0]), default=0) <= 100
    start = {i: t.index(line.encode()) for i, t in rows}
    assert found.keys() == start.keys() - {0}
    assert all(any(s >> 32 <= start[i] and s & 0xFFFFFFFF >= start[i] + len(line) for s in spans) for i, (spans,) in found.items())


def test_suffix_order_equals_sorting():
    chance = random.Random(4)
    for _ in range(2000):
        text = [chance.randint(0, chance.choice((0, 1, 3))) for _ in range(chance.randint(0, 25))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_simhash_groups(documents):
    prints = [fingerprint((t or "").encode()) for t in texts()]
    words = texts()[0].lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    assert prints[0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert by_id(near_duplicates(documents)) == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_large_groups_lose_no_link(spark, distance):
    chance, base = random.Random(distance), 0x0123456789ABCDEF
    prints = {base ^ sum(1 << b for b in chance.sample(range(40), chance.randint(0, 4))) for _ in range(300)}
    links = close_prints(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= distance:
                assert roots.get(p, p) == roots.get(q, q)


def test_benchmark_passages(spark, documents):
    source = texts()
    items = [(1, " ".join(source[2].split()[:30])), (10, " ".join(source[-2].split()[100:140])), (2, "Zuan, strange pair"), (3, None), (4, "..."), (None, source[0])]
    windows = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = {}
    for i, text in enumerate(source):
        words, hit, found = words_of((text or "").encode()), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if named := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= named
        expected[i] = (len(words), len(hit), sorted(str(f) for f in found if f is not None), bool(hit))
    assert by_id(find_contamination(documents, spark.createDataFrame(items, "item_id int, text string"))) == expected


def test_packing_search_fills_sequences_that_best_fit_cannot():
    # Made-up sizes: three documents each fill one of 1000 sequences; best fit alone needs over 1100.
    random, capacity = np.random.default_rng(1), 4096
    first = random.integers(capacity // 4, capacity // 2, 1000)
    second = random.integers(capacity // 4, (capacity - first) // 2 + 1)
    sizes = random.permutation(np.concatenate([first, second, capacity - first - second]))
    founders, found = (evolve(sizes, capacity, [], 0, generations=g)[0] for g in (0, 16))
    assert np.bincount(found, weights=sizes).max() <= capacity and len(found) == len(sizes)
    assert fewest_sequences(sizes, capacity) == 1000 <= found.max() + 1 < founders.max() + 1
    assert found.max() + 1 <= 1005


@pytest.mark.parametrize("sizes,fewest", [([], 0), ([10], 1), ([6, 6, 6], 3), ([6, 6, 5, 5], 3), ([5, 5, 5, 5], 2), ([7, 7, 4, 4, 4], 4), ([1] * 21, 3)])
def test_fewest_sequences_is_the_best_possible_for_small_cases(sizes, fewest):
    assert fewest_sequences(np.array(sizes, np.int64), 10) == fewest


def test_packing_is_a_round_trip(documents):
    tokenizer, capacity = Tokenizer.from_str(tokenizer_definition()), 256
    pieces = pack_documents(documents, capacity=capacity).collect()
    used = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    room: list[int] = []
    for size in sorted((r["length"] for r in pieces), reverse=True):
        fits = next((i for i, free in enumerate(room) if free >= size), None)
        if fits is None:
            room.append(capacity - size)
        else:
            room[fits] -= size
    assert max(used.values()) <= capacity and len(used) <= len(room)
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity].tobytes())) for at in range(0, len(ids), capacity)]


def test_token_ids_equal_the_tokenizers():
    # Made up: texts that name the tokenizer's own marks, and each Latin letter.
    odd = ["one <|endoftext|> two", "<|startoftext|>", "a<|endoftext|>b", "<|ENDOFTEXT|>", "文<|endoftext|>"] + [f"a{chr(c)}b {chr(c)}" for c in range(0x250)]
    tokenizer = Tokenizer.from_str(tokenizer_definition())
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]
    assert list(WordTokenizer(tokenizer_definition()).encode(odd)) == expected


def test_repeated_vectors_and_ties(spark):
    rows = [(50, [1.0, 0.0]), (50, [1.0, 0.0]), (7, [2.0, 5.0]), (3, [2.0, 1.0]), (3, [2.0, 1.0]), (9, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(tuple, top_k(df, df.where("vec_id = 50"), k=3).collect()))
    assert found == [(50, 1, 3, 131072), (50, 2, 3, 131072), (50, 3, 7, 131072)]


def test_nearest_vectors(spark):
    chance = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(v, 1)]) for i, v in enumerate(chance.normal(size=(200, 6)))]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, 200, 50):
        order = sorted((i for i in range(200) if i != q), key=lambda i: (-int(whole[i] @ whole[q]), i))[:5]
        expected |= {(q, rank, i, int(whole[i] @ whole[q])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in top_k(df, df.where("vec_id % 50 = 0")).collect()} == expected


def test_address_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en", "allow"), ("org", "/fr/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {
        "http://x.A.Net/english?q": ("x.a.net", "/english", "a.net/en", "allow"), "https://a.net/de/": ("a.net", "/de/", "net/", "block"),
        "http://net": ("net", "", None, "allow"), "http://b.org/fr/1#x": ("b.org", "/fr/1", "org/fr/", "allow"), "planet.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://planet/": ("planet", "/", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, host string")
    assert by_id(judge_urls(pages, rules)) == dict(enumerate(urls.values()))


def test_main_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href=/>menu</a></ul></nav>"
        "<article><h1>Fish &amp; chips</h1><p><b>One two\n three four five six.<br><p>Short.</p></article>"
        "<div class=comments><p>I liked this a lot, thank you.</p></div><footer>&copy; us"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page)], "page_id long, url string, html string")
    found = [tuple(r) for r in extract_main_text(pages, train_labeller(WORDS, examples=600)).orderBy("page_id").collect()]
    text = "Fish & chips\nOne two three four five six.\nShort."
    assert found == [(1, "u", text), (1, "u", text), (2, None, ""), (3, "u", "")]


def test_main_text_of_deep_and_many_classed_pages(spark):
    deep = "<div>" * 45 + "<article><h1>Title of it</h1><p>The first of some sentences, in a row.<p>And one more sentence.</article>" + "</div>" * 45
    comments = "<article><p>The first of some sentences, in a row.</article><div class='a b c d e f g h comments'><p>I liked this a lot, thank you.</p></div>"
    pages = spark.createDataFrame([(1, "u", f"<body>{deep}"), (2, "u", f"<body>{comments}")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages, train_labeller(WORDS, examples=600)).collect()}
    assert found[1] == "Title of it\nThe first of some sentences, in a row.\nAnd one more sentence."
    assert found[2] == "The first of some sentences, in a row."


def test_blocks_after_deep_nesting_keep_their_marks():
    deep = "<div>" * 60 + "<p>Deep." + "</div>" * 60
    blocks = read_blocks(f"<article class=story>{deep}<p>After.</p></article><p>Out.")
    assert [(b.text, b.path[:2]) for b in blocks] == [("Deep.", ("article", ".story")), ("After.", ("article", ".story")), ("Out.", ("p",))]


def test_text_without_white_space_counts_whole():
    start = "文" * 100
    assert ("a!?",) in grams(f"{start}!?") and grams(f"{start}!?") != grams(start)
    assert ("a,a;a:",) in grams("a,a;a:a|a") and ("a|a",) in grams("a,a;a:a|a")


def test_classifiers_on_held_out_texts(spark):
    chance = random.Random(7)
    prose = lambda: ". ".join(" ".join(chance.choices(WORDS[:30], k=9)).capitalize() for _ in range(6))
    poor, rude = lambda: " | ".join(chance.choices(WORDS, k=40)), lambda: f"{prose()} you {chance.choice(('grumbler', 'grumbling'))} fool. {prose()}"
    rows = [(i, f()) for i, f in enumerate([prose, poor, rude] * 20)] + [(90, None), (91, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    quality = by_id(score_quality(df, train_quality([(f(), int(f is not poor)) for f in [prose, poor, rude] * 60])))
    toxic = by_id(score_toxicity(df, train_toxicity([(f(), int(f is rude)) for f in [prose, poor, rude] * 60])))
    for i in range(60):
        assert (quality[i][0] >= 0.5) == (i % 3 != 1)
        assert (toxic[i][0] >= 0.7) == (i % 3 == 2)
    assert "fool" in toxic[2][1] and toxic[90] == toxic[91] == (0.0, None) and quality[90] == quality[91]


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (
        remove_shared_passages(none), remove_repeated_passages(none), near_duplicates(none), find_contamination(none, benchmark), pack_documents(none),
        top_k(vectors, vectors), score_quality(none, train_quality([])), score_toxicity(none, train_toxicity([])),
    ):
        assert found.count() == 0
    assert not any(r["contaminated"] for r in find_contamination(documents, benchmark).collect())
