"""The text operators against brute-force versions, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from plateau.llm import (
    decontaminate,
    html_extract,
    language_id,
    near_dedup,
    packing,
    piece_tokenizer,
    quality_rules,
    substring_dedup,
    tool_calls,
    warc,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(45))


def _text(random_, n, words=4000):
    return " ".join(f"w{random_.randrange(words)}" + random_.choice(["", "", "", ".\n", " "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: exact and near copies, shared passages, repeats inside a text, nulls, empty and long texts."""
    r = random.Random(3)
    texts = [_text(r, r.randrange(1, 200)) for _ in range(40)]
    texts += texts[:6] + [x + " end" for x in texts[6:12]]
    texts += [f"{_text(r, 30)} {PASSAGE} {_text(r, 30)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "De " * 300, f"{PASSAGE}\n{PASSAGE}\n{PASSAGE}", "x" * 50_000, _text(r, 20_000, 60), "a\x00b   é\U0001f389 ## $ |"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def documents(spark, rows):
    """The rows with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(d, t, "x", 7) for d, t in rows], "doc_id long, text string, key string, n_words long")


def _by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_quality_measurements(documents, rows):
    got = _by_id(quality_rules.rule_ledger(documents))
    for doc, text in rows:
        words, places, seen, repeated_lines = WORD.findall(text or ""), defaultdict(list), set(), 0
        for at in range(len(words) - 2):
            places[tuple(words[at : at + 3])].append(at)
        covered = {at + k for found in places.values() if len(found) > 1 for at in found for k in range(3)}
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated_lines += line in seen
                seen.add(line)
        row = got[doc]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_quality_ablation_counts_documents_that_one_rule_rejects(documents):
    bits = [row.failed_rules for row in quality_rules.rule_ledger(documents).collect()]
    for row in quality_rules.ablation(quality_rules.rule_ledger(documents), "v1").collect():
        bit = quality_rules.BIT[row.rule]
        assert (row.n_failed, row.n_only_this) == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))


@pytest.mark.parametrize("item_bytes", [1 << 20, 300])
def test_contamination(spark, documents, rows, item_bytes):
    items = [(1, PASSAGE.upper()), (1, PASSAGE.upper()), (2, "One!"), (3, None), (4, " ".join(WORD.findall(rows[0][1] + rows[1][1])[:14])), (5, "--"), (None, "w1 w2")]
    found = _by_id(decontaminate.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"), item_bytes))
    windows = defaultdict(set)
    for item, text in items:
        words = decontaminate.folded_words(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[at : at + 10])].add("" if item is None else str(item))
    for doc, text in rows:
        words, hit, ids = decontaminate.folded_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if own := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    ids |= own
        row = found[doc]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(ids), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()


def test_repeated_passages(documents, rows):
    got, seen = _by_id(substring_dedup.repeat_digests(documents)), set()
    for doc, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_near_duplicates(documents, rows):
    bags = {doc: Counter(near_dedup.shingle_hashes(text).tolist()) for doc, text in rows}
    root = {doc: doc for doc in bags}
    for a in bags:
        for b in range(a):
            if bags[a] and bags[b] and near_dedup.similarity(bags[a], bags[b]) >= near_dedup.SIMILARITY:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {doc: new if r == old else r for doc, r in root.items()}
    assert {doc: row.class_id for doc, row in _by_id(near_dedup.near_duplicates(documents)).items()} == root


def test_near_duplicates_among_many_looser_copies(spark):
    """Made-up copies of one text: 200 with 9 words changed are below 0.8 to all others, 9 with 3 words changed are above it to each other."""
    r, rows = random.Random(8), []
    for doc in range(209):
        places = set(r.sample(range(5, 395, 5), 9 if doc < 200 else 3))
        rows.append((doc, " ".join(f"e{doc}.{at}" if at in places else f"w{at}" for at in range(400))))
    got = _by_id(near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {doc: row.class_id for doc, row in got.items()} == {doc: min(doc, 200) for doc in range(209)}


def test_recall_against_all_pairs(spark, sf001):
    """Of all pairs of near duplicates nine in ten at least are found."""
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    bags = {doc: Counter(near_dedup.shingle_hashes(text).tolist()) for doc, text in documents.collect()}
    holders = defaultdict(list)
    for doc, bag in bags.items():
        for shingle, n in bag.items():
            holders[shingle].append((doc, n))
    pairs = []
    for doc in bags:
        common = Counter()
        for shingle, n in bags[doc].items():
            for other, m in holders[shingle]:
                common[other] += min(n, m)
        size = bags[doc].total()
        pairs += [(doc, other) for other, n in common.items() if other < doc and n / (size + bags[other].total() - n) >= near_dedup.SIMILARITY]
    got = _by_id(near_dedup.near_duplicates(documents))
    found = sum(got[a].class_id == got[b].class_id for a, b in pairs)
    assert pairs and found >= 0.9 * len(pairs)


def test_signatures_estimate_weighted_similarity():
    a, b, same = Counter({1: 3, 2: 1, 3: 5, 7: 1}), Counter({1: 2, 2: 1, 3: 9, 8: 2}), []
    for seed in range(200):
        ids = np.random.default_rng(seed).integers(1, 1 << 62, 10, dtype=np.uint64)
        times = near_dedup.signatures([np.array([ids[x] for x in bag.elements()]) for bag in (a, b)])
        same.append((times[0] == times[1]).mean())
    assert abs(np.mean(same) - near_dedup.similarity(a, b)) < 0.015


def test_encoding_equals_the_library():
    encoder, r = piece_tokenizer.PieceEncoder(piece_tokenizer.read_model()), random.Random(5)
    parts = [*"aabbcehht  \n\t\r\0é漢🎉▁<>0x12'", "the", "ing", "   ", "<s>", "<0x0A>", "<unk>", "ﬁ", "é", "===="]
    for _ in range(5000):
        text = "".join(r.choices(parts, k=r.randrange(15)))
        ids = encoder.encode(text)
        assert ids == encoder.library.encode(text)
        assert encoder.decode(ids) == encoder.library.decode(ids)


def test_token_ids_come_with_the_digest_of_their_text(spark):
    texts = {1: "One plain sentence.", 2: "Another one, with 12 numbers.", 3: None}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = _by_id(corpus_pipeline.tokens(spark, documents, ""))
    assert {doc: row.decoded_sha256 for doc, row in got.items()} == {doc: hashlib.sha256((text or "").encode()).hexdigest() for doc, text in texts.items()}


def test_packing_round_trip(documents, rows):
    encode, found = packing.byte_encoder(packing.read_ranks()), defaultdict(dict)
    for row in packing.pack_documents(documents, packing.read_ranks(), sequence=256, block_tokens=5000).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(positions) == 256
        for doc, offset, start, end in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            found[doc][offset] = ids[start:end]
            assert positions[start:end].tolist() == list(range(end - start))
    for doc, text in rows:
        assert np.concatenate([[], *(part for _, part in sorted(found[doc].items()))]).tolist() == encode(text or "").tolist()


def test_best_fit_decreasing_takes_the_fullest_bin_that_fits():
    r = random.Random(1)
    lengths, bins = [r.randrange(1, 101) for _ in range(500)], []
    for length in sorted(lengths, reverse=True):
        fits = [b for b in bins if b[0] >= length]
        best = min(fits, default=None, key=lambda b: b[0])
        if best is None:
            bins.append(best := [100])
        best[0] -= length
    packed = packing.best_fit_decreasing(lengths, 100)
    assert sorted(i for b in packed for i in b) == list(range(500))
    assert sorted(100 - sum(lengths[i] for i in b) for b in packed) == sorted(b[0] for b in bins)


def test_main_text():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><li>Menu</nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A &amp; B</h1><p>One<br>two &eacute;<p><b>Three</b>
    four<div class="share">Tweet</div><script>var a = "<p>no</p>"</script><section id="comments"><p>First!</p></section></article>
    <aside>Side</aside><form>Mail</form><footer>&copy;</footer></body></html>"""
    assert html_extract.read_page(html_extract.parse(page))[0] == "A & B\n\nOne two é\n\nThree four"


def test_words_in_names_of_headings_and_parts_of_an_article_do_not_remove_them():
    page = """<h2 id="related-work">A</h2><article><h2 id="search-methods">B</h2><section id="social-history"><p>C</p></section>
    <div class="navy">D</div><div id="informed-consent">E</div><div class="share-buttons">Tweet</div><div id="comments">First!</div></article>"""
    assert html_extract.read_page(html_extract.parse(page))[0] == "A\n\nB\n\nC\n\nD\n\nE"


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "layout-sidebar-right", "search-results", "main-menu-open"])
def test_layout_names_around_an_article_do_not_remove_it(name):
    """Made-up pages: the text stands in an article, in a form, or in plain containers."""
    text = "<h1>T</h1><p>Text of the page.</p>"
    for inner in (f"<article>{text}</article>", f"<main>{text}</main>", f"<form>{text}</form>", f"<div>{text}</div>"):
        page = f'<body><div class="{name}"><nav>Menu</nav>{inner}</div><div class="{name}">Side</div></body>'
        assert html_extract.read_page(html_extract.parse(page))[0] == "T\n\nText of the page."


@pytest.mark.parametrize("name, stays", [
    *((name, False) for name in ("comment-body", "post-comments", "cookie-notice", "newsletter-signup", "related-posts", "sidebar", "ad")),
    *((name, True) for name in ("has-sidebar", "related-work", "social-history", "search-methods", "informed-consent", "navy"))])
def test_comments_notices_and_adverts_in_an_article_go(name, stays):
    page = f'<article><p>Text of an article.</p><div class="{name}">Inner</div><p><math><mi>x</mi></math></p></article>'
    assert html_extract.read_page(html_extract.parse(page))[0] == "Text of an article." + "\n\nInner" * stays + "\n\nx"


@pytest.mark.parametrize("pages", [6, 300])
def test_the_same_menu_goes_on_small_and_large_sites(spark, pages):
    """A made-up site with an unmarked menu on six of its pages."""
    rows = [(i, "http://a.example/", f"<body>{'<div><a>Home</a> <a>News</a></div>' * (i < 6)}<article><p>Text {i}</p></article></body>") for i in range(pages)]
    got = html_extract.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Text {i}" for i in range(pages)}


def test_text_beside_articles_stays(spark):
    page = "<main><h1>Title</h1><div><p>Long main text</p></div><article><p>Teaser</p></article></main><div>More</div>"
    assert html_extract.read_page(html_extract.parse(page))[0] == "Title\n\nLong main text\n\nTeaser\n\nMore"
    pages = [(i, f"https://a.example/{i}", page.replace("text", f"text {i}")) for i in range(8)]
    got = {r.text for r in html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {f"Title\n\nLong main text {i}" for i in range(8)}


def test_site_template_goes_and_shared_paragraphs_stay(spark):
    pages = [(i, f"https://a.example/{i}", f"<div>Subscribe to us</div><div><p>Text {i}</p></div>") for i in range(8)]
    pages += [(i, f"https://b.example/{i}", f"<article><p>Text {i}</p><p>Licence</p></article>") for i in range(8, 16)] + [(16, None, None), (17, "x", "")]
    got = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i}" if i < 8 else f"Text {i}\n\nLicence" if i < 16 else "" for i in range(18)}


def test_a_long_text_on_a_few_pages_of_a_large_site_is_template(spark):
    offer = "<div>Order two of our large boxes now and get the third one free</div>"
    pages = [(i, f"https://a.example/{i}", f"<div><h2>{'Results' if i < 8 else i}</h2><p>Text {i}</p></div>{offer if i < 8 else ''}") for i in range(200)]
    got = {r.page_id: r.text for r in html_extract.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{'Results' if i < 8 else i}\n\nText {i}" for i in range(200)}


def test_archive_round_trip(spark, tmp_path):
    long, r = "é" * 100, random.Random(2)
    huge = "".join(chr(r.randrange(32, 127)) for _ in range(1000)) * 17_000
    pages = [(3, "u", long), (1, "u\nv", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", huge), (None, "u", long)]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {row.page_id: row for row in warc.read_archives(spark, folder).collect()}
    assert {page: row.refers_to for page, row in got.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: None, None: 1}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert got[page].payload == (payload if got[page].record_type == "response" else b"")


def test_a_damaged_archive_is_noticed():
    data = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_archive((warc.member(data) + b"\0") * 2))) == 2
    with pytest.raises(ValueError):
        list(warc.read_archive(warc.member(data.replace(b"\r\n\r\npayload", b"\r\n\r\npayloat")) + b"\0"))


@pytest.mark.parametrize("languages", range(2, 30, 9))
def test_codewords_differ_in_many_bits(languages):
    code = language_id.codewords(languages)
    assert len({tuple(word) for word in code.tolist()}) == languages
    assert min((a != b).sum() for i, a in enumerate(code) for b in code[:i]) >= min(2 ** (languages - 2), code.shape[1] // 4)


def test_languages_of_held_out_documents(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    lang = {row.doc_id: row.lang for row in frame.select("doc_id", "lang").collect()}
    held_out = [row for row in language_id.language_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect() if row.held_out]
    assert sum(row.lang_pred == lang[row.doc_id] for row in held_out) >= 0.98 * len(held_out) > 0


@pytest.mark.parametrize("arguments, schema, status", [
    ("{}", "true", None), ("{}", "false", "invalid"), ('{"a":1}', '{"properties":{"a":true}}', None), ('{"a":1}', '{"properties":{"a":false}}', "invalid"),
    ("{}", '{"type":"thing"}', "bad_schema"), ("3", '{"minimum":"low"}', "bad_schema"), ("3", '{"multipleOf":2}', "bad_schema"), ("3", "[", "bad_schema"),
    ("3", '{"required":3,"type":"object"}', "invalid"), ("{}", '{"required":3}', "bad_schema"), ("[" * 200_000, "{}", "invalid"), ("NaN", "{}", "invalid"),
    ("1e999", "{}", "invalid"), ('"\\ud83d"', '{"type":"string"}', None), ('{"\\ud83d":1}', '{"additionalProperties":false}', "invalid"),
    ("2", '{"const":2}', None), ("true", '{"const":1}', "invalid"), ('"ab"', '{"pattern":"^a"}', None), ('"ba"', '{"pattern":"^a"}', "invalid"), ('"b"', '{"pattern":"("}', "bad_schema"),
    ("2", '{"anyOf":[{"type":"string"},{"maximum":2}]}', None), ("3", '{"anyOf":[{"type":"string"},{"maximum":2}]}', "invalid"), ("3", '{"allOf":[{"exclusiveMaximum":3}]}', "invalid"),
    ("[1,2]", '{"maxItems":1}', "invalid"), ('"abc"', '{"minLength":3}', None), ('{"a":"x"}', '{"additionalProperties":{"type":"integer"}}', "invalid"), ("{}", None, "unknown_tool")])
def test_arguments_that_models_make_up(arguments, schema, status):
    """Made-up arguments and schemas, sound and broken."""
    got, error, value = tool_calls.judge(arguments, schema)
    assert got == status and (error is None) == (status in (None, "unknown_tool"))
    json.loads(tool_calls.canonical({"arguments": value, "error": error}).encode())


def test_depths_in_one_pass_equal_those_of_rounds(spark, monkeypatch):
    """Random made-up references between calls, some in circles."""
    r = random.Random(6)
    calls = [(c, f"c{i}", 1, i, 0, json.dumps([{"$ref": f"c{r.randrange(12)}"} for _ in range(r.choice([0, 0, 1, 2]))])) for c in range(30) for i in range(12)]
    frame = spark.createDataFrame(calls, "conv_id long, call_id string, n long, turn long, place int, arguments string")
    known = {(c, call): set(re.findall(r"c\d+", arguments)) for c, call, *_, arguments in calls}

    def depth(c, call, above=()):
        deeper = [depth(c, other, (*above, call)) if other not in above and other != call else None for other in known[c, call]]
        return None if None in deeper else max(deeper, default=-1) + 1

    expected = {key: depth(*key) for key in known}
    for limit in (tool_calls.SORTED_AT_ONCE, 9):
        monkeypatch.setattr(tool_calls, "SORTED_AT_ONCE", limit)
        assert {(row.conv_id, row.call_id): row.depth for row in tool_calls.call_depths(frame).collect()} == expected


def test_turns_without_a_conversation_are_linked_to_none(spark):
    """Made-up chat turns."""
    call = json.dumps([{"id": "a", "function": {"name": "f", "arguments": "{}"}}])
    rows = [(None, 1, "assistant", "", call, None), (None, 2, "tool", "result", None, "a"), (None, 1, "assistant", "", call, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string")
    found = tool_calls.link_tool_calls(messages, spark.createDataFrame([("f", "{}")], "name string, parameters string")).collect()
    assert sorted((row.conv_id, row.status) for row in found) == [(None, "orphan"), (None, "unanswered"), (None, "unanswered")]


def test_tool_calls(spark):
    def call(id_, name, arguments):
        return f'{{"id":"{id_}","function":{{"name":"{name}","arguments":"{arguments}"}}}}'

    first = call("a", "add", r'{\"y\":2,\"x\":1}')
    messages = [
        (1, 1, "assistant", None, f"[{first},{call('b', 'add', r'{\"x\":{\"$ref\":\"c\"}}')}]", None), (1, 2, "tool", "3", None, "a"),
        (1, 3, "assistant", None, f"[{call('c', 'add', r'{\"x\":{\"$ref\":\"a\"}}')}]", None), (1, 4, "tool", "4", None, "zz"),
        (2, 1, "assistant", None, f"[{call('a', 'add', r'{\"x\":\"one\"}')},{call('b', 'nope', '{}')}]", None), (2, 2, "assistant", None, "broken", None),
        (2, 3, "assistant", None, f"[{call('p', 'add', r'{\"x\":{\"$ref\":\"q\"}}')},{call('q', 'add', r'{\"x\":{\"$ref\":\"p\"}}')}]", None),
    ]
    schema = '{"type":"object","required":["x"],"properties":{"x":{"type":"number"}}}'
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"),
        spark.createDataFrame([("add", schema)], "name string, parameters string")).collect()
    assert {(r.conv_id, r.call_id): (r.status, r.depth) for r in linked} == {
        (1, "a"): ("ok", 0), (1, "c"): ("unanswered", 1), (1, "b"): ("unanswered", 2), (1, "zz"): ("orphan", None),
        (2, "a"): ("invalid", 0), (2, "b"): ("unknown_tool", 0), (2, "p"): ("circular", None), (2, "q"): ("circular", None)}
    assert next(r.message for r in linked if (r.conv_id, r.call_id) == (1, "a")) == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_tool_calls_that_use_an_id_again(spark):
    """A made-up chat that numbers its calls anew in each turn."""
    def calls(*arguments):
        return json.dumps([{"id": "call_0", "function": {"name": "add", "arguments": json.dumps(x)}} for x in arguments])

    messages = [
        (1, 1, "assistant", None, calls({"x": 1}), None), (1, 2, "tool", "one", None, "call_0"), (1, 3, "assistant", None, calls({"x": 2}), None),
        (1, 5, "assistant", None, calls({"x": {"$ref": "call_0"}}, {"x": 4}), None), (1, 6, "tool", "three", None, "call_0"),
        (1, 7, "tool", "four", None, "call_0"), (1, 8, "tool", "five", None, "call_0"),
    ]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(messages, "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"),
        spark.createDataFrame([("add", "{}")], "name string, parameters string")).collect()
    assert sorted((r.turn, r.place or 0, r.status, r.depth, json.loads(r.message)["result"]) for r in linked) == [
        (1, 0, "ok", 0, "one"), (3, 0, "unanswered", 0, None), (5, 0, "ok", 1, "three"), (5, 1, "ok", 0, "four"), (8, 0, "duplicate", None, "five")]


def test_empty_tables(documents, spark):
    none = documents.filter("doc_id < 0")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    frames = [
        quality_rules.rule_ledger(none), decontaminate.find_contamination(none, spark.createDataFrame([], "item_id long, text string")),
        substring_dedup.repeat_digests(none), near_dedup.near_duplicates(none), packing.pack_documents(none, packing.read_ranks()),
        piece_tokenizer.token_digests(none, piece_tokenizer.read_model()), html_extract.extract_text(pages),
    ]
    assert [frame.count() for frame in frames] == [0] * len(frames)


def test_documents_are_dropped_alike_in_one_and_many_passes(spark, documents):
    """Made-up items from the documents' own passage, a repeated one and short ones."""
    items = [(1, PASSAGE), (2, "nowhere to be found in any of these texts at all today"), (2, "one"), (None, None), (3, "x" * 50_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    extra = documents.selectExpr("*", "'mine' as digest", "doc_id as item")
    clean = {r.doc_id for r in decontaminate.find_contamination(documents, benchmark).collect() if not r.contaminated}
    for item_bytes in (1 << 20, 100):
        kept = decontaminate.drop_contaminated(extra, benchmark, item_bytes)
        assert kept.columns == extra.columns and {r.doc_id for r in kept.collect()} == clean
