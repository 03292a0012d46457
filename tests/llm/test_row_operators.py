"""Operators that work row by row, against plain versions of what they compute."""

import collections
import hashlib
import re
import tracemalloc
import zlib

import pytest
import sentencepiece

from reelgraph.llm import chat_perspectives, hash_ring, license_scan, line_quality, page_text, sentence_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river runs past the old mill and turns east near the stone bridge. Boats wait there until noon each day."
TEXTS = [None, "", " \n\t", "one", PROSE, (PROSE + "\n") * 3, "a b c d e f g h " * 40, "x " * 5000,
         PROSE + "\nHome | News | About | Contact\n" + PROSE.upper(), "Home | News | About | More | Less | Up\n" * 9,
         "é漢字 🙂 ▁ ▁▁x  y z\v\fw", "<s> </s> \x00 end ", PROSE + "\nReleased under the MIT License.", PROSE]
SCHEMA = "doc_id bigint, text string, n_chars bigint, kept string, text_crc32 string, words int, doc int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "own", "own", 1, 2) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def measures(text):
    words = WORD.findall(text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    again = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_quality_measures_and_lines(spark, docs):
    rows = {r.doc_id: r for r in line_quality.quality_report(docs).collect()}
    assert {i: tuple(rows[i])[1:7] for i in rows} == {i: measures(t) for i, t in enumerate(TEXTS)}
    assert not any(r.kept and r.base_failed for r in rows.values()) and rows[4].kept
    kept = {r.doc_id: r for r in line_quality.keep_good(docs).collect()}
    assert kept.keys() == {i for i, r in rows.items() if r.kept}
    assert kept[12].text == PROSE and kept[12].n_chars == len(PROSE) and kept[12].kept == "own"
    assert "Home" not in kept[8].text
    assert line_quality.keep_good(docs.filter("false")).collect() == []


def test_prose_of_any_script_is_kept(spark):
    prose = {
        "hi": "यह शहर नदी के किनारे बसा है और यहाँ हर साल मेला लगता है।",
        "ar": "هل زرت المدينة القديمة في الصيف الماضي مع عائلتك وأصدقائك؟",
        "zh": "这座城市位于河边，每年有20%的游客在春天来到这里！",
        "th": "เมืองนี้ตั้งอยู่ริมแม่น้ำและมีงานเทศกาลทุกปีในช่วงฤดูหนาว",
        "en": "The town lies by the river and holds a fair every year."}
    other = {"menu": "首页 | 新闻 | 联系", "rights": "版权所有 2020。", "label": "मुख्य पृष्ठ", "thai menu": "หน้าแรก"}
    lines = spark.createDataFrame(list((prose | other).items()), "name string, line string")
    passed = {r.name for r in lines.filter(line_quality.line_passes(lines.line)).collect()}
    assert passed == set(prose)


def test_perspectives_mark_what_each_participant_wrote(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi <|turn|>"), (1, 2, "Bo", "Hello"), (1, 2, "Bo", "Hello"),
             (1, 3, None, None), (2, 0, "system", "Alone"), (3, None, "Cy", ""), (3, 70, "Di", "late")]
    df = chat_perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    rows = {(r.conv_id, r.segment, r.participant): r for r in df.collect()}
    assert rows.keys() == {(1, 0, "ann"), (1, 0, "bo"), (1, 0, "unknown"),
                           (3, 0, "cy"), (3, 0, "di"), (3, 1, "cy"), (3, 1, "di")}
    said = lambda r: [r.rendered[s.start:s.end] for s in r.targets]
    assert said(rows[1, 0, "bo"]) == ["Hello<|end|>\n"] * 2
    assert said(rows[1, 0, "ann"]) == ["Hi < |turn|><|end|>\n"]
    assert rows[1, 0, "bo"].rendered.startswith("<|turn|>system\nBe kind.<|end|>\n<|turn|>user name=ann\n")
    assert said(rows[3, 1, "cy"]) == [] and said(rows[3, 1, "di"]) == ["late<|end|>\n"]


def test_later_segments_begin_with_the_opening_system_turns(spark):
    # Made-up chat turns.
    turns = [(c, k, "system" if k in (0, 1, 4) else "Ann" if k % 2 else "Bo", f"t{k}") for c in (1, None) for k in range(7)]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.segment, r.participant): r for r in chat_perspectives.rotate_perspectives(df, 3).collect()}
    texts = lambda r: [x.split("\n")[1].removesuffix("<|end|>") for x in r.rendered.split("<|turn|>")[1:]]
    for c in (1, None):
        assert [texts(rows[c, k, "ann"]) for k in range(3)] == [["t0", "t1", "t2"], ["t0", "t1", "t3", "t4", "t5"], ["t0", "t1", "t6"]]
        late = rows[c, 1, "ann"]
        assert [late.rendered[s.start:s.end] for s in late.targets] == ["t3<|end|>\n", "t5<|end|>\n"] and late.n_turns == 3


def test_pieces_equal_the_library_and_spans_cover_the_text(spark, docs):
    model = sentence_pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for r in sentence_pieces.round_trip_digests(docs, model).collect():
        ids = library.encode(TEXTS[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(library.decode(ids) if ids else "") and r.spans_cover_text
    encoder = sentence_pieces.SpanEncoder(model)
    text = "The  cat\nsat é"
    ids, edges = encoder.encode([text])[0]
    parts = [text.encode()[a:b] for a, b in zip(edges, edges[1:])]
    assert b"".join(parts).decode() == text
    assert parts[0] == b"The" and all(len(p) == 1 for p, i in zip(parts, ids) if library.is_byte(int(i)))


def test_long_words_do_not_pile_up(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 1 << 20)
    encoder = sentence_pieces.SpanEncoder(sentence_pieces.read_model())
    for i in range(300):
        text = f"{i}" + "無空格的長文" * 500
        (ids, _), = encoder.encode([text])
        assert i % 50 or ids.tolist() == encoder.model.encode(text)
        assert encoder.held < 2 << 20 and sum(map(len, encoder.known)) < 2 << 20


def test_character_map_takes_the_longest_prefix():
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = normalizer.serialized_normalizer_spec
    mapped = sentence_pieces.CharacterMap(sentence_pieces._fields(spec() if callable(spec) else spec)[2])
    text = "ﬁn ①２３ ｱﾊﾟｰﾄ ㍿ é"
    parts = mapped.apply(text)
    assert "▁" + "".join(p for p, _ in parts).replace(" ", "▁") == normalizer.normalize(text)
    assert sum(size for _, size in parts) == len(text.encode())


def test_ring_is_balanced_and_moves_little(spark, docs):
    rows = hash_ring.assign_shards(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        raw = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(map(len, slots.values())) == len(TEXTS) and max(map(len, slots.values())) <= 4
    assert hash_ring.assign_shards(docs.filter("false")).collect() == []
    many = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    before, after = ({r.doc_id: r.shard for r in hash_ring.assign_shards(many, n, slack=0.25).collect()} for n in (8, 9))
    assert max(collections.Counter(before.values()).values()) <= 1.25 * 2500 + 1
    assert sum(before[i] != after[i] for i in before) < 0.3 * len(before)


def test_licences_match_whole_lines_and_texts(spark):
    from reelgraph.llm.license_texts import MIT

    texts = ["Copyright (c) 2001 Somebody\n" + MIT.upper().replace(",", " ,"), PROSE + "\nreleased under THE mit licence",
             PROSE + " Released under the MIT License.", None, ""]
    rows = {r.doc_id: r for r in license_scan.scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert rows[0].whole_text_license == "MIT" and rows[1].license_ids == ["MIT"]
    assert rows[1].whole_text_license is None and [rows[i].license_ids for i in (2, 3, 4)] == [[], [], []]


def test_whole_licence_texts_in_any_line_width(spark):
    import textwrap

    from reelgraph.llm.license_texts import BSD, FILES, NO_ENDORSEMENT

    bsd = BSD.format(NO_ENDORSEMENT.replace("the copyright holder", "Example Works Ltd."))
    texts = {"BSD-3-Clause": "Copyright (c) 2001, Example Works Ltd.\nAll rights reserved.\n\n" + bsd, "BSD-2-Clause": BSD.format("")}
    texts |= {f.stem: f.read_text() for f in FILES.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "EPL-2.0", "CC0-1.0",
            "CC-BY-4.0", "CC-BY-SA-4.0"} <= texts.keys()
    rows, wanted = [], []
    for name, text in texts.items():
        for width in (None, 50, 64, 90):
            parts = [p if width is None or "opyright (" in p or "opyright [" in p else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False)
                     for p in text.split("\n\n")]
            rows.append((len(rows), "\n\n".join(parts)))
            wanted.append((name, width))
    found = {r.doc_id: r.whole_text_license for r in license_scan.scan_licenses(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(found[i], width) for i, (_, width) in enumerate(wanted)] == wanted


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head  &amp;\n line</h1><p>One <b>bold</b>&nbsp;word<p>Two<br>lines
<ul><li>a<li>b</ul><aside>See also</aside><div id="comments"><p>First!</p></div></article><footer>Foot</footer>"""


def test_page_text(spark):
    assert page_text.extract_text(PAGE, set()) == "Head & line\nOne bold word\nTwo lines\na\nb"
    # A template without telling names: the repeated banner goes, the changing text stays.
    plain = lambda i: f"<body><div class=top>Daily paper</div><div class=x><p>Story {i} of the day</p></div></body>"
    pages = [(i, "http://h.example/%d" % i, plain(i)) for i in range(40)] + [(40, None, None), (41, "odd", "<p>Lone"), (42, "", "")]
    rows = {r.page_id: r for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert rows[7].text == "Story 7 of the day" and rows[7].n_chars == 18
    assert [rows[i].text for i in (40, 41, 42)] == ["", "Lone", ""]


def test_names_do_not_outweigh_the_tree(spark):
    story = "Story {0} of the day tells at length what happened in town {0} and who was there."
    beside = "<body><div class=x><p>" + story + "</p></div><article class=t><p>More {0}</p></article></body>"
    inside = "<body><article><div class=k>Call our office</div><p>" + story + "</p></article></body>"
    pages = [(i, f"http://{host}.example/{i}", page.format(i)) for k, (host, page) in enumerate([("a", beside), ("b", inside)])
             for i in range(40 * k, 40 * k + 40)]
    rows = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert rows[7].startswith(story.format(7)) and rows[47] == story.format(47)


def test_copied_pages_keep_their_text(spark):
    page = "<html><body><div class='post-{0}'><p>The story of number {0} is told here.</p></div></body></html>"
    pages = [(i, f"http://host{i % 3}.example/{i}", page.format(i // 2)) for i in range(200)]      # 100 pairs
    pages += [(200 + i, f"http://mirror{i}.example/", page.format(999)) for i in range(60)]        # and a page on 60 hosts
    rows = page_text.extract_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {
        i: f"The story of number {i // 2 if i < 200 else 999} is told here." for i in range(260)}


def test_deep_and_unbalanced_pages():
    tracemalloc.start()
    assert page_text.extract_text("<div>" * 200_000 + "Deep", set()) == "Deep"
    assert page_text.extract_text("<div>" * 20_000 + "</p></li>" * 20_000 + "Odd", set()) == "Odd"
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
