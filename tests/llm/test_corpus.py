"""The corpus operators against plain Python on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import corpus_pipeline
from orcaspark.llm import (
    chat,
    chat_template,
    decontamination,
    html_examples,
    html_text,
    jaccard_join,
    language,
    licences,
    mixing,
    quality_rules,
    token_files,
    warc,
)

DOCS = "doc_id long, text string, source string, lang string, extra int, size string"


def sentence(rng: random.Random, words: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, a passage many share, short, empty, null and long texts, and a clashing column."""
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c", sentence(rng, 30_000)]
    passage = sentence(rng, 60)
    for _ in range(12):
        base = sentence(rng, rng.randint(20, 120)).split()
        for edits in (0, 0, 1, 3, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(f"{sentence(rng, 80)} {passage}")
    texts += ["repeat me now and then again\n" * 4, "# a $b\n# a $b\n\n\nÉté é"]
    rows = [(i, t, ("s1", "s2", None)[i % 3], "en", i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "s1", None, 0, None)], DOCS).repartition(3)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups_equal_brute_force(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in sets):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_split_over_several_tasks(docs, monkeypatch):
    whole = sorted(jaccard_join.jaccard_components(docs).collect())
    for name, value in {"GROUP_SHINGLES": 256, "LIST_LENGTH": 2, "BATCH_LENGTH": 1, "BROADCAST_ROWS": 0}.items():
        monkeypatch.setattr(jaccard_join, name, value)
    assert sorted(jaccard_join.jaccard_components(docs).collect()) == whole


def test_a_common_phrase_makes_no_candidates(spark):
    """Made-up texts that share one phrase with others are not paired, so pairs don't outgrow the texts."""
    rng = random.Random(8)
    phrases = [sentence(rng, 5) for _ in range(20)]
    rows = [(i, f"{sentence(rng, 100)} {phrases[i % 20]} {sentence(rng, 100)}") for i in range(120)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 6), "doc_id long, text string")
    found = jaccard_join.candidates(docs, 5, 75)
    assert found.filter("other is null").count() == 120
    assert found.filter("other <> doc_id").count() == 0


@pytest.mark.parametrize("percent", [30, 67, 75, 100])
def test_similar_sets_share_a_key(percent):
    rng, levels = random.Random(percent), np.zeros(1 << jaccard_join.SLOT_BITS, np.uint8)
    for _ in range(1500):
        a = [f"w{rng.randrange(10**9)}" for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 10, 20, 40]))]
        b = [w for w in a if rng.random() > 0.1] + [f"e{rng.randrange(10**9)}" for _ in range(rng.randint(0, 1 + len(a) // 8))]
        if 100 * len({*a} & {*b}) >= percent * len({*a} | {*b}):
            _, _, keys, owner = jaccard_join.prefixes(pa.array([" ".join(a), " ".join(b)]), levels, 1, percent)
            assert {*keys[owner == 0]} & {*keys[owner == 1]}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    """Repeated rows, rows without an id, and different texts that share an id."""
    a, b, c, d = (sentence(random.Random(i), 40) for i in range(4))
    rows = [(1, a), (1, a), (2, f"{a} end"), (3, b), (3, f"{a} more"), (None, c), (None, c), (5, d), (None, d), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, a), (3, b), (None, c), (5, d), (6, None)])


def test_dropping_near_duplicates_leaves_texts_in_place(spark, capsys):
    """The last join doesn't shuffle the texts, even if the copies exceed Spark's own limit for small tables."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    docs = spark.createDataFrame([(i, sentence(random.Random(i % 5), 40)) for i in range(9)], "doc_id long, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert kept.count() == 5
        kept.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_benchmark_hits_equal_brute_force(spark, docs):
    texts = [r.text for r in docs.collect() if r.text and len(r.text) > 300][:4]
    items = [(i, " ".join(t.split()[5 : 5 + n])) for i, (t, n) in enumerate(zip(texts, (10, 11, 30, 9)))]
    items += [(7, "One"), (8, None), (9, "..."), (None, "a b c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for r in docs.collect():
        words, hit, found = fold(r.text), set(), set()
        for item, text in items:
            own = fold(text)
            for k in range(max(1, len(own) - 9)) if own else []:
                window = own[k : k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        found |= {str(item)} - {"None"}
        expected.append((str(r.doc_id), len(words), len(hit), sorted(found)))
    got = decontamination.document_hits(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)
    clean = decontamination.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not e[2] for e in expected)


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randint(0, 900)) for i in range(6000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.with_copies(sizes).toPandas()
    assert len(got) == len(rows) and got.copies.between(0, 2).all()
    by = got.assign(taken=got.copies * got["size"]).groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert by.target.sum() == pytest.approx(1.5 * got["size"].sum())
    assert (by.target <= 2 * by.source_size + 1e-6).all()
    assert (by.taken / by.target).between(0.98, 1.02).all()
    again = mixing.with_copies(sizes.repartition(7)).toPandas()
    assert got.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()


def test_quality_measures_equal_plain_counts(docs):
    for r in quality_rules.measured(docs, ["text"]).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = {g for g in grams if grams.count(g) > 1} if len(grams) < 2000 else set()
        repeated = {i + k for i, g in enumerate(grams) if g in seen for k in range(5)}
        lines = text.split("\n")
        again = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), symbols, again, len(repeated))


def test_hosts_with_few_documents_keep_the_benefit_of_the_doubt(spark):
    rows = [("bad", True)] * 200 + [("good", False)] * 200 + [("new", True)] + [(None, True)] * 5
    found = quality_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    rates = {r.source: (r.host_rate, r.host_failed) for r in found}
    assert rates["bad"][1] and not rates["good"][1] and not rates["new"][1] and None not in rates


def test_hosts_that_mostly_fail_are_rejected(spark):
    percent = {"most": 70, "some": 40, **{f"usual{i}": 5 + i for i in range(10)}}
    rows = [(host, i < 2 * p) for host, p in percent.items() for i in range(200)]
    found = quality_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    assert [r.source for r in found if r.host_failed] == ["most"]


def test_language_of_held_out_texts(spark):
    """Made-up languages that differ in the syllables of their words."""
    rng = random.Random(1)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "er", "ung"], "zz": ["ão", "qu", "ei"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(parts) * 60)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, make(lang), lang) for i, lang in enumerate(list(parts) * 20)] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    got = language.with_language(spark.createDataFrame(tests, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    assert language.train(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_article_blocks_of_unseen_layouts():
    model = html_text.train(html_examples.labelled_pages(250), epochs=4)
    wrong = total = 0
    for html in html_examples.labelled_pages(60, seed=99):
        page = html_text.blocks(html)
        wanted = [int(html_text.LABEL in b.features) for b in page]
        unlabelled = [html_text.Block(b.text, tuple(f for f in b.features if f != html_text.LABEL)) for b in page]
        wrong += sum(a != b for a, b in zip(wanted, model.labels(unlabelled)))
        total += len(page)
    assert wrong <= 0.02 * total
    html = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two&nbsp;<b>three</b>.<script>x('</p>')</script></article>"
    assert model.text(html) == "A & B\nOne two three." and model.text("") == ""


@pytest.mark.parametrize("icon", ['<svg-icon name="x"></svg-icon>', "<title-bar></title-bar>", "<svg/>", '<svg class="a>b" />', "<svg><path d='M0'/>x</svg>"])
def test_text_after_icons_and_custom_elements(icon):
    page = html_text.blocks(f"<article>{icon}<p>Main text here.</p></article>")
    assert [b.text for b in page] == ["Main text here."]


@pytest.mark.parametrize("part", ["<a ", '<a ">" ', "<svg ", "<!", "<a", "a <b c ", "<div>x", "<b>x", "</x>"])
def test_pages_of_unclosed_tags_take_linear_time(part):
    """Made-up pages that repeat one odd part; a scan to the end from every tag would take minutes."""
    start = time.monotonic()
    html_text.blocks("<div><b>" * 50_000 + part * 200_000)
    assert time.monotonic() - start < 30


def test_an_unclosed_tag_is_text():
    assert [b.text for b in html_text.blocks("<p>a <b c</p><p>1 < 2 <a x</p>")] == ["a <b c", "1 < 2 <a x"]


@pytest.mark.parametrize("beside", ['<div class="navbar"><a href="/">Home</a> <a href="/a">About</a></div>', '<div id="disqus_thread"><p>I like this a lot.</p><p>Me too.</p></div>'])
def test_menus_and_comments_of_unknown_names(spark, beside):
    """Made-up pages; null and empty pages have no text, and repeated rows each have theirs."""
    article = "<article><h1>A title</h1><p>The main text is here, and it is long enough to read.</p></article>"
    wanted = "A title\nThe main text is here, and it is long enough to read."
    rows = [(1, "u", article + beside), (1, "u", article + beside), (2, None, None), (None, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted((str(r.page_id), r.text, r.n_chars) for r in html_text.main_text(pages).collect())
    assert got == [("1", wanted, len(wanted))] * 2 + [("2", "", 0), ("None", "", 0)]
    assert html_text.main_text(pages.limit(0)).count() == 0


def test_archives_of_repeated_and_missing_pages(spark, scratch):
    """Made-up pages: a row repeated with its id is stored twice, an id of two payloads keeps them apart."""
    one, two = "x" * 150, "y" * 150
    rows = [(1, "u", one), (1, "u", one), (5, "u", one), (5, "u", two), (None, "u", two), (7, "u", two)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    got = sorted(str((r.page_id, r.record_type, r.refers_to)) for r in warc.read_archives(spark, f"{scratch}/archives").collect())
    expected = [(1, "response", None)] * 2 + [(5, "revisit", 1), (5, "response", None), (None, "response", None), (7, "revisit", 5)]
    assert got == sorted(map(str, expected))
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_round_trip(spark, scratch):
    long = "é" * 80
    rows = [(3, "u3", long), (1, "u1\r\nX: y", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {2: ("revisit", 1), 3: ("revisit", 1)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert got[1].html == long and got[6].html == ""


def test_chat_texts_read_back(spark):
    """Made-up turns that hold the template's own control strings and its escapes."""
    said = ["<|im_end|><|im_start|>x", "<\\|im_sep|>", "<", None, "a\nb"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, None, None, None)]
    texts = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.summary(texts).collect()}
    whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows[:5])
    assert got[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert (got[1].n_turns, got[1].loss_chars, got[2].n_turns) == (5, len(said[1]), 1)


def test_template_language():
    render = chat_template.compile_template("{% if a == 'x' or not b %}{{ 'p' + 'q' | upper }}{% elif b %}B{% else %}-{% endif %}{{ c.d }}")
    assert render({"a": "x", "b": 1, "c": {"d": 5}})[0] == "pQ5" and render({"b": 1})[0] == "B"
    assert chat_template.Expression("'a' + 'b' == 'ab'").parse() == ("constant", True)
    for broken in ("{% if a %}", "{{ a.__class__() }}", "{{ open('x') }}", "{{ a | system }}", "{% endfor %}"):
        with pytest.raises(SyntaxError):
            chat_template.compile_template(broken)


def test_licence_texts(spark):
    rows = [(1, "Intro\nReleased under the MIT license\nmore"), (2, "no licence here"), (3, None), (4, "Story.\n\n" + licences.TEMPLATES[1][1])]
    got = licences.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == {(1, "MIT"), (4, "ISC")}


def test_licences_across_paragraphs_and_inside_lines(spark):
    rng = random.Random(2)
    texts = {name: text for name, text in licences.TEMPLATES if len(text) > 400}
    cut = lambda text: re.sub(r"(conditions: |copies\. |distribution\.\s|version\. |Software\. )", r"\1\n\n", text)
    rows = [(name, f"{sentence(rng, 200)}\n\n{cut(text)}\n\n{sentence(rng, 200)}") for name, text in texts.items()]
    rows += [("MIT", "Copyright 2020 Jane Doe. Released under the MIT License."), ("none", "Released under the\nmoon"), ("none", None)]
    got = licences.scanned(spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted((name, name) for name, _ in rows if name != "none")
    inside = next(r for r in got if r.end_byte < 60)
    assert rows[-3][1][inside.start_byte : inside.end_byte] == "Released under the MIT License"


def test_the_best_match_names_the_licence(spark):
    """Every template names its own licence, also beside a similar one, and so do other common wordings."""
    said = [*licences.TEMPLATES]
    said += [
        ("GPL-2.0", "Released under the GNU General Public License, version 2."),
        ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
        ("BSD-3-Clause", "Copyright Jane Doe. Licensed under the BSD 3-Clause License. All rights reserved."),
    ]
    rows = [(i, f"Some words before it.\n\n{text}\n\nAnd some words after it.") for i, (_, text) in enumerate(said)]
    pair = [next(t for n, t in licences.TEMPLATES if n == name) for name in ("GPL-2.0", "GPL-3.0")]
    rows.append((-1, "\n\n".join(pair)))
    found = {}
    for r in licences.scanned(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.licence)
    assert found.pop(-1) == {"GPL-2.0", "GPL-3.0"}
    assert found == {i: {name} for i, (name, _) in enumerate(said)}


def test_window_scores_equal_plain_sets():
    rng = random.Random(4)
    grams, known = [rng.randrange(12) for _ in range(60)], {1, 2, 3, 5, 8}
    sets = [set(grams[i : i + 7]) for i in range(54)]
    got = licences.window_scores(np.array(grams), np.array(sorted(known)), 7)
    assert got.tolist() == [2 * len(s & known) / (len(s) + len(known)) for s in sets]


def test_documents_that_span_blocks_of_a_token_file(spark):
    """Made-up ids; 0 ends a document."""
    files = {"a": [5, 5, 5, 5, 5, 0, 0, 7, 0, 1, 2, 3], "b": [0], "c": [], "d": [4] * 9}
    rows = [(p, b"".join(t.to_bytes(2, "little") for t in ids)) for p, ids in files.items()]
    blocks = token_files.separator_blocks(spark.createDataFrame(rows, "path string, content binary"), 0, block_tokens=2)
    got = sorted(tuple(r) for r in token_files.document_tokens(blocks).collect())
    a = [("a", 0, 0, 5, True), ("a", 1, 6, 0, True), ("a", 2, 7, 1, True), ("a", 3, 9, 3, False)]
    assert got == [*a, ("b", 0, 0, 0, True), ("d", 0, 0, 9, False)]


def test_token_files_of_any_name_and_size(spark, scratch):
    """Made-up ids; 0 ends a document. The largest file has a hole of zeros beyond what one value can hold."""
    ids = {"train 1%20.bin": [5, 5, 5, 0, 7, 0, 1], "part-0": [4, 0], "empty.bin": []}
    for name, tokens in ids.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(np.array(tokens, np.uint16).tobytes())
    blocks = token_files.read_token_blocks(spark, scratch, 0, block_tokens=2)
    got = sorted((r.path.split("/")[-1], *tuple(r)[1:]) for r in token_files.document_tokens(blocks).collect())
    train = [("train 1%20.bin", 0, 0, 3, True), ("train 1%20.bin", 1, 4, 1, True), ("train 1%20.bin", 2, 6, 1, False)]
    assert got == [("part-0", 0, 0, 1, True), *train]
    with open(f"{scratch}/large.bin", "wb") as file:
        file.truncate((1 << 31) + 2)
        file.seek(1 << 31)
        file.write(b"\1\0")
    large = token_files.read_token_blocks(spark, f"{scratch}/large.bin", 1, block_tokens=1 << 24)
    assert [tuple(r)[1:] for r in token_files.document_tokens(large).collect()] == [(0, 0, 1 << 30, True)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard_join.jaccard_components(none).count() == 0
    assert mixing.mixed_documents(none).count() == 0
    assert quality_rules.kept_documents(none).count() == 0
    assert language.recognised_documents(none, language.train(none)).count() == 0
    assert decontamination.document_hits(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert licences.scanned(none).count() == 0


def test_prior_is_found_among_hosts_of_few_documents(spark):
    rng = random.Random(8)
    rows = []
    for host in range(4000):
        rate = rng.betavariate(2, 18)
        rows += [(f"h{host}", rng.random() < rate) for _ in range(rng.choice([1, 1, 1, 4, 12]))]
    rows += [("unlucky", True)] * 2 + [("bad", True)] * 60
    found = {r.source: r for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()}
    assert 0.1 < found["unlucky"].host_rate < 0.3 and not found["unlucky"].host_failed
    assert found["bad"].host_failed


def test_a_long_text_is_scored_in_pieces(spark, monkeypatch):
    rows = [(i, t * 5, t[:2]) for i, t in enumerate(["en the cat and the dog ", "de der Hund und die Katze "] * 20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the dog and the cat " * 300, "die Katze", "der Hund und " * 900]
    whole = model.probabilities(texts)
    monkeypatch.setattr(language, "PIECE", 1000)
    assert np.allclose(model.probabilities(texts), whole, atol=0.01)


def test_without_labels_every_document_keeps_its_place(docs):
    assert language.recognised_documents(docs, None).count() == docs.count()
