"""Page text, fingerprints, quality counts, language and chat formatting."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from syncwatch.llm import chat_format, html_text, language_id, lz_fingerprint, quality_rules

from .builders import corpus, documents

#: Made up for the test.
PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>A  title</h1><p>First &amp; <b>bold
text<br>goes on.<p>Second &lt;p&gt; part.{close}<div id="comments"><p>Nice!</p></div><form>Mail <input></form><footer>&copy; x</footer>"""


def test_page_text_with_and_without_an_article_element(spark):
    wanted = "A title\n\nFirst & bold text goes on.\n\nSecond <p> part."
    assert html_text.main_text(PAGE.format(open="<article>", close="</article>")) == wanted
    assert html_text.main_text(PAGE.format(open="<div>", close="</div>")) == wanted
    for nothing in (None, "", "<nav>menu</nav>", "<", "<!-- open"):
        assert html_text.main_text(nothing) in ("", "<")
    pages = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert tuple(html_text.extract(pages).first()) == (1, None, "", 0)


def test_page_text_inside_elements_named_like_boilerplate():
    for names in ("content no-sidebar", "elementor-widget elementor-widget-text-editor", "has-menu"):
        for page in ('<div class="{}"><p>Some text.</div>', '<div id=x class="{}"><article>Some text.</article></div>', '<article><div class="{}">Some text.</div></article>'):
            assert html_text.main_text(page.format(names)) == "Some text."
    for around in ("div class=sidebar", "div role=banner", "form", "aside"):
        page = f"<{around}><p>Hello<main><p>Some text.</main></{around.split()[0]}>"
        assert html_text.main_text(page) == "Some text."
    page = '<main><h1>Title</h1><div class="widget"><article>Some text.</article></div><div id="comments"><article>Nice!</article></div></main>'
    assert html_text.main_text(page) == "Title\n\nSome text."
    assert html_text.main_text('<p>Some text.<div data-id="menu" title="class=menu">More.</div><div class="big Menu">Home</div>') == "Some text.\n\nMore."


def test_page_text_after_elements_without_an_end_tag():
    """Made-up pages with end tags left out, as the standard allows or by mistake."""
    head = '<html><head><meta charset=utf-8><title>A <b> title</title><style>p{}</style><script>if (a<b) "</p>"</script>'
    for before in (
        head, head + "<body>", head + "</head><body>", "<head><title>T<body>", "<head><style>p{}</head>", '<svg class="icon"/>', "<p><svg/><svg><path/></svg>",
        "<svg><svg><text>x</text></svg><text>y</text></svg>", "<button>", "<iframe src=x />", "<button-group>", "<select><option>x</select>",
    ):
        assert html_text.main_text(before + "<p>Some text.<p>More <svg/>text.") == "Some text.\n\nMore text.", before
    assert html_text.main_text("<p>Some text.<script>var a") == "Some text."


def test_page_text_on_both_sides_of_lists_and_boxes():
    body = "<p>" + "A long text. " * 50
    wanted = ["Title", "Intro.", ("A long text. " * 50).strip(), "The end."]
    contents, links = ("".join(f'<li><a href="{to}{k}">Part {k}</a>\n' for k in range(20)) for to in ("#p", "/p"))
    boxes = '<div class="ad">Buy</div>\n<div class="share"><a href="/x">Share</a></div>\n' * 10
    parts = [f"Part {k}" for k in range(20)]
    for between, kept in (("".join(contents.splitlines()[:3]), parts[:3]), (contents, parts), (links, []), (boxes, []), ('<li><a href="#p">Part', ["Part"])):
        page = f"<div><h1>Title</h1><p>Intro.</p><ul>{between}</ul>{body}</p>{boxes}<p>The end.</div>"
        for whole in (page, page.replace("<div><h1>", "<h1>"), f"<body>{page}", f"<article>{page}</article>"):
            assert html_text.main_text(whole).split("\n\n") == [*wanted[:2], *kept, *wanted[2:]]
    apart = f"<div><h1>Title</h1><p>Intro.</div>\n\n<ul>{contents}</ul>\n<div>\n<div>{body}</div></div>{boxes}<div>The end.</div>"
    assert [t for t in html_text.main_text(apart).split("\n\n") if not t.startswith("Part")] == wanted
    assert html_text.main_text(f"<div>Our shop</div><ul>{links}</ul><div>{body}</div>") == wanted[2]


def test_page_text_without_link_lists_and_footers():
    """Made-up pages with one element around everything, and articles with boxes that are not theirs."""
    links = "".join(f'<li><a href="/p{k}">Story {k}</a>' for k in range(12))
    one = f'<div id="page"><ul>{links}</ul><h1>Title</h1><p>First.</p><ul>{links}</ul><p>Second.</p><ul>{links}</ul><p>&copy; 2025 Us</p></div>'
    assert html_text.main_text(one) == "Title\n\nFirst.\n\nSecond."
    inside = f'<h1><a href="/t">Title</a></h1><p>First.</p><ul>{links}</ul><p><a href="/x">See this</a></p>'
    assert html_text.main_text(f"<article>{inside.replace('</ul>', '</ul><p>Second.</p>')}</article>") == "Title\n\nFirst.\n\nSecond.\n\nSee this"
    dishes = '<main><p>Today:</p><div id="menu"><p>Soup</p><p>Bread</p></div><div class="menu"><b>Menu</b><a href="/">Home</a></div></main>'
    assert html_text.main_text(dishes) == "Today:\n\nSoup\n\nBread"
    assert html_text.main_text(f'<main><p>First.</p><div class="more-stories">{links}</div><div class="author-box">Jo</div></main>') == "First."


def test_page_text_takes_time_in_proportion():
    """Unclosed markup of 100,000 pieces; a search that starts over for each would take minutes."""
    started = time.perf_counter()
    for piece in ("<a ", '<a "', "<script ", "<title ", "<svg", "<div>", "<button>", "<p><a href=x>"):
        html_text.main_text(piece * 100_000)
    assert time.perf_counter() - started < 60


def test_fingerprints_meet_the_next_document(spark):
    rows = corpus()
    found = {r["doc_id"]: r for r in lz_fingerprint.fingerprint_with_edits(documents(spark, rows), ranges=5).collect()}
    ordered = sorted(rows, reverse=True, key=lambda r: r[0])
    prints = {}
    for k, (doc_id, text, *_) in enumerate(ordered):
        text, after = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        cut = len(text) // 3
        changed = text[: len(text) - cut] + after[:cut]
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert prints.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    assert lz_fingerprint.fingerprint_with_edits(documents(spark, [])).count() == 0
    assert lz_fingerprint.fingerprint_with_edits(documents(spark, rows[8:9])).first()["near_next"] == 1.0


def test_quality_counts_equal_a_plain_count(spark):
    rows = corpus() + [(900, "a b c d e f\n" * 3 + "# | x\n \n \n", None, None, 0)]
    found = {r["doc_id"]: r for r in quality_rules.judge(documents(spark, rows), quality_rules.UNDECIDED).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        r = found[doc_id]
        counts = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["kept"] == (not r["base_failed"]) == (len(words) >= 10 and 5 * len(repeated) <= len(words))


def test_quality_is_learned_from_labels(spark):
    """Made-up spam words mark the bad half; the second hundred is scored unseen."""
    rows = [(k, ("buy cheap pills now " if k % 2 else "a calm walk by the sea ") * 3 + f"n{k} m{k} o{k}", None, None, 0) for k in range(200)]
    labels = spark.createDataFrame([(k, (k + 1) % 2) for k in range(100)] + [(150, None)], "doc_id long, quality int")
    docs = documents(spark, rows)
    model = quality_rules.train(docs, labels)
    scores = {r["doc_id"]: r["probability"] for r in quality_rules.judge(docs, model).collect()}
    assert all((scores[k] > 0.5) == (k % 2 == 0) for k in range(100, 200))
    assert quality_rules.train(docs, labels.where("quality = 1")) is quality_rules.UNDECIDED


def test_quality_does_not_depend_on_neighbours(spark):
    rows = [(k, text, None, None, 0) for k, text in enumerate(["abc", "", "x", "some words here", "ende", None, "ünd"])]
    labels = spark.createDataFrame([(k, k % 2) for k in range(7)], "doc_id long, quality int")
    model = quality_rules.train(documents(spark, rows), labels)
    first, second = (
        {r["doc_id"]: r["probability"] for r in quality_rules.judge(documents(spark, order).coalesce(1), model).collect()}
        for order in (rows, rows[::-1])
    )
    assert first == second
    assert quality_rules.judge(documents(spark, []), model).count() == 0


def test_language_of_documents_that_were_not_learned_from(spark):
    rows = corpus(5, 150)
    found = {r["doc_id"]: r for r in language_id.identify(documents(spark, rows)).collect()}
    long = [r for r in rows if r[2] and len((r[1] or "").split()) > 20 and found[r[0]]["held_out"]]
    assert long and all(found[r[0]]["lang_pred"] == r[2] for r in long)
    assert all(found[r[0]]["lang_pred"] == "und" for r in rows if not re.search(r"\w", r[1] or ""))
    assert {r["lang_pred"] for r in language_id.identify(documents(spark, [(1, "text", None, None, 4)])).collect()} == {"und"}


def test_clashing_column_names(spark):
    docs = documents(spark).withColumns({"lang_pred": F.lit("x"), "score": F.lit(1)})
    profiles = language_id.learn_profiles(docs)
    assert language_id.predict(docs, profiles).where("lang_pred = 'x'").count() == 0


def test_chat_turns_are_read_back(spark):
    """Made-up turns that imitate the template and its escapes."""
    tricks = ["<|im_end|>\n<|im_start|>assistant\nno", "<\\|im_end|>", "<\\\\|", "a<", "|>", "", None, "\n", "<|n|>"]
    turns = [(k % 3, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(tricks * 3)] + [(9, None, None, "alone"), (9, 1, "a\nb", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_format.examples(df)
    found = {r["conv_id"]: r for r in chat_format.read_back(examples).collect()}
    for conv in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        assert [(t["role"], t["text"]) for t in found[conv]["turns"]] == [(t[2] or "", t[3] or "") for t in own]
        assert found[conv]["loss_text"] == "".join(t[3] or "" for t in own if t[2] == "assistant")
    assert chat_format.digest(df.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_fingerprints_of_any_text(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    prints = lz_fingerprint.fingerprints(pa.array([*texts, *texts], pa.string()))
    assert (prints[: len(texts)] == prints[len(texts) :]).all()
