"""Token counts, packing, page text, language and toxicity on invented texts."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import html_text, language, packing, tokens, toxicity
from tillflow.llm.common import bounded_sample, small_batches

# Texts made up for the test: odd characters, special strings and white space.
ODD_TEXTS = [
    None, "", " \t\n ", "It's the end. I'LL see 42 cats!", "J̌ K̇ İstanbul ΣΑΣ ß ﬁ",
    "a<|endoftext|>b <|startoftext|><|endoftext|>", "x\x1cy z　w\x85v", "日本語 text 🙂🙂 !!!???",
    "nowhitespace" * 3000, "é é don't  can't\n\n\nwon't ", "# " * 5000, "0123456789 ½ ²",
]


def definition(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def frame(spark, texts: list, extra: str = "length long, size long, id string"):
    rows = [(k, t, None, k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def test_token_counts_equal_the_tokenizer(spark):
    vocabulary = definition("word_bpe_49k.json")
    found = tokens.count_tokens(frame(spark, ODD_TEXTS), "text", vocabulary).collect()
    own = Tokenizer.from_str(vocabulary)
    expected = [len(own.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS]
    assert [r.n_tokens for r in sorted(found, key=lambda r: r.doc_id)] == expected


def test_token_counter_refuses_other_tokenizers():
    with pytest.raises((ValueError, KeyError)):
        tokens.TokenCounter(definition("byte_bpe_50k.json"), frozenset())


def test_packing_is_an_exact_round_trip(spark):
    vocabulary = definition("byte_bpe_50k.json")
    texts = ODD_TEXTS + ODD_TEXTS[3:6]
    found = packing.pack(frame(spark, texts), "doc_id", "text", vocabulary, 64, 0).toPandas()
    own = Tokenizer.from_str(vocabulary)
    ids = [own.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for row in found.itertuples():
        part = ids[row.doc_id][row.start : row.start + row.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == row.ids_crc32
    sizes = found.groupby("doc_id")["length"].sum()
    assert sizes.to_dict() == {k: len(x) for k, x in enumerate(ids)}
    rows = found.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 64
    assert (found[found["piece"] > 0]["length"] == 64).all()


def test_packing_an_empty_table(spark):
    docs = frame(spark, ["a"]).limit(0)
    assert packing.pack(docs, "doc_id", "text", definition("byte_bpe_50k.json"), 64, 0).count() == 0


def test_fullest_combination_equals_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        capacity = rng.randint(5, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums if s + n <= capacity}
        counts = np.bincount(lengths, minlength=capacity + 1)
        chosen = packing.fullest(counts, capacity)
        assert sum(chosen) == max(sums)
        assert (np.bincount(chosen, minlength=capacity + 1) <= counts).all()


# An invented page with every kind of boilerplate around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script>
<body class=post><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>
<div class="cookie-notice">We would like to store a few cookies on your device today.</div>
<article><h1>Fish &amp; chips</h1><p><b>Hot&nbsp;and
 crisp</b>,<br>they say.<p>Yes.<div class="ad">Buy our very best new fryer today and save money</div>
<form>Your mail <input name=m><button>Send</button></form><p>More at <a href=/x>the shop</a> soon &lt;3.
</article><aside>Other stories you may enjoy reading on this fine day</aside>
<section id="comments"><p>I liked this article a lot, thank you for writing it</section><footer>&copy; me"""


def test_page_text_leaves_boilerplate(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<<p")], "id long, html string")
    found = {r.id: r.text for r in html_text.extract(pages, "html").collect()}
    assert found[1] == "Fish & chips\n\nHot and crisp, they say.\n\nYes.\n\nMore at the shop soon <3."
    assert found[2] == found[3] == "" and found[4] is not None


def test_plain_page_keeps_its_long_paragraphs():
    text = "word " * 60
    page = f"<div><a>one</a></div><div><a>two</a></div><p>{text}</p><p>{text}</p><div><a>three</a></div>"
    kept = html_text.main_text(page, html_text.train_tree()).split("\n\n")
    assert kept == [text.strip(), text.strip()]


# Invented pages whose article stands in, or holds, elements named like boilerplate.
STORY = "The old harbour was rebuilt by its own fishermen over many long winters. " * 4


@pytest.mark.parametrize("start, end", [
    ("<form id=aspnetForm><article>", "</article></form>"),
    ("<form id=aspnetForm><div>", "</div></form>"),
    ("<div class=has-sidebar><main>", "</main><div class=sidebar>Weather today</div></div>"),
    ("<div class=has-sidebar><div>", "</div><div class=sidebar>Weather today</div></div>"),
    ("<article><section id=search>", "</section></article>"),
])
def test_wrappers_named_like_boilerplate_keep_the_article(start, end):
    page = f"<body><nav><a href=/>Home</a></nav>{start}<p>{STORY}</p><p>{STORY}</p>{end}<footer>Imprint</footer>"
    assert html_text.main_text(page, html_text.train_tree()).split("\n\n") == [STORY.strip()] * 2


def test_headings_and_comments_of_an_article():
    page = (f"<article><p>{STORY}</p><h2 id=related-work>Related work</h2><p>{STORY}</p>"
            f"<div id=comments><p>{STORY}</p></div></article><div class=related><article>{STORY}</article></div>")
    kept = html_text.main_text(page, html_text.train_tree()).split("\n\n")
    assert kept == [STORY.strip(), "Related work", STORY.strip()]


@pytest.mark.parametrize("notice", [
    "<div class=ad>Sponsored by</div>", "<div class=ad>Advertisement</div>", "<div class=share>Share</div>",
    "<div class=subscribe>Subscribe now</div>", "<div class=notice>Members only</div>", "<p class=ad>Buy shoes",
])
def test_short_notices_inside_an_article_go(notice):
    page = f"<article><p>{STORY}</p>{notice}<p>{STORY}</p></article>"
    assert html_text.main_text(page, html_text.train_tree()).split("\n\n") == [STORY.strip()] * 2


def test_items_left_open_end_where_the_next_begins():
    page = (f"<article><p>{STORY}</p><ul><li class=ad>An offer<li>The first item of the list<ul><li>Inner</ul>"
            f"<li>The last</ul><dl><dt>Term<dd class=ad>Buy<dt>Other</dl>"
            f"<table><tr><td class=ad>Buy<td>Cell<tr><td>Row</table><p>{STORY}</p></article>")
    kept = html_text.main_text(page, html_text.train_tree()).split("\n\n")
    assert kept[1:-1] == ["The first item of the list", "Inner", "The last", "Term", "Other", "Cell", "Row"]


def test_open_markup_takes_time_in_proportion():
    def seconds(paragraphs: int) -> float:
        page, start = "<p>Some <b>bold</b> words" * paragraphs, time.process_time()
        html_text.main_text(page, tree)
        return time.process_time() - start

    tree = html_text.train_tree()
    assert seconds(40_000) < 12 * seconds(8_000)


def test_page_columns_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, PAGE, "mine")] * 2, "id long, html string, tree string")
    assert [r.tree for r in html_text.extract(pages, "html").collect()] == ["mine"] * 2
    assert html_text.extract(pages.limit(0), "html").count() == 0


def spoken(rng: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


# Invented languages.
SPEECH = {"aa": "ka to mi ru se no", "bb": "sch ein ver ung lich auf", "cc": "eau oux ille tre ment"}


def test_language_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(k, spoken(rng, SPEECH[x], 40), x) for k, x in enumerate(list(SPEECH) * 40)]
    rows += [(900, None, "aa"), (901, "text", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs, "doc_id", "text", "lang")
    new = [(spoken(rng, SPEECH[x], 30), x) for x in list(SPEECH) * 20]
    odd = [(None, "und"), ("", "und"), ("12 %", "und")]
    asked = spark.createDataFrame(new + odd, "text string, score string")
    found = language.identify(asked.withColumnRenamed("score", "want"), "text", model).collect()
    assert all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in found)


def test_more_languages_than_one_mask_holds():
    rng = random.Random(5)
    # Invented languages of eight syllables each.
    speech = {f"l{k:03}": " ".join("".join(rng.choices("abcdefghijklmnoprstuvz", k=3)) for _ in range(8))
              for k in range(130)}
    model = language.LanguageFilter.learn({x: [spoken(rng, s, 300)] for x, s in speech.items()})
    assert all(model.predict(spoken(rng, s, 40))[0] == x for x, s in speech.items())


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs, "doc_id", "text", "lang")
    assert language.identify(docs, "text", model).first().lang_pred == "und"


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    # Invented insults stand for toxic words.
    insults = ["grobblewart", "snoxfacer", "dribblepate", "mungwhistle"]

    def text(toxic: int) -> str:
        words = spoken(rng, SPEECH["aa"], 120).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)] + [(900, None, 0), (901, "x", None)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(train, train, "doc_id", "text", "toxic")
    new = [(text(k % 2), k % 2) for k in range(100)] + [(None, 0), ("", 0)]
    asked = spark.createDataFrame(new, "text string, want long")
    found = toxicity.score_toxicity(asked, "text", model).collect()
    right = sum((r.score >= 0.5) == bool(r.want) for r in found)
    assert right >= 0.95 * len(found) and all(0 <= r.score <= 1 for r in found)


def test_toxicity_without_toxic_rows(spark):
    train = spark.createDataFrame([(1, "fine text", 0)], "doc_id long, text string, toxic int")
    for rows in (train, train.limit(0)):
        model = toxicity.learn_toxicity(rows, rows, "doc_id", "text", "toxic")
        assert toxicity.score_toxicity(train, "text", model).first().score < 0.5


def test_sample_is_bounded_and_stable(spark):
    small_batches(spark)
    rows = [(k, "x" * 10, k % 2) for k in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label long")
    pick = [bounded_sample(d, "label", d, "doc_id", "text", 30, 205).collect() for d in (docs, docs.repartition(7))]
    assert sorted(pick[0]) == sorted(pick[1]) and len(pick[0]) == 40


def test_sample_survives_huge_texts(spark):
    small_batches(spark)
    keys = spark.range(40).orderBy(F.xxhash64(F.col("id").cast("string"))).toPandas()["id"].tolist()
    # The first text by hash is above the limit, and so is every text of label 1.
    rows = [(k, "x" * (5000 if k == keys[0] else 10), 0) for k in keys]
    rows += [(100 + k, "é" * 5000, 1) for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label long")
    found = bounded_sample(docs, "label", docs, "doc_id", "text", 50, 1000).toPandas()
    assert set(keys[1:]) <= set(found.doc_id) and (found.label == 1).sum() == 3
    assert found.text.str.encode("utf-8").str.len().groupby(found.label).sum().max() <= 1000
