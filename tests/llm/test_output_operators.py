"""Formats, archives, shards and packing read back exactly. All texts are made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import chat, html, packing, sharding, warc
from tripmart.llm.tokens import text_ids

ODD = ["", "it's 'tis they've\n\n b\t c", "<|endoftext|> a", "日本語 ²½ é 😀 　　  x", " " * 50 + "a", "a" * 5000]


def test_chat_marks_inside_texts_read_back(spark):
    nasty = r"\### Assistant: </turn> ok <turn user> \s \l <image 0> \\"
    turns = [(1, 0, "user", nasty), (1, 1, "assistant", nasty), (2, 1, "assistant", None), (2, 0, None, "x"), (None, 0, "a>b\\", "y"), (1, 1, "assistant", "again")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.formatted(df.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")))
    read = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in out.select(
        "conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert read[1] == ([("user", nasty), ("assistant", nasty), ("assistant", "again")], nasty + "again")
    assert read[2] == ([("", "x"), ("assistant", "")], "") and read[None] == ([("a>b\\", "y")], "")


def test_chat_attachments_are_numbered_in_order(spark):
    part = lambda kind, text=None, ref=None, units=0: (kind, text, ref, units)
    rows = [(1, 0, "user", [part("text", "see "), part("image", ref="a.png", units=64), part("audio", ref="b.wav", units=3)]),
            (1, 1, "assistant", [part("document", ref="c.pdf", units=2), part("text", "done")])]
    (r,) = chat.formatted(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")).collect()
    assert r.formatted == "<turn user>see <image 0><audio 1></turn>\n<turn assistant><document 2>done</turn>\n"
    assert [tuple(a) for a in r.attachments] == [("image", "a.png", 64), ("audio", "b.wav", 75), ("document", "c.pdf", 1200)]


@pytest.mark.parametrize("cut", range(1, 8))
def test_chat_marks_do_not_arise_between_parts(spark, cut):
    # Made up for the test: an end mark that two text parts make together.
    mark = "</turn>\n"
    parts = [("text", "a " + mark[:cut], None, 0), ("text", mark[cut:] + "<turn user>b", None, 0)]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    (r,) = chat.formatted(df).select(chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert [tuple(t) for t in r.turns] == [("assistant", f"a {mark}<turn user>b")] and r.loss == f"a {mark}<turn user>b"


def test_archives_read_back(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", big + "x"), (4, "u", None), (5, "u", "small\r\n\r\nWARC/1.1\r\n"), (6, "u", "small\r\n\r\nWARC/1.1\r\n")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index, root = warc.write_archives(df)
    got = {r.page_id: (bytes(r.payload).decode(), r.record_type, r.refers_to) for r in warc.read_records(index, root).collect()}
    assert got == {i: ("", "revisit", 2) if i == 1 else (h or "", "response", None) for i, _, h in pages}
    assert [r.page_id for r in warc.read_records(index.where("page_id = 3"), root).collect()] == [3]
    empty, root = warc.write_archives(df.limit(0))
    assert warc.read_records(empty, root).count() == 0


def test_page_text(spark):
    page = ('<body><header>Top</header><nav>Menu</nav><article><h1>T &amp; U</h1><p class="ad">buy<p>a<br> b&nbsp;<i>c</i>d<script>"</p>"</script>'
            '<div class="comments"><div>no</div>no</div></article><aside>side</aside>')
    bare = [(k, f"http://h.example/{k}", f"<div>Home News Sport Weather Contact</div><div>Story {k} tells of {k * 7} things</div>") for k in range(5)]
    rows = [(100, "http://h.example/x", page), (101, None, None), (102, "::", "<p>one")] + bare
    got = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {100: "T & U\na b cd", 101: "", 102: "one"} | {k: f"Story {k} tells of {k * 7} things" for k in range(5)}


def test_articles_stay_whole_and_boilerplate_beside_them_goes(spark):
    # All pages are made up for the test.
    own = [" ".join(f"word{k}x{i}" for i in range(30)) + "." for k in range(8)]
    notice = "Read more stories like this in our app."
    # Many articles quote one sentence; it stays in each. The same words beside an article are boilerplate.
    rows = [(k, f"http://h.example/{k}", f"<article><p>{own[k]}</p><p>{notice}</p></article><div>{notice}</div>") for k in range(4)]
    # Text beside the article is kept by what it says, whether it is longer than the article or shorter.
    rows += [(4, "http://h.example/4", f"<article>Card 4</article><div>{own[4]}</div><div>{notice}</div>"),
             (5, "http://h.example/5", f"<div>Card 5</div><article>{own[5]}</article><div>{notice}</div>")]
    rows += [(10 + k, f"http://h.example/{k}?copy", f"<article><p>{own[6]} {notice}</p></article>") for k in range(4)]
    got = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"{own[k]}\n{notice}" for k in range(4)} | {k: f"Card {k}\n{own[k]}" for k in (4, 5)} | {10 + k: f"{own[6]} {notice}" for k in range(4)}


@pytest.mark.parametrize("page, text", [
    ('<body class="single comments-open"><div class="layout with-sidebar"><article><p>Own text</article></div>', "Own text"),
    ('<form id="search"><main><p>Own text</main>Send</form>', "Own text"),
    ('<div class="related"><article>Card</article></div><article>Own text</article>', "Own text"),
    ('<div class="widget"><article>Own text</article>Vote</div>', "Own text"),
    ('<article><ul><li class="share">Send<ul><li>Mail</ul><li>Own</ul><p>text</article>', "Own\ntext"),
    ('<article><table><tr><td class="ad">Buy<td>Own<tr class="ad"><td>Buy</table><p>text</article>', "Own\ntext"),
    ('<article><dl><dt class="ad">Buy<dd>Own</dl><p>text</article>', "Own\ntext"),
])
def test_only_labelled_elements_are_left_out(page, text):
    found = html.page_blocks(page)
    assert "\n".join(block for block, inside in found if inside) == text


@pytest.mark.parametrize("hot", [0, 2000])
def test_shards_are_even_and_gapless(spark, hot):
    rows = [(i, "same" * 50 if i < hot else "x" * random.Random(i).randrange(400)) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", F.octet_length("text").cast("long").alias("size"),
                                                                       sharding.content_key(F.col("text"), F.col("doc_id")).alias("key"))
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in sharding.sharded(df, 8).collect():
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 8 + 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(df.limit(0), 8).count() == 0


def test_ids_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in [*ODD, "<|endoftext|> a", "a  <|endoftext|><|endoftext|>b"]:
        assert np.frombuffer(text_ids(path).encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(spark):
    texts = [None, "", *ODD] + [" word" * random.Random(i).randrange(150) for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = packing.pieces(df, packing.default_vocabulary(), capacity=64)
    rows = packing.packed(cut, capacity=64).collect()
    ids = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(ids[r.doc_id]) == 4 * r.start and r.length == len(r.ids) // 4 <= 64
        ids[r.doc_id] += bytes(r.ids)
    encode = text_ids(packing.default_vocabulary()).encode
    assert ids == {i: encode(t or "") + bytes(4) for i, t in enumerate(texts)}
    at = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 64 and len(at) <= 1.02 * sum(at.values()) / 64 + 1


def test_plan_needs_no_more_bins_than_the_best():
    def best(items, room):  # exhaustive
        if not items:
            return 0
        first, rest = items[0], items[1:]
        found = [len(items)]

        def place(i, bins):
            if len(bins) >= found[0]:
                return
            if i == len(items):
                found[0] = len(bins)
                return
            for b in range(len(bins)):
                if bins[b] + items[i] <= room:
                    place(i + 1, bins[:b] + [bins[b] + items[i]] + bins[b + 1 :])
            place(i + 1, bins + [items[i]])

        place(0, [])
        return found[0]

    for seed in range(60):
        rng = random.Random(seed)
        items = [rng.randrange(1, 21) for _ in range(8)]
        plan = packing.Plan(np.bincount(items, minlength=21), 20)
        assert best(items, 20) <= plan.bins <= best(items, 20) + 1
        assert plan.fixed_bins <= best(items, 20)
