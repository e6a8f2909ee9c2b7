"""Operators for training data against brute force, round trips and held-out labels, odd rows included."""

import collections
import hashlib
import html
import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkprofile.llm import line_duplicates as lines
from sparkprofile.llm.chat import chat_digests
from sparkprofile.llm.compression_quality import fit_quality, score_quality
from sparkprofile.llm.language import fit_prototypes, identify_languages
from sparkprofile.llm.near_duplicates import near_duplicates, representatives
from sparkprofile.llm.nearest_vectors import nearest_vectors
from sparkprofile.llm.packing import BATCH_BYTES, BestFit, _tokenised, pack_documents
from sparkprofile.llm.page_text import MARKED, main_text, page_blocks
from sparkprofile.llm.quality_rules import apply_quality_rules
from sparkprofile.llm.source_mix import fit_budget, knapsack, mix_sources, mixing_plan
from sparkprofile.llm.vocabularies import BYTE_BPE, ByteTokens, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, locator string, row string"
WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:60])
#: Nulls, empty and repeated rows, ties, a very long text, and columns named like the operators' own.
ODD = [
    (1, BASE, "en", "a", "x", "y"),
    (2, BASE.replace("w30 ", "changed "), "en", "a", None, None),
    (3, BASE.upper(), None, None, "x", "y"),
    (4, None, None, "b", "x", "y"),
    (5, "", "en", "b", "x", "y"),
    (6, " \n\t\n", "en", None, "x", "y"),
    (7, "one", "de", "b", "x", "y"),
    (7, "one", "de", "b", "x", "y"),
    (None, BASE + "\nsomething else", "de", "c", "x", "y"),
    (8, " ".join(f"long{i}" for i in range(120_000)), "en", "c", "x", "y"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_lines_match_a_search_over_all_pairs(documents):
    want, seen = {}, []
    for doc_id, text in sorted((r.doc_id, r.text) for r in documents.collect()):
        kept = []
        for line in text.split("\n"):
            words = _words(line)
            again = words and any(
                words == s or min(len(words), len(s)) >= lines.MIN_FUZZY_WORDS and abs(len(s) - len(words)) < 2 and lines.one_edit_apart(words, s)
                for s in seen
            )
            seen.append(words)
            if not again:
                kept.append(line)
        want[doc_id] = "\n".join(kept) if any(_words(k) for k in kept) else ""
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(documents).collect()}
    assert got == want


def test_lines_of_odd_rows(odd, none):
    got = sorted(((r.doc_id or 0, r.text and r.text[:9], r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(odd).collect()), key=repr)
    assert got == sorted([
        (1, "w0 w1 w2 ", 1, 0), (2, "", 1, 1), (3, "W0 W1 W2 ", 1, 0), (4, None, 0, 0), (5, "", 0, 0), (6, " \n\t\n", 0, 0),
        (7, "one", 1, 0), (7, "", 1, 1), (0, "something", 2, 1), (8, "long0 lon", 1, 0),
    ], key=repr)
    assert lines.drop_repeated_lines(none).count() == 0
    assert lines.drop_repeated_lines(odd).columns == [*odd.columns, "n_lines", "n_dropped"]


def test_near_duplicates_match_all_pairs(documents):
    sets = {}
    for r in documents.collect():
        w = _words(r.text.translate({c: c + 32 for c in range(65, 91)}))
        sets[r.doc_id] = {tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates(documents, shingle_words=2).collect()
    assert links and {r.doc_id: (r.component_id, r.n_shingles) for r in got} == {i: (least[i], len(s)) for i, s in sets.items()}


def test_near_duplicates_of_odd_rows(odd, none):
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(odd).collect()}
    assert got == {(1, 1, True), (2, 1, False), (3, 1, False), (None, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (8, 8, True)}
    kept = representatives(odd)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8] and kept.columns == odd.columns
    assert representatives(none).count() == 0


def test_unrelated_documents_stay_whatever_their_ids(spark):
    text = lambda word: " ".join(f"{word}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("d")), (6, text("d"))]
    kept = representatives(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "a"), (0, "b"), (5, "c"), (5, "d")]


def test_budgets_are_met_exactly():
    assert knapsack([7, 5], [2, 1], 12) == [1, 1]
    assert knapsack([7, 5], [2, 1], 13) == [1, 1]
    sizes, counts = [900, 40, 7, 3], [50, 400, 300, 9]
    taken = fit_budget(sizes, counts, 41_234)
    assert sum(s * n for s, n in zip(sizes, taken)) == 41_234 and all(n <= c for n, c in zip(taken, counts))


def test_mix_meets_targets_and_reruns_agree(documents, odd, none):
    rows = mixing_plan(documents).join(documents.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.repeats for r in own) - own[0].target) <= max(1, 0.01 * own[0].target)
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 3 * own[0].source_size
    again = {r.doc_id: r.repeats for r in mixing_plan(documents.repartition(5)).collect()}
    assert again == {r.doc_id: r.repeats for r in rows}
    mixed = mix_sources(odd)
    assert mixed.columns == odd.columns and mixed.count() == mixing_plan(odd).agg(F.sum("repeats")).first()[0]
    assert mixing_plan(odd).count() == len(ODD) and mix_sources(none).count() == 0


def test_pages_keep_the_article_only(spark, sf0001):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><header>site</header><nav>menu</nav>
      <article><h1>A &amp; B</h1><p>one <b>two</b><br>three<aside>side</aside><p>four &lt;five&gt;<div class="reader-comments"><article>me</article></div></article>
      <div>this notice stands on every page here</div><footer>end</footer>"""
    rows = [(i, "http://h.example/%d" % i, page) for i in range(3)] + [(3, None, None), (3, None, ""), (4, "x", "<p>only <!-- never closed"), (5, "x", "<p>lead text</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    got = [(r.page_id, r.text, r.n_chars) for r in main_text(pages).orderBy("page_id").collect()]
    article = "A & B\none two three\nfour <five>"
    assert got == [(i, article, len(article)) for i in range(3)] + [(3, "", 0)] * 2 + [(4, "only", 4), (5, "lead text", 9)]
    table = spark.read.parquet(f"{sf0001}/pages.parquet")
    texts = {r.page_id: r.text for r in main_text(table).collect()}
    for r in table.collect():
        inner = re.search("<article>(.*)</article>", r.html, re.DOTALL)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?p>|</h1>", inner)]
        assert texts[r.page_id] == "\n".join(b for b in blocks if b)


def test_copies_of_a_page_without_an_article_keep_their_text(spark):
    text, site = " ".join(WORDS[:30]), "every page of this site says so"
    rows = [(i, f"http://h.example/{i}", f"<nav>menu {i}</nav><p>{text}</p><p>{site}</p>") for i in range(3)]
    rows += [(i, f"http://h.example/{i}", f"<p>page {i}</p><p>{site}</p>") for i in range(3, 6)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: text if i < 3 else f"page {i}" for i in range(6)}


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<body>%s</body>"])
def test_names_made_from_titles_are_no_boilerplate(around):
    text = """<h2 id="related-work">A</h2><section id="search-methods"><p>B</p></section><section id="social-impact">C</section>
      <div class="section" id="comments">D</div><div class="notice-periods">E</div><h3><span id="Search">F</span></h3>"""
    rest = """<div class="ad">1</div><div class="reader-comments">2</div><div id="related-posts">3</div><ul class="x share-buttons">4</ul>"""
    blocks = page_blocks(around % (text + rest))
    assert [t for kind, t in blocks if kind != MARKED] == list("ABCDEF") and [t for kind, t in blocks if kind == MARKED] == list("1234")


def test_packing_is_gapless_and_keeps_the_ids(documents, odd, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for table in (documents, odd):
        pieces = pack_documents(table).collect()
        by_sequence, by_doc = {}, {}
        for p in pieces:
            by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
            by_doc.setdefault(p.doc_id, []).append(p)
        for own in by_sequence.values():
            own.sort()
            assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 1024
        for r in table.where("doc_id is not null and doc_id != 7").collect():
            ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
            own = sorted(by_doc[r.doc_id], key=lambda p: p.piece)
            assert b"".join(bytes(p.ids) for p in own) == np.array(ids, "<u4").tobytes()
            assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in own)
    assert pack_documents(none).count() == 0


def test_ids_of_many_texts_are_handed_on_in_small_batches():
    batch = pa.record_batch({"doc_id": list(range(3000)), "text": ["a b c d " * 150] * 3000})
    found = list(_tokenised(tokenizer_file(BYTE_BPE), 1024, 2, True)([batch]))
    assert max(b.column("ids").nbytes for b in found) < 1.1 * BATCH_BYTES
    assert sorted({i for b in found for i in b.column("doc_id").to_pylist()}) == list(range(3000))


def test_a_column_has_the_ids_of_its_texts():
    encode = ByteTokens(tokenizer_file(BYTE_BPE))
    texts = ["a b  c", " lead", "trail ", "", None, "x\ny z\n w", "non\u00a0 breaking", "word " * 50 + "é" * 200, "<|endoftext|> a"]
    assert list(encode.each(pa.array(texts))) == [encode(t or "") for t in texts]


def test_the_fullest_sequence_closes_first():
    fit = BestFit(10, 2)
    assert [fit.add(n) for n in (6, 8, 7, 2, 3, 4)] == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6), (3, 0)]


def test_near_copies_of_lines_in_scripts_without_spaces(spark):
    """Made-up lines: the second and the fourth differ from the line before in one character, the fifth in two."""
    texts = ["这是一个没有空格的很长的句子", "这是一个没有空格的很短的句子", "ภาษาไทยเขียนติดกันทุกคำในบรรทัด", "ภาษาไทยเขียนติดกันทุกคำในบรรทด", "这是两个没有空格的很大的句子", "short 行"]
    rows = lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "", 2: texts[2], 3: "", 4: texts[4], 5: texts[5]}


def test_best_fit_matches_a_search_through_all_open_sequences():
    draw = np.random.default_rng(4)
    for limit in (1, 3, 50):
        fit, free, open_ = BestFit(30, limit), [], set()
        for length in draw.integers(1, 31, 400).tolist():
            sequence, offset = fit.add(length)
            best = min((free[i] for i in open_ if free[i] >= length), default=30)
            if sequence == len(free):
                free.append(30)
            assert (free[sequence], offset) == (best, 30 - best)
            free[sequence] -= length
            open_.discard(sequence)
            if free[sequence]:
                if len(open_) == limit:
                    open_.remove(next(i for i in open_ if free[i] == min(free[j] for j in open_)))
                open_.add(sequence)
            # Sequences as full as the one that closes may stand in for it.
            open_ = {i for found in fit._by_free.values() for i in found}
            assert len(open_) <= limit


def test_small_sources_come_as_near_to_their_targets_as_any_choice(spark):
    """Every source against all sums of up to three copies of its documents, each as often as the target holds the whole source."""
    sizes = {"a": [5, 5, 7], "b": [4, 9], "c": [3], "d": [11, 2, 2, 2], "e": [40]}
    rows = [(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    plan = mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source, own in sizes.items():
        taken = [r for r in plan if rows[r.doc_id][2] == source]
        target = taken[0].target
        often = range(min(3, round(target) // sum(own)), 4)
        sums = {sum(n * k for n, k in zip(own, times)) for times in itertools.product(often, repeat=len(own))}
        assert all(0 <= r.repeats <= 3 for r in taken)
        assert sum(r.size * r.repeats for r in taken) == max(x for x in sums if x <= round(target))


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's control strings.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a\nb", "", None, "\\|<|"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "assistant"] * 3, nasty))]
    rows += [(2, 0, "user", "alone"), (None, None, None, None), (3, 1, "assistant", "x"), (3, 1, "assistant", "x")]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv_id in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        trained = "".join(t for r, t in own if r == "assistant")
        found = got[conv_id]
        assert (found.n_turns, found.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (found.loss_chars, found.loss_sha256) == (len(trained), digest(trained))


def test_languages_of_held_out_texts(spark, data_dir, odd, none):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = fit_prototypes(table.where(~held_out))
    found = identify_languages(table.where(held_out), *model).join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    undetermined = {r.doc_id for r in identify_languages(odd, *model).where("lang_pred = 'und' and score = 0").collect()}
    assert undetermined == {4, 5, 6}
    assert {r.lang_pred for r in identify_languages(odd, *fit_prototypes(none)).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, data_dir, odd, none):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labelled = table.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality"), "doc_id")
    held_out = F.col("doc_id") % 3 == 1
    found = score_quality(labelled.where(held_out), fit_quality(labelled.where(~held_out)))
    assert found.agg(F.avg(((F.col("quality_score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9
    model = fit_quality(none.withColumn("quality", F.lit(1)))
    assert score_quality(odd, model).where("quality_score between 0 and 1").count() == len(ODD)


def test_rules_count_words_and_lines(odd, none):
    got = {r.doc_id: r for r in apply_quality_rules(odd).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].base_failed) == (60, len(BASE.replace(" ", "")), False)
    assert got[4].n_words == 0 and got[4].base_failed and not got[4].kept
    rows = [(1, "a b c\na b c\n \n \nx #*é", None, None, None, None)]
    r = apply_quality_rules(odd.sparkSession.createDataFrame(rows, DOCS)).first()
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (8, 10, 2, 1, 6)
    assert apply_quality_rules(none).count() == 0


def test_counts_of_whole_texts_match_plain_python(spark, documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in apply_quality_rules(documents).collect():
        text, words = texts[r.doc_id], _words(texts[r.doc_id])
        lines = [line for line in text.split("\n") if _words(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in collections.Counter(windows).items() if n > 1}
        repeated = len({i + j for i, w in enumerate(windows) if w in often for j in range(3)})
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r.base_failed and r.kept)


def test_copies_do_not_set_the_band_of_a_language(spark, sf001):
    german = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'de'").select("doc_id", "lang", "text")
    alone = {r.doc_id for r in apply_quality_rules(german).where("kept").collect()}
    text = german.where(F.col("doc_id").isin(list(alone))).orderBy("doc_id").first().text
    # Made-up near copies: one word of the text is another in each.
    words = text.split(" ")
    near = [(-i, "de", " ".join([*words[: i % len(words)], f"neu{i}", *words[i % len(words) + 1 :]])) for i in range(1, 501)]
    copies = spark.createDataFrame([(-i, "de", text) for i in range(501, 1001)] + near, german.schema)
    for group in (copies.where("doc_id < -500"), copies.where("doc_id >= -500"), copies):
        kept = {r.doc_id for r in apply_quality_rules(german.unionByName(group)).where("kept").collect()}
        assert len(alone - kept) <= 0.05 * len(alone)


def test_vectors_against_all_pairs(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding")
    odd_rows = [(20, None), (40, [0.0] * 64), (60, [float("nan")] * 64), (61, [1.0, None] * 32), (None, [1.0] * 64), (62, [1.0])]
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.where("vec_id not in (20, 40, 60, 61, 62)").collect()}
    table = table.where("vec_id not in (20, 40, 60, 61, 62)").unionByName(spark.createDataFrame(odd_rows, "vec_id long, embedding array<float>"))
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == {i for i in rows if i % 20 == 0}
    hits = 0
    for q, near in got.items():
        best = sorted((-float(rows[q] @ v), i) for i, v in rows.items() if i != q)[:20]
        hits += len({i for _, i in best} & {i for i, _ in near})
        assert len(near) == 20 and all(abs(s - rows[q] @ rows[i]) < 1e-12 for i, s in near)
    assert hits >= 0.9 * 20 * len(got)
    assert nearest_vectors(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0
