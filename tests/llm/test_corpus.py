"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import itertools
import math
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from turnstile.llm import embedding_dedup, jaccard_join, packing, shingles, tokens, vector_search
from turnstile.llm.components import connected_components
from turnstile.llm.embedding_dedup import link_embeddings
from turnstile.llm.html_text import default_model, extract_text, parse
from turnstile.llm.jaccard_join import jaccard_components
from turnstile.llm.language import fit_languages, identify_language
from turnstile.llm.line_dedup import drop_repeated_lines
from turnstile.llm.mixing import fit_budget, mix_sources, share_budget
from turnstile.llm.packing import pack, pack_texts, plan_slots, token_pieces
from turnstile.llm.sharding import assign_shards, lookup_table
from turnstile.llm.token_files import TokenFile, _index, perfect_hash, read_token_files, write_token_files
from turnstile.llm.tokens import WordEncoder
from turnstile.llm.vector_search import top_matches

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, chains of edits, a long text, blank and null ones."""
    rnd = random.Random(5)
    word = ["".join(rnd.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = [" ".join(rnd.choices(word, k=n)) for n in (60, 80, 200, 3, 1, 30)]
    for base in texts[:3]:
        for _ in range(14):
            own = base.split()
            for _ in range(rnd.randint(1, 4)):
                own[rnd.randrange(len(own))] = rnd.choice(word)
            texts.append(" ".join(own))
    texts += [texts[0], texts[0].upper(), None, "", "  \n", texts[3], " ".join(rnd.choices(word, k=20_000)), "été ŠÖ 123!"]
    rows = [(k, t, "ab"[k % 2] if k % 7 else None, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


def reachable(ids, linked):
    group = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= (group[a], group[b]) != (low, low)
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 60)])
def test_similar_documents_match_all_pairs(docs, words, percent):
    sets = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = jaccard_components(docs, words, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == reachable(sets, links)
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}


def test_links_are_a_table_before_they_are_grouped(docs, monkeypatch, capsys):
    """Grouping links is a Python step: right after another one, each task would need two Python processes."""
    seen = []

    def grouped(links, *rest):
        seen.append(links)
        return connected_components(links, *rest)

    monkeypatch.setattr(jaccard_join, "connected_components", grouped)
    jaccard_components(docs)
    assert len(seen) == jaccard_join.PIVOT_ROUNDS + 1
    capsys.readouterr()
    for links in seen:
        links.explain()
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans and "InArrow" not in plans and "InPandas" not in plans


def test_packing_fills_sequences_without_gaps(docs):
    pieces = token_pieces(docs, TOKENIZER, 64)
    rows = pack(pieces, 64).collect()
    assert len(rows) == pieces.count()
    same = pack_texts(docs, TOKENIZER, 64, ids=F.crc32("ids").alias("crc")).collect()
    assert {(r.doc_id, r.piece, r.crc) for r in same} == {(r.doc_id, r.piece, zlib.crc32(r.ids)) for r in rows}
    assert len({(r.sequence_id, r.offset) for r in same}) == len(rows)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(own))]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    room = []  # best fit, longest first, one piece at a time
    for n in sorted((r.length for r in rows), reverse=True):
        fits = [x for x in room if x >= n]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - n)
    assert len(by_sequence) == len(room)
    direct = WordEncoder(TOKENIZER).tokenizer
    for doc in docs.collect():
        own = sorted((r.piece, r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        ids = np.frombuffer(b"".join(x for *_, x in own), "<u4").tolist()
        assert ids == [*direct.encode(doc.text or "", add_special_tokens=False).ids, 0]


def test_ids_are_those_of_the_tokenizer_for_any_text(monkeypatch):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 64)  # so that some texts come in several parts
    rnd, words = random.Random(3), WordEncoder(TOKENIZER)
    # Made up for the test: capitals, marks that only join small letters, special tokens, and all sorts of gaps.
    parts = ["Gate", "GATE", "gate", "it's", "'S", "''s!", "...", "!?", ",", "(", "x=1", "42", "\u00c9t\u00e9", "\u00df.", "\u03a3\u03a3",
             "\u0130", "\u201d,", "\u4e2d\u6587", "\U0001f600", "\u0928\u093f", " ", " ", " ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\x1c", "\xa0", "\u2003"]
    rare = ["H\u0331", "h\u0331", "E\u0301", "=\u0338", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "endoftext", "|>"]
    texts = ["".join(rnd.choices(parts + rare * (k % 2), k=rnd.choice((0, 1, 5, 20, 200)))) for k in range(600)] + [None, ""]
    for got, text in zip(words.encode(pa.array(texts)), texts, strict=True):
        assert got.tolist() == words.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_a_word_is_tokenized_once_in_all_its_forms(monkeypatch):
    words = WordEncoder(TOKENIZER)
    monkeypatch.setattr(packing, "encoder", lambda path: words)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["Turnstile turnstile, TURNSTILE. turnstile!"]})
    (piece,) = packing._cut(TOKENIZER, 64, 0)(iter([batch]))
    ids = words.tokenizer.encode("turnstile turnstile, turnstile. turnstile!").ids
    assert np.frombuffer(piece.column("ids")[0].as_py(), "<u4").tolist() == [*ids, 0]
    assert [w for w in words if "turnstile" in w.lower()] == ["turnstile"]


def test_frequent_words_stay_known_when_many_others_come(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    new = []

    class Noting(WordEncoder):
        def _new(self, word):
            new.append(word)
            return super()._new(word)

    words = Noting(TOKENIZER)
    for k in range(100):
        list(words.encode(pa.array([f"gate {'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}"])))
        assert len(words) + len(words.older) < 30
    assert new.count("gate") == 1 and len(new) == 102  # and the space


def test_plan_places_every_piece_once():
    plan = plan_slots({5: 3, 3: 10, 2: 1, 1: 100}, 8)
    placed = {}
    for length, first, last, *_ in plan:
        placed.setdefault(length, []).extend(range(first, last + 1))
    assert {k: sorted(v) for k, v in placed.items()} == {k: list(range(n)) for k, n in ((5, 3), (3, 10), (2, 1), (1, 100))}


def test_token_files_give_back_every_document(spark, docs, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    write_token_files(docs, folder, TOKENIZER, 2)
    got = {r.doc_id: (r.n_tokens, zlib.crc32(bytes(r.ids))) for r in read_token_files(spark, folder).collect()}
    direct = WordEncoder(TOKENIZER).tokenizer
    for r in docs.collect():
        ids = np.array([*direct.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[r.doc_id] == (len(ids), zlib.crc32(ids.tobytes()))
    assert sorted(r.doc_id for r in read_token_files(spark, folder, [3, 10**9, 0]).collect()) == [0, 3]


def test_perfect_hash_uses_every_slot_once():
    for n in (0, 1, 2, 7, 3000):
        assert sorted(perfect_hash(np.arange(n) * 977 - 5)[1].tolist()) == list(range(n))


def test_reading_all_documents_goes_through_the_index():
    keys = [-4, 3, 3, 3, 8, 2**40]
    content = bytes(2 * len(keys)) + _index(keys, [1] * len(keys), 2)
    assert TokenFile(content, 0).all_places().tolist() == list(range(6))
    assert TokenFile(content, 0).find(np.array([8, 5, 3])).tolist() == [4, -1, 1]
    damaged = TokenFile(content, 0)
    damaged.places = np.roll(damaged.places, 1)
    with pytest.raises(ValueError):
        damaged.all_places()


def test_documents_stay_without_any_known_language(spark):
    rows = [(1, "Some words.", None), (2, None, None), (3, "12 !", None), (4, "été", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.text, r.lang) for r in keep_known_languages(spark, df, "").collect()}
    assert got == {1: ("Some words.", "und"), 4: ("été", "und")}


def test_languages_on_held_out_texts(spark):
    # Invented words from the letter pairs of two made-up languages.
    rnd = random.Random(1)
    say = lambda parts: " ".join("".join(rnd.choices(parts, k=3)) for _ in range(30))
    rows = [(k, say(("th", "er", "ing")) if k % 2 else say(("ão", "que", "lh")), "xx" if k % 2 else "yy") for k in range(80)]
    rows += [(90, None, "xx"), (91, "123 !", "yy"), (92, "ther", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 40"))
    got = {r.doc_id: r for r in identify_language(df, model).collect()}
    assert all(got[k].lang_pred == got[k].lang for k in range(40, 80))
    assert got[90].lang_pred == got[91].lang_pred == "und" and got[92].lang_pred == "xx"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = identify_language(df, fit_languages(df.where("false"))).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]


def test_mix_meets_targets(docs):
    assert share_budget([10, 1000], [5, 1], 3) == [30, 980]
    assert fit_budget(np.array([3, 5]), np.array([4, 4]), 19) @ [3, 5] == 19
    assert fit_budget(np.array([900, 10]), np.array([1, 2]), 800) @ [900, 10] == 920
    # Without the one text that is longer than all others together, targets can be met closely.
    docs = docs.where("text is null or length(text) < 50000").withColumn("size", F.lit("own column"))
    rows = mix_sources(docs).collect()
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) < 60 for s in target)


def test_repeated_passages_stay_in_one_place(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (None, "a\nb\nc")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.windows_removed) for r in drop_repeated_lines(df).collect()}
    assert got == {None: ("a\nb\nc", 0), 1: ("a\nb\nc\nd", 0), 2: ("x\ny", 1), 3: ("b\nc", 0), 4: (None, 0), 5: ("", 0)}


def test_repeated_words_go_wherever_they_begin(spark):
    # Made-up words; a passage has 51 of them or more.
    say = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    long, short = say("é", 51), say("s", 50)
    rows = [(1, f"one {long} two"), (2, long), (3, f"  start {long} end\nnext"), (4, f"x\n{long.replace(' ', chr(10), 1)}\n\ny"),
            (5, short), (6, f"{short} z"), (7, " ".join(["ha"] * 120)), (8, f"{say('t', 60)} and {say('t', 60)}"),
            (9, f"{say('u', 30)} {say('v', 70)}"), (10, f"{say('v', 70)} {say('u', 30)}")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.text for r in drop_repeated_lines(df).collect()}
    assert got == {**dict(rows), 2: "", 3: "  start end\nnext", 4: "x\n\ny", 7: " ".join(["ha"] * 51),
                   8: f"{say('t', 60)} and", 10: say("u", 30)}


@pytest.mark.parametrize("far", [0, 1 << 40])
def test_first_places_are_found_whatever_the_ids(spark, far):
    rows = [(far, "b\nc\nd"), (-5, "x\na\nb\nc"), (-7, "a\nb\nc\nb\nc\nd")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {far: "", -5: "x", -7: "a\nb\nc\nb\nc\nd"}
    plan = got._jdf.queryExecution().explainString(got.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    assert far or "SortAggregate" not in plan  # sorting all passages takes most of the time


def test_repeated_words_match_brute_force(spark):
    rnd = random.Random(3)
    base = [f"w{rnd.randrange(500)}" for _ in range(3000)]
    rows = []
    for k in range(150):  # made-up texts that share pieces of all lengths
        cuts = [(a := rnd.randrange(2900), a + rnd.randrange(20, 100)) for _ in range(rnd.randrange(5))]
        rows.append((k, " ".join(w for a, b in cuts for w in [f"own{k}-{a}", *base[a:b]])))
    seen, want = {}, {}
    for k, text in rows:
        words = text.split()
        gone = set()
        for i in range(len(words) - 50):
            doc, first = seen.setdefault(tuple(words[i:i + 51]), (k, i))
            if (doc, first) != (k, i):
                gone.update(range(max(i, first + 51) if doc == k else i, i + 51))
        want[k] = " ".join(w for i, w in enumerate(words) if i not in gone)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(df).collect()} == want
    assert sum(len(t) for _, t in rows) > sum(map(len, want.values()))


def test_shards_stay_put_when_one_leaves(spark):
    before, after = lookup_table([f"s{k}" for k in range(10)], 1009), lookup_table([f"s{k}" for k in range(9)], 1009)
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != "s9") < 100
    assert {before.count(s) for s in set(before)} <= {100, 101}
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    got = assign_shards(df, ["a", "b", "c"]).collect()
    assert len(got) == 3 and len({r.shard for r in got if r.doc_id == 1}) == 1


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 8))
    x[30:45] = x[:15] + rng.normal(size=(15, 8)) * 0.2
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [1.0, None] + [0.0] * 6), (64, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    links = [(a, b) for a, b in itertools.combinations(range(60), 2) if close[a, b]]
    got = {r.vec_id: r for r in link_embeddings(df).collect()}
    assert {k: r.component_id for k, r in got.items()} == reachable(range(65), links)
    assert [got[k].n_links for k in range(65)] == [int(close[k].sum()) - 1 for k in range(60)] + [0] * 5
    whole = np.floor(x * 4).astype(int)
    numbers = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "vec_id long, embedding array<long>")
    best = top_matches(numbers, F.col("vec_id") % 20 == 0, 5).collect()
    for q in (0, 20, 40):
        want = sorted((-int(whole[q] @ whole[k]), k) for k in range(60) if k != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(best, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_main_text_of_a_page():
    # A made-up page with a menu, an advert, a notice and comments around the article.
    page = """<html><head><title>T</title><script>x("<p>no</p>")</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice"><p>We use cookies to make this site better for everybody.</p></div>
      <article><h1>Fish &amp; chips</h1><p>The shop by the harbour <b>opens</b> at noon,
      and the queue is long.<p>Bring cash.</article>
      <div id="comments"><p>I went there last week and liked it very much.</p></div><footer>&copy; 2020</footer></body></html>"""
    assert default_model().main_text(page) == ("Fish & chips\n\nThe shop by the harbour opens at noon, and the queue is "
                                               "long.\n\nBring cash.")
    assert default_model().main_text(None) == "" and default_model().main_text("<div") == ""


@pytest.mark.parametrize("start,end", [("<article>", "</article>"), ("<main>", "</main>"), ("<div class=content>", "</div>")])
def test_main_text_keeps_linked_blocks(start, end):
    # A made-up article with linked headings, list items and references, between menus of links.
    page = f"""<nav><a href=/>Home</a> <a href=/n>News</a></nav>{start}<h1><a href=/a>Tides</a></h1>
      <p>The sea rises twice a day, and the boats wait for it.</p><h2><a href=/b>Moon</a></h2><p>It pulls the water.</p>
      <ul><li><a href=/c>Spring tide</a></li><li><a href=/d>Neap tide</a></li></ul><h2>References</h2>
      <ol><li><a href=/e>Smith, On the tides of the northern coast, 1998</a></li></ol>{end}
      <aside class=sidebar><ul><li><a href=/g>Most read</a></li></ul></aside><footer><a href=/i>Imprint</a></footer>"""
    assert default_model().main_text(page).split("\n\n") == [
        "Tides", "The sea rises twice a day, and the boats wait for it.", "Moon", "It pulls the water.", "Spring tide",
        "Neap tide", "References", "Smith, On the tides of the northern coast, 1998"]


# Made-up pages: blocks of an article with names that mean menus or comments elsewhere, and real ones inside it.
SEA = "<p>The sea rises twice a day, and the boats wait for it.</p>"


@pytest.mark.parametrize("name", ["top", "section-top", "menu-of-the-day", "recipe-notice", "search-results", "comment-by-author"])
@pytest.mark.parametrize("start,end", [("<article>", "</article>"), ("<div class=content>", "</div>")])
def test_main_text_keeps_blocks_with_ambiguous_names(name, start, end):
    page = f"<nav><a href=/>Home</a></nav>{start}<h1>Tides</h1>{SEA}<div class='{name}'><p>Bring cash, since the harbour has no " \
           f"bank.</p></div>{SEA}{end}<footer>x</footer>"
    sea = SEA[3:-4]
    assert default_model().main_text(page).split("\n\n") == ["Tides", sea, "Bring cash, since the harbour has no bank.", sea]


@pytest.mark.parametrize("inner", [
    "<section class='comments'><h3>Comments</h3><p>I went there last week and liked it.</p></section>",
    "<nav><p>Go on reading about the harbour here.</p></nav>",
    "<div class=comments><div class=comment><p>Nice text, thank you very much.</p></div></div>"])
def test_main_text_leaves_out_what_readers_wrote(inner):
    assert default_model().main_text(f"<article><h1>Tides</h1>{SEA}{SEA}{inner}</article>").count("\n\n") == 2


@pytest.mark.parametrize("part", ["<a", "<a '", '<a "', "<div>", "</script", "<!", "<ul><li>x", "<p>x"])
def test_broken_pages_take_time_in_proportion(part):
    took = []
    for n in (20_000, 80_000):
        start = time.process_time()
        default_model().main_text(part * n)
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0] + 0.5


def test_main_text_of_a_small_tree_matches_all_states():
    """Marginals from messages equal those from summing over every combination of states."""
    model = default_model()
    tree = parse("<div class=menu><p>Home</p></div><article><p>The boats wait for it.</p></article>")
    weights = [[math.prod(model.chances[f][s] for f in features if f in model.chances) for s in range(3)] for features in tree.features]
    total, content = 0.0, [0.0] * len(weights)
    for states in itertools.product(range(3), repeat=len(weights)):
        p = math.prod(w[s] for w, s in zip(weights, states)) * math.prod(
            model.moves[states[parent]][s] for parent, s in list(zip(tree.parents, states))[1:])
        total += p
        content = [c + p * (s == 1) for c, s in zip(content, states)]
    assert model.content_chances(tree) == pytest.approx([c / total for c in content])


def test_blocks_of_equal_vectors_and_large_scores(spark, monkeypatch):
    """Several blocks, a large group of equal vectors, and scores beyond 2^52."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    monkeypatch.setattr(vector_search, "CANDIDATES", 30)
    monkeypatch.setattr(vector_search, "QUERIES", 2)
    rng = np.random.default_rng(1)
    x = np.concatenate([np.ones((70, 4)), rng.normal(size=(60, 4))])
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95 - 1e-12
    got = {r.vec_id: r for r in link_embeddings(df).collect()}
    assert [got[k].n_links for k in range(130)] == (close.sum(axis=1) - 1).tolist()
    assert {k: r.component_id for k, r in got.items()} == reachable(range(130), np.argwhere(close).tolist())
    whole = rng.integers(-2**27, 2**27, size=(100, 3))
    numbers = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "vec_id long, embedding array<long>")
    best = top_matches(numbers, F.col("vec_id") % 20 == 0, 5).collect()
    for q in range(0, 100, 20):
        want = sorted((-int(whole[q] @ whole[k]), k) for k in range(100) if k != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(best, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_clashing_names_and_odd_ids(spark):
    words = " ".join(f"w{k}" for k in range(40))
    rows = [(1, words), (1, f"other {words[:60]}"), (2, f"other {words[:60]}"), (3, words), (None, words), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id) for r in jaccard_components(docs).collect()), key=repr)
    assert got == sorted([(0, None), (1, 1), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4)], key=repr)
    names = ["budget", "last", "whole", "bin", "key", "rank", "before", "offset", "sequence_id", "part", "row", "copies", "n", "planned"]
    own = docs.withColumn("source", F.lit("a")).withColumns({c: F.lit("own") for c in names})
    mixed = mix_sources(own).collect()
    assert len(mixed) == 7 and all(r[c] == "own" for r in mixed for c in names if c != "copies")
    pieces = own.withColumn("length", F.lit(3)).drop("text")
    packed = pack(pieces, 8).collect()
    assert len(packed) == 7 and all(r[c] == "own" for r in packed for c in names if c not in ("offset", "sequence_id"))
    assert sorted(packed[0].asDict()) == sorted({*pieces.columns})
    cut = drop_repeated_lines(own).where("doc_id = 3").first()
    assert cut["part"] == "own" and cut["n"] == "own"


def test_regions_in_several_cells_match_all_pairs(docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 300)
    monkeypatch.setattr(jaccard_join, "FEW", 2)
    test_similar_documents_match_all_pairs(docs, 2, 60)


def test_shards_take_turns():
    """The table equals one filled slot by slot, each shard claiming its best free slot when its turn comes."""
    shards, size = ["a", "b", "c"], 7
    places = [(xxhash.xxh64_intdigest(s) % size, xxhash.xxh64_intdigest(s, 1) % (size - 1) + 1) for s in shards]
    wanted = [[(start + k * step) % size for k in range(size)] for start, step in places]
    table = [None] * size
    for turn in range(size):
        k = turn % len(shards)
        table[next(p for p in wanted[k] if table[p] is None)] = shards[k]
    assert lookup_table(shards, size) == table


def test_budget_is_met_as_well_as_any_subset_can():
    """After every length has given its share, no subset of the documents left comes nearer from below."""
    rnd = random.Random(9)
    for _ in range(40):
        sizes = [rnd.randrange(1, 30) for _ in range(11)]
        lengths, counts = np.unique(sizes, return_counts=True)
        budget = rnd.randrange(sum(sizes))
        shares = [c * budget // sum(sizes) for c in counts.tolist()]
        left = [n for n, c, s in zip(lengths.tolist(), counts.tolist(), shares) for _ in range(c - s)]
        rest = budget - int(lengths @ shares)
        sums = {sum(x) for n in range(len(left) + 1) for x in itertools.combinations(left, n)}
        assert abs(int(fit_budget(lengths, counts, budget) @ lengths) - budget) <= min(rest - s for s in sums if s <= rest)


def test_empty_tables(docs):
    none = docs.where("false")
    assert jaccard_components(none).count() == 0 and mix_sources(none).count() == 0
    assert drop_repeated_lines(none).count() == 0 and pack(token_pieces(none, TOKENIZER, 8), 8).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    pages = none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"))
    assert extract_text(pages).count() == 0 and assign_shards(none, ["a"]).count() == 0
    assert identify_language(none, fit_languages(none.withColumn("lang", F.col("text")))).count() == 0
    assert link_embeddings(vectors).count() == 0 and top_matches(vectors, F.lit(True)).count() == 0
