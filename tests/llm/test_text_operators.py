"""Text and vector operators on small made-up rows, against brute force, round trips and planted cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfx.llm import html_text, language, likelihood, lines, neighbours, packing, quality, simhash, toxicity

ODD_TEXTS = [None, "", " \n\t", "word", "naïve ▁ café\n\n  𝔘nicode  ", "a" * 5000, "same text twice here", "same text twice here"]


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("red green blue stone river cloud house seven".split()) for _ in range(rng.randint(3, 40))) for _ in range(n)]


def documents(spark, texts):
    """Rows with extra columns whose names clash with those of results."""
    rows = [(i, t, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double")


def test_simhash_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4)}
    crowd = rng.getrandbits(64)
    prints |= {crowd ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(i)}  # shares every probe
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    found = {r["node"]: r["root"] for r in simhash.components(simhash.links(table)).collect()}
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert {p: found.get(p, p) for p in prints} == group


def test_near_duplicates_of_odd_rows(spark):
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, ODD_TEXTS), "text", "doc_id").collect()}
    assert rows[0]["fingerprint"] == "0" * 16 and rows[2]["component_id"] == rows[1]["component_id"] == 0
    assert rows[7]["component_id"] == 6
    assert simhash.near_duplicates(documents(spark, ["x"]).limit(0), "text", "doc_id").count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = ("one two three four", "red green blue stone", "river cloud house seven", "alpha beta gamma delta")
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (7, d), (None, d), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (5, c), (5, d), (3, None)])


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[50:120] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (3, x[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, "vec_id", "embedding", F.col("vec_id") % 50 == 0, 10).collect()
    for query in range(0, 300, 50):
        distance = np.sqrt(((x.astype(float) - x[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [v for _, v, _ in got] == want
        assert np.allclose([s for _, _, s in got], distance[want], rtol=1e-15)
    assert neighbours.nearest(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_queries_that_share_an_id_keep_their_own_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 4)  # so that they meet the candidates in different blocks
    rng = np.random.default_rng(6)
    rows = [(i // 2, v.tolist()) for i, v in enumerate(rng.normal(size=(40, 4)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id", "embedding", F.lit(True), 3).collect()
    assert Counter((r["query_id"], r["rank"]) for r in found) == {(i, rank): 2 for i in range(20) for rank in (1, 2, 3)}


def test_long_words_are_followed_as_short_ones(monkeypatch):
    pieces = likelihood.Pieces({b" a": -1.0, b"ab": -2.0, b"b": -3.0, b" ab": -4.0, b"abb": -5.0})
    words = [b"abba" * 6, b"a", b"zabz"]
    plain = pieces.log_likelihood(words), pieces.expected_counts(words)
    monkeypatch.setattr(likelihood, "LONG_WORD", 3)
    assert np.allclose(plain[0], pieces.log_likelihood(words)) and np.allclose(plain[1], pieces.expected_counts(words))


def test_lattice_sums_all_spellings():
    pieces = likelihood.Pieces({b" a": -1.0, b"ab": -2.0, b"b": -3.0, b" ab": -4.0, b"abb": -5.0})
    p = dict(zip(pieces.names, np.exp(pieces.log_p)))

    def ways(rest: bytes) -> float:
        return 1.0 if not rest else sum(p.get(rest[:i], 0.0) * ways(rest[i:]) for i in range(1, len(rest) + 1))

    words = [b"abbab", b"a", b"zz"]
    want = [math.log(ways(b" " + w)) + pieces.log_stop for w in words]
    assert np.allclose(pieces.log_likelihood(words), want)
    uses = sum(n * len(name) for n, name in zip(pieces.expected_counts(words), pieces.names))
    assert uses == pytest.approx(sum(len(w) + 1 for w in words))


def test_text_likelihood_counts(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_WORDS", 3)  # the other words take the join
    texts = ODD_TEXTS + made_up_texts(30)
    learns = F.col("doc_id") % 3 != 0
    pieces = likelihood.Pieces({b" r": -1.0, b"e": -2.0, b"ed": -3.0})
    rows = likelihood.text_likelihood(documents(spark, texts), "text", learns, pieces).collect()
    assert len(rows) == len(texts)
    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*likelihood.tokens(t), None])
    total = sum(counts.values())
    for r in rows:
        found = [*likelihood.tokens(texts[r["doc_id"]]), None]
        assert (r["n_tokens"], r["train_tokens"]) == (len(found), total)
        assert r["n_known"] == sum(w in counts for w in found)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found))
        assert -math.inf < r["score"] < 0


def test_article_is_kept_and_the_rest_left_out():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy, now</div>
    <article><h1>A &amp; B</h1><p>First,  long\n paragraph <b>bold<br><p>Second <i>one</i>.</p></article>
    <div class="comments"><p>I, for one, disagree with all of this.</p></div><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst, long paragraph bold\nSecond one."
    assert html_text.main_text("<div><p>Short.</p></div><aside>More</aside>") == "Short."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<script>x")] == [""] * 4
    assert html_text.main_text("<div>" * 3000 + "deep") == "deep"


def test_names_and_forms_around_an_article_do_not_drop_it():
    article = "<p>" + "A long story, told in full. " * 10 + "</p>"
    text = " ".join(["A long story, told in full."] * 10)
    for start, end in (
        ('<div class="content has-sidebar">', "</div>"), ('<div class="layout sidebar-right">', "</div>"),
        ('<form id="aspnetForm">', "</form>"), ('<div class="widget"><article>', "</article></div>"),
    ):
        page = f'{start}{article}{end}<div class="sidebar">Other, news</div><form>Your name <input></form>'
        assert html_text.main_text(page) == text
    page = f"""<article>{article}<h2 id="related-work">Related work</h2><section id="search-methods"><p>We search.</p></section>
    <div id="related-posts"><p>More</p></div><div class="ad">Buy</div></article>"""
    assert html_text.main_text(page) == f"{text}\nRelated work\nWe search."
    remarks = f'<div class="comments">{article * 3}</div>'
    assert html_text.main_text(f"<div>{article}</div>{remarks}") == text


def test_short_parts_beside_the_longest_one_are_kept():
    long = " ".join(["A long story, told in full."] * 20)
    page = f"""<div><p>Intro.</p><section><p>{long}</p><p>{long}</p></section>Loose <b>words</b>.<section><p>Short end.</p></section>
    <ul><li><a href=/a>One</a></li><li><a href=/b>Two</a></li></ul></div>"""
    assert html_text.main_text(page) == f"Intro.\n{long}\n{long}\nLoose words.\nShort end."


def test_language_model_learns_and_handles_odd_rows(spark):
    # Made-up "languages" that differ in their letters.
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(20))
    model = language.train([text(x) for x in ["aeiou", "xyzwq"] * 40], ["vo", "co"] * 40, steps=60)
    assert model.predict([text("aeiou"), text("xyzwq")])[0] == ["vo", "co"]
    found = documents(spark, ODD_TEXTS).select("doc_id", language.language_of(F.col("text"), model, spark).alias("l")).collect()
    assert [r["l"]["lang_pred"] == "und" for r in sorted(found)] == [True] * 3 + [False] * 5
    assert language.train([], []).predict(["x"])[0] == ["und"]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    shapes = {"bias": (2, 1)} | {f"{n}_{s}": z for s in ("ahead", "back") for n, z in
              {"in": (36, 256), "gates": (24, 12), "new": (12, 12), "out": (2, 12)}.items()}
    w = {n: rng.normal(0, 0.5, z) for n, z in shapes.items()}
    codes, target = rng.integers(0, 5, (6, 4)), np.array([0, 1, 0, 1])
    loss = lambda: -np.log(language._labels(codes, w)[:, target, np.arange(4)]).mean()
    for name, gradient in language._gradients(codes, target, w).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        w[name][place] += 1e-2
        up = loss()
        w[name][place] -= 2e-2
        down = loss()
        w[name][place] += 1e-2
        assert (up - down) / 2e-2 == pytest.approx(gradient[place], rel=0.02, abs=1e-5)


def test_toxic_texts_score_higher(spark):
    clean = made_up_texts(200)
    toxic = [t + " vilewort" for t in made_up_texts(60, 9)]  # an invented insult
    model = toxicity.train(clean + toxic, [0] * 200 + [1] * 60)
    low, high = model.scores(["the stone river is green", "the vilewort river is green"])
    assert low < 0.7 <= high
    scores = documents(spark, ODD_TEXTS).select(toxicity.toxicity_score(F.col("text"), model, spark)).collect()
    assert all(0 <= r[0] <= 1 for r in scores)


def test_toxic_phrases_of_ordinary_words_are_found_and_length_alone_is_not_toxic():
    # Made-up words; only the order "w1 w2 w3" marks a toxic text.
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(200)}" for _ in range(n)]
    clean = [" ".join(text(60) + ["w3", "w1"] + text(5) + ["w2"]) for _ in range(400)]
    toxic = [" ".join(text(30) + ["w1", "w2", "w3"] + text(30)) for _ in range(100)]
    model = toxicity.train(clean + toxic, [0] * 400 + [1] * 100)
    new = [" ".join(text(30) + phrase + text(30)) for phrase in (["w1", "w2", "w3"], ["w3", "w2", "w1"]) for _ in range(50)]
    found = model.scores(new) >= 0.7
    assert found[:50].mean() > 0.9 and found[50:].mean() < 0.1
    assert (model.scores([" ".join(text(20_000)) for _ in range(10)]) < 0.7).all()


def test_texts_that_share_a_common_pair_all_teach():
    rng = random.Random(5)
    texts = [" ".join(["of", "the"] * 3 + [f"w{rng.randrange(10**6)}" for _ in range(3)]) + f" end{i}" for i in range(200)]
    long = " ".join(f"w{i}" for i in range(300))
    assert toxicity._distinct_texts([*texts, long, long + " more", *texts]) == list(range(201))


def test_quality_counts(spark):
    text = "one two three one two three\n# x\n# x\n\n"
    rows = documents(spark, [text, None]).select(quality.text_measures(F.col("text")).alias("m"), "doc_id").orderBy("doc_id").collect()
    m = rows[0]["m"]
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_repeat_words"]) == (10, 26, 2, 6)
    assert m["lines"]["n"] - m["lines"]["kinds"] == 1
    assert rows[1]["m"]["n_words"] == 0


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [("a", f"Menu\nstory {i}") for i in range(10)] + [("b", "Menu\nother"), (None, "Menu"), ("a", None)]
    pages = spark.createDataFrame(rows, "site string, text string")
    found = sorted(((r["site"], r["text"]) for r in lines.drop_boilerplate(pages, "site", "text").collect()), key=str)
    assert found == sorted([("a", f"story {i}") for i in range(10)] + rows[10:], key=str)


def test_packing_loses_no_token_and_pads_least(spark):
    texts = [None, "", "a" * 5000] + made_up_texts(50)
    rows = packing.pack(documents(spark, texts), F.octet_length("text"), ["doc_id"], buckets=3, batch_tokens=4096).collect()
    assert Counter({i: len(t) for i, t in enumerate(texts) if t}) == sum((Counter({r["doc_id"]: r["n_tokens"]}) for r in rows), Counter())
    for batch in Counter((r["bucket"], r["batch"]) for r in rows).items():
        assert batch[0][0] * batch[1] <= 4096
    counts = {1: 10, 2: 1, 5: 4, 9: 5, 10: 5}
    padded = lambda ends: sum(n * min(e for e in ends if e >= size) for size, n in counts.items())
    assert padded(packing.best_boundaries(counts, 3)) == min(padded((a, b, 10)) for a in counts for b in counts)


PARAGRAPH = "The river rose all night, and by the morning, the lower town was under water."


@pytest.mark.parametrize(
    "page, text",
    [
        (f'<div class="row"><div class="col"><p>{PARAGRAPH}</p></div></div>' * 2, f"{PARAGRAPH}\n{PARAGRAPH}"),
        (f'<div><p>{PARAGRAPH}</p></div><div class="sidebar">{f"<p>{PARAGRAPH}</p>" * 5}</div>', PARAGRAPH),
        (f"<div><p>{PARAGRAPH}</p><form>{f'<p>Tell us, {PARAGRAPH}</p>' * 5}</form></div>", PARAGRAPH),
        (f'<a href="/">Home</a><form class="widget"><div><p>{PARAGRAPH}</p></div></form>', PARAGRAPH),
        (f'<ul><li><a href="/a">One, {PARAGRAPH}</a></li></ul><div><p>{PARAGRAPH}</p></div>', PARAGRAPH),
    ],
    ids=["split article", "long sidebar", "long form", "page in a form", "list of links"],
)
def test_pages_without_article_tags(page, text):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == text


def test_packed_content_puts_the_texts_together_again(spark):
    texts = ["é" * 3000, "short", "", None, "a b " * 2000]
    docs = documents(spark, texts).select("doc_id", "text")
    rows = packing.pack(docs, F.octet_length("text"), ["doc_id"], content=F.encode("text", "UTF-8")).collect()
    assert all(len(r["content"]) == r["n_tokens"] for r in rows)
    for i, text in enumerate(texts):
        parts = sorted((r["start"], bytes(r["content"])) for r in rows if r["doc_id"] == i)
        assert b"".join(part for _, part in parts) == (text or "").encode()


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"


@pytest.fixture(scope="module")
def made_up_tables(spark, tmp_path_factory):
    """Folders with an empty set of tables, and one with nulls, repeats, a word of 300,000 letters and clashing columns."""
    folders = []
    common = [(i, t, ["en", "fr"][i % 2], "s", len(t), 0.5, "x") for i, t in enumerate(made_up_texts(60, 5))]
    odd = [(None, None, None, None, None, None, None), (None, "no id", "en", None, 5, None, None), (70, "", "en", "s", 0, 1.0, "y")] * 2
    for rows in ([], common + common[:5] + odd + [(71, "x" * 300_000, "en", "s", 300_000, 0.0, "z")]):
        folder = tmp_path_factory.mktemp("tables")
        spark.createDataFrame(rows, COLUMNS).write.parquet(str(folder / "documents.parquet"))
        labels = [(r[0], i % 2, int(i % 5 == 0)) for i, r in enumerate(rows[:60])]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
        pages = [(1, "u", "<p>made up</p>", "t"), (None, None, None, None)] if rows else []
        spark.createDataFrame(pages, "page_id long, url string, html string, text string").write.parquet(str(folder / "pages.parquet"))
        folders.append((str(folder), len(rows), len(pages)))
    return folders


def test_near_copies_meet_only_where_one_is_at_home(spark, monkeypatch):
    """Fingerprints (made up for the test) with equal low bits share all 17 probes of a partition, and are compared at one."""
    kept, stored = {}, simhash.stored
    monkeypatch.setattr(simhash, "_plan", lambda prints, max_distance: [(0xFFFF, 1), (0xFFFF0000, 0)])
    monkeypatch.setattr(simhash, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    prints = [i << 32 for i in range(40)]
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long")).distinct().collect()
    alike = {(a, b) for a in prints for b in prints if b < a and (a ^ b).bit_count() <= 2}
    assert {(r["a"], r["b"]) for r in found} == alike
    assert kept["probe-sizes"].count() == 2


def test_probes_are_picked_by_a_join_that_never_multiplies_them(spark):
    prints = spark.createDataFrame([(p,) for p in (0, 1, 3, 1 << 40)], "print long")
    plan = simhash.links(prints)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi" in plan and "Join Inner" not in plan
