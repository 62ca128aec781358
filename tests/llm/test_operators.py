"""Every operator against a brute-force version, an exact round trip or held-out accuracy, on small
rows made up here, odd ones included."""

import hashlib
import math
import os
import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropline.llm import bpe, html_text, hyperminhash, language, mixing, quality_rules, sharding, toxicity
from dropline.llm.fitting import sample_by_hash, sample_of_each
from dropline.llm.components import connected_components
from dropline.llm.licences import TEMPLATES, Scanner, scan_licences
from dropline.llm.near_dedup import band_width, near_duplicates
from dropline.llm.nearest import nearest
from dropline.llm.shingles import overlap, shingle_sets

SCHEMA = "doc_id long, text string, lang string, source string, id string, size string"


def words(rng, n, pool=4000):
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Families of edited copies, exact copies, short, empty and null texts."""
    rng, out = random.Random(3), []
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 200, 900]))
        out.append(" ".join(base))
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 30))):
                edited[rng.randrange(len(edited))] = "edit"
            out.append(" ".join(edited))
    return [*out, out[0], out[0].upper(), "", None, "  \n", "one two", "one  two", "solo", "é" * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "clash", "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def shingled(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, group = [shingled(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (group[i] == i) for i in got)


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    rng, rows = random.Random(11), []
    for i in range(0, 40, 2):
        base = words(rng, 504, 10 ** 6)
        rows += [(i, " ".join(base)), (i + 1, " ".join([*base[:450], *words(rng, 54, 10 ** 6)]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    similarity = [len(a & b) / len(a | b) for a, b in ((shingled(rows[i][1]), shingled(rows[i + 1][1]))
                                                       for i in range(0, 40, 2))]
    assert all(0.8 <= s < 0.85 for s in similarity)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))


@pytest.mark.parametrize("percent", [60, 80, 85, 95])
def test_bands_miss_hardly_any_pair_at_the_threshold(percent):
    width = band_width(percent)
    assert (1 - (percent / 100) ** width) ** (hyperminhash.BUCKETS // width) < 1e-4


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = random.Random(1)
    a = words(rng, 800, 10 ** 6)
    one, two = shingle_sets([" ".join(a), " ".join(a[:600] + words(rng, 200, 10 ** 6))])
    shared = overlap(one, two)
    real = shared / (len(one) + len(two) - shared)
    agree = (hyperminhash.sketch(one) == hyperminhash.sketch(two)).mean()
    assert abs(float(hyperminhash.jaccard(agree, len(one), len(two))) - real) < 0.15


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, None)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_main_text():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
      <nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies, really.</div>
      <article><h1>A &amp; B</h1><p>First <b>bold</b>er   sentence, with words.<p>Second one, it is longer; much longer.
      <script>var t = "</p>";</script><div class="comments"><p>Reader: nice, very nice.</p></div></article>
      <aside>More</aside><footer>&copy; Us</footer></body></html>"""
    want = "A & B First bolder sentence, with words. Second one, it is longer; much longer."
    assert html_text.main_text(page) == want
    assert html_text.main_text(page.replace("article", "div")) == want
    assert [html_text.main_text(p) for p in (None, "", "<nav>Menu</nav>", "plain  text", "<p>cut <b")] == [
        "", "", "", "plain text", "cut"]


@pytest.mark.parametrize("outer, inner", [("div", "section"), ("main", "article"), ("div", "article"), ("div", "div")])
def test_main_text_keeps_every_part(outer, inner):
    long, short = ["This is a sentence, and it is long enough; really."] * 23, ["The last part, which is short, counts too."] * 2
    one, two = ("".join(f"<p>{s}</p>" for s in own) for own in (long, short))
    page = (f"<body><ul><li>Home</li><li>News</li></ul><{outer}><h1>Title</h1><{inner}>{one}</{inner}><h2>More</h2>"
            f"<{inner}>{two}</{inner}></{outer}><ul><li>Terms</li></ul></body>")
    assert html_text.main_text(page) == " ".join(["Title", *long, "More", *short])


@pytest.mark.parametrize("wrapper", ["div class='page has-sidebar'", "div id='content-with-menu'", "form id='aspnetForm'",
                                     "div class='comments-open'"])
@pytest.mark.parametrize("tag", ["article", "div", "main"])
def test_wrappers_do_not_hide_the_article(wrapper, tag):
    text = " ".join(["This is a sentence, and it is long enough; really."] * 5)
    page = (f"<body><{wrapper}><div class='menu'>Home News</div><{tag}><p>{text}</p><p>{text}</p></{tag}>"
            f"<div class='related'><article>Teaser, short.</article></div><form>Search <input></form>"
            f"</{wrapper.split()[0]}></body>")
    assert html_text.main_text(page) == f"{text} {text}"


def test_long_reader_comments_stay_out():
    text, reader = "The article, in one sentence.", "A reader says this, and says it again. " * 4
    page = f"<article><p>{text}</p></article><div id='comments' class='comments-area'><p>{reader}</p></div>"
    assert html_text.main_text(page) == text == html_text.main_text(page.replace("article>", "section>"))


def test_an_advert_longer_than_the_article_stays_out():
    page = f"<body><div class='ad'>{'Buy this, it is new. ' * 9}</div><article><p>Short news.</p></article></body>"
    assert html_text.main_text(page) == "Short news."


@pytest.mark.parametrize("wrapper", [
    '<div style="overflow:hidden">', '<div data-hidden="false">', '<div title="a hidden gem">', "<div class=hidden-menu-space data-x='hidden'>"])
def test_only_hiding_attributes_hide(wrapper):
    text = "One long sentence of the article, with commas, and more words to read. " * 4
    page = f"<body><ul><li>Home</li></ul>{wrapper}<article><h1>Title</h1><p>{text}</p></article></div></body>"
    assert html_text.main_text(page) == f"Title {text.strip()}"
    assert html_text.main_text(page.replace("<p>", "<p hidden>")) == "Title"


def test_sections_named_like_boilerplate_stay():
    text = "One long sentence of the article, with commas, and more words to read. " * 4
    page = (f"<article><p>{text}</p><section id='related-work'><p>{text}</p></section><p id=notice-of-death>He died, aged 90.</p>"
            f"<div id='related-posts'><p>Other, newer posts.</p></div></article>")
    assert html_text.main_text(page) == f"{text}{text}He died, aged 90."


def test_plain_lists_around_paragraphs_in_the_body_are_menus():
    text = "One long sentence of the article, with commas, and more words to read. " * 4
    menu = "<ul><li>Home</li><li>News</li><li>About us</li></ul>"
    page = f"<body>{menu}<h1>Title</h1><p>{text}</p><ul><li>A point</li></ul><p>{text}</p>{menu}</body>"
    assert html_text.main_text(page) == f"Title {text}A point {text.strip()}"



def test_extract_keeps_columns(spark):
    rows = spark.createDataFrame([(1, "u", "<p>x</p>", "old"), (2, None, None, "old")],
                                 "page_id long, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract(rows).collect())) == [(1, "u", "x"), (2, None, "")]


def test_nearest_matches_brute_force(spark):
    r = np.random.default_rng(2)
    vectors = r.normal(size=(400, 24)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 24), (1002, [math.nan] * 24), (1003, [None] * 24), (1020, [math.inf] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for q, rank, i, _ in nearest(table, table.where("vec_id % 20 = 0"), k=5).collect():
        got.setdefault(q, {})[rank] = i
    exact = vectors.astype(float)
    for q in range(0, 400, 20):
        scores = np.multiply(exact, exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [got[q][k] for k in range(1, 6)] == order
    assert len(got) == 20


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs, shards=5).collect()
    assert len(rows) == len(texts)
    places = {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        places.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_little():
    rng = random.Random(4)
    sizes = [rng.randrange(100, 200) for _ in range(2000)]
    before = sharding.balanced(sizes, 10)
    after = before.rebalanced(sizes, 11)
    moved = sum(a != b for a, b in zip(before.shards, after.shards, strict=True))
    total = Counter()
    for s, n in zip(after.shards, sizes, strict=True):
        total[s] += n
    assert after.version == 1 and max(total.values()) < 1.1 * min(total.values())
    assert moved < 2000 / 11 * 1.2 and before.rebalanced(sizes, 10).shards == before.shards


def test_map_versions(spark, tmp_path):
    one = sharding.SlotMap(0, (0, 1, 1))
    sharding.save_map(spark, one, str(tmp_path / "map"))
    sharding.save_map(spark, sharding.SlotMap(1, (0, 1, 2)), str(tmp_path / "map"))
    assert sharding.load_map(spark, str(tmp_path / "map")).shards == (0, 1, 2)
    assert sharding.load_map(spark, str(tmp_path / "map"), 0) == one


def test_sharding_continues_from_the_stored_map(spark, docs, tmp_path):
    path = str(tmp_path / "map")
    sharding.shard_documents(docs, 4, 512, map_path=path)
    rows = sharding.shard_documents(docs, 5, map_path=path).collect()
    one, two = (sharding.load_map(spark, path, version) for version in (0, 1))
    sizes = [0] * 512
    for r in rows:
        sizes[r.virtual_slot] += r.size
    assert two == one.rebalanced(sizes, 5) and set(one.shards) == set(range(4))
    assert all(r.shard == two.shards[r.virtual_slot] for r in rows)


def test_bpe_equals_the_library(spark, texts):
    from tokenizers import Tokenizer

    odd = ["a<|endoftext|>b", "ΑΣ ΟΔΟΣ", "a\x1cb \x1d c", "aaaa aaaaaaa aaa", "İ é x\x85z", "don't we'll 12½²", "日本語 🎉👩‍👧", " x"]
    all_texts = [*texts, *odd]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE))
    rows = spark.createDataFrame(list(enumerate(all_texts)), "doc_id long, text string")
    encoded = bpe.encode(rows, decoded=True).collect()
    assert len(encoded) == len(all_texts)
    for r in encoded:
        ids = library.encode(all_texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    again = dict(bpe.decode(bpe.encode(rows)).collect())
    assert again == {r.doc_id: r.decoded for r in encoded}
    assert hashlib.sha256(bytes(encoded[0].ids)).hexdigest()


#: Made-up sentences; "florp" and "zugnak" stand in for insults.
def toxic_rows(n):
    rng, out = random.Random(8), []
    for i in range(n):
        own, bad = words(rng, rng.choice([30, 90, 300]), 600), i % 3 == 0
        for at in range(5, len(own), 25):
            if bad:
                own[at] = rng.choice(["florp", "zugnak", "Florps!"])
        out.append((i, " ".join(own), int(bad)))
    return out


def test_toxicity_on_held_out_texts(spark):
    rows = toxic_rows(360)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.train(table.where("doc_id < 240"))
    odd = spark.createDataFrame([(1000, ""), (1001, None), (1002, " \n")], "doc_id long, text string")
    got = dict(toxicity.score(table.select("doc_id", "text").union(odd), net).collect())
    right = sum((got[i] >= toxicity.THRESHOLD) == bool(bad) for i, _, bad in rows if i >= 240)
    assert right >= 0.95 * 120 and got[1000] == got[1001] == got[1002] == 0.0
    assert all(0 <= s <= 1 for s in got.values())


def test_languages_on_held_out_texts(spark):
    stems = {"aa": ["the", "with", "ing", "tion", "er"], "bb": ["der", "und", "ung", "keit", "ein"]}
    rng, rows = random.Random(9), []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        rows.append((i, " ".join("".join(rng.choices(stems[lang], k=rng.randrange(1, 4))) for _ in range(40)), lang))
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 ... 34", "bb"), (902, "x" * 5000, None),
                                   (903, " ".join(["the with"] * 20 + ["und der keit"] * 20), "aa")],
                                  "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id < 80 or doc_id >= 900"), language.read_pieces())
    got = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred in ("aa", "bb")
    assert got[903].languages == ["aa", "bb"] and got[900].languages == []


def test_rare_languages_are_learned(spark):
    stems = {"aa": ["the", "with", "ing", "tion", "er"], "bb": ["der", "und", "ung", "keit", "ein"]}
    rng, rows = random.Random(10), []
    for i in range(400):
        lang = "bb" if i in (150, 250, 350) else "aa"
        rows.append((i, " ".join("".join(rng.choices(stems[lang], k=rng.randrange(1, 4))) for _ in range(200)), lang))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(table.where("doc_id <> 350"), language.read_pieces(), texts=10)
    assert model.languages == ["aa", "bb"]
    assert {r.doc_id for r in language.identify(table, model).where("lang_pred = 'bb'").collect()} == {150, 250, 350}


def test_pipeline_keeps_languages_it_could_not_learn(spark, tmp_path):
    rows = [(i, "the with ing tion er " * 40, "aa") for i in range(20)]
    schema = "doc_id long, text string, lang string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.createDataFrame([*rows, (50, "der und ung keit ein " * 40, "bb"), (51, "12 34", "aa")], schema)
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(20), 50]


def test_sample_of_each_group(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 250 == 0, "b").otherwise("a").alias("lang"))
    got = sample_of_each(rows.union(rows.where("doc_id = 3")), 20, "lang").collect()
    want = [r.doc_id for r in sample_by_hash(rows.where("lang = 'a'"), 20).collect()]
    assert Counter(r.lang for r in got) == {"a": 20, "b": 2} and {r.doc_id for r in got if r.lang == "a"} <= {*want, 3}


def test_forward_pass_sums_all_segmentations():
    model = language.fit({"aa": {"abab": 5, "ba": 2}}, [b" ", b"a", b"b", b"ab", b" a", b"ba"])
    p = dict(zip(model.keys.tolist(), model.probabilities[:, 0], strict=False))

    def total(rest):
        return 1.0 if not rest else sum(p.get(int(language._hash([rest[:k]])[0]), 0.0) * total(rest[k:])
                                        for k in range(1, len(rest) + 1))

    assert math.isclose(float(model.log_probability([b" abab"])[0, 0]), math.log(total(b" abab")), rel_tol=1e-9)


def test_repeated_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(40))
    got = near_duplicates(spark.createDataFrame([(5, text), (None, text), (7, text)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(5, 5, True), (None, None, True), (7, 5, False)}
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))]
    vectors = spark.createDataFrame([*rows, rows[3], rows[40]], "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    assert Counter(r.query_id for r in found) == {0: 10, 20: 10, 40: 10}
    assert all(sorted(r.rank for r in found if r.query_id == q) == list(range(1, 11)) for q in (0, 20, 40))


def test_long_runs_are_scored_whole():
    rng = random.Random(4)
    stems = ["語", "言", "は", "the", "ing"]
    model = language.fit({"aa": {"".join(rng.choices(stems, k=4)): 3 for _ in range(50)}, "bb": {"other": 1, "words": 2}},
                         language.read_pieces())
    known = {key: row for key, row in zip(model.keys.tolist(), model.probabilities, strict=False)}
    for run in (b" " + "".join(rng.choices(stems, k=n)).encode() for n in (3, 9, 40, 500, 3000)):
        sums, scale = [np.ones(2)], 0.0
        for end in range(1, len(run) + 1):
            sums.append(sum(sums[-k] * known.get(int(language._hash([run[end - k:end]])[0]), 0.0)
                            for k in range(1, min(language.PIECE, end) + 1)))
            if end % 10 == 0:
                scale += np.log(sums[-1])
                sums = [s / sums[-1] for s in sums[-language.PIECE:]]
        assert np.allclose(model.log_probability([run])[0], scale + np.log(sums[-1]), rtol=1e-9)


def test_quality_measurements(spark):
    text = "a b c a b c d\n#x# y\n#x# y\n\nÉÉ"
    rows = quality_rules.ledger(spark.createDataFrame([(1, text), (2, None), (3, " ")], "doc_id long, text string"))
    got = {r.doc_id: r for r in rows.collect()}
    one = got[1]
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_lines, one.n_dup_lines) == (12, 17, 4, 4, 1)
    assert one.n_repeat_words == 6 and got[2].n_words == got[3].n_words == got[2].n_repeat_words == 0
    assert all(r.failed & 1 for r in got.values())
    found = {r.rule: (r.failing, r.only) for r in quality_rules.ablations(rows, quality_rules.BASE).collect()}
    assert found == {"few_words": (3, 3), "repeated_words": (0, 0)}


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(words(rng, rng.randrange(0, 80))), None if i % 10 == 0 else f"s{min(i % 10, 4)}")
            for i in range(600)] + [(9000, None, "empty")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table).collect()
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.size == len((rows[min(r.doc_id, 600)][1] or "").split())
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(got) == len(rows) and math.isclose(sum(target.values()), sum(r.size for r in got), rel_tol=1e-9)
    assert all(abs(taken[s] - t) <= 0.02 * t + 40 for s, t in target.items())
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(table.repartition(7)).collect()))
    assert mixing.mixed_documents(table).columns == table.columns
    assert mixing.mix(table.limit(0)).count() == 0


def test_mix_gives_small_sources_their_share(spark):
    sizes = {"big": (2000, 50_000), "small": (2, 500), "tiny": (1, 7)}
    rows = spark.createDataFrame([(n, w, s) for s, (n, w) in sizes.items()], "n int, words int, source string")
    table = rows.select(F.explode(F.sequence(F.lit(1), "n")).alias("i"), "words", "source").select(
        F.xxhash64("i", "source").alias("doc_id"), F.repeat(F.lit("w "), F.col("words")).alias("text"), "source")
    got = mixing.mix(table).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(got) == 3 and all(abs(r.taken - r.target) <= 1 for r in got)


def test_mix_keeps_repeated_rows_apart(spark):
    rows = [(1, "", "a"), (1, "", "a"), (2, "x y", "a"), (2, "x y", "a")]
    assert mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).count() == 4


def test_mixed_documents_keep_those_without_an_id(spark):
    rows = [(None, "a b c", "s"), (None, "d e f", "s"), (7, "g h", "s"), (7, "i j k l", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(str, mixing.mixed_documents(table).collect())) == sorted(map(str, table.collect()))


def test_licences(spark):
    rows = [(1, "Some prose.\nlicensed under the APACHE license, version 2.0\nMore prose."), (2, "Released under the MIT License."),
            (3, "a license to think"), (4, None), (5, "")]
    got = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: []}


def test_licences_anywhere_in_a_text():
    scan = Scanner().scan
    bsd = next(t for name, t in TEMPLATES if name == "BSD-3-Clause")
    gpl = next(t for name, t in TEMPLATES if name == "GPL-2.0-or-later")

    def found(text):
        return [m[0] for m in scan(text)]

    notice = "Copyright 2021 Foo Inc. Released under the MIT License. See LICENSE for details."
    assert [notice[a:b] for _, _, a, b in scan(notice)] == ["Released under the MIT License"]
    assert found("prose " * 500 + notice + " more" * 500) == ["MIT"]
    wrapped = ["\n".join(textwrap.wrap(t, 40)) for t in (bsd, gpl)]
    assert found("Licensed under CC BY 4.0.\n" + "\nSome prose.\n".join(wrapped)) == [
        "CC-BY-4.0", "BSD-3-Clause", "GPL-2.0-or-later"]
    assert found("Either released under the MIT license or the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert found("This project is licensed under the terms of the Foo license.") == []
    for name, text in TEMPLATES:
        assert found(f"Before it, {text} After it.") == [name]


def test_remainders_cover_null_ids(spark):
    from dropline.llm.queries import remainder

    assert spark.createDataFrame([(None,), (5,)], "doc_id long").where(remainder(3).isNull()).count() == 0


def test_sample_by_hash_equals_a_full_sort(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")).repartition(7)
    want = [r.doc_id for r in rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(20).collect()]
    assert [r.doc_id for r in sample_by_hash(rows, 20).collect()] == want
    assert sample_by_hash(rows, 1000).count() == 500
    assert sample_by_hash(rows.where("doc_id < 0"), 20).count() == 0


def test_nearest_sends_no_blocks_of_vectors_through_the_driver(spark, capsys):
    table = spark.range(60).selectExpr("id as vec_id", "array(id % 7 + 1d, id % 11 + 0d, 1d) as embedding")
    found = nearest(table, table.where("vec_id % 20 = 0"), k=3)
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
    assert found.count() == 9
