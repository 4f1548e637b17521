"""Text operators against brute force, on small tables with odd rows."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carespark.llm import decontamination, html_text, language_model, mixing, personal_data, quality_rules, recurrent, resampling, secrets, similarity, tables, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, node string"
BASE = " ".join(f"word{i}" for i in range(60))
# Made up for the test, as are the credentials and personal data below.
ODD = [None, "", " \n\t", "one", "é ü 漢字 🙂", BASE, BASE, BASE.replace("word30", "other"), "x" * 30_000, "the of the of " * 3000]


def table(spark, texts):
    rows = [(i, t, None, None if i % 3 == 0 else f"s{i % 3}", len(t or ""), 7, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def labels(spark, count):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(count)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("texts", [[], ODD])
def test_odd_and_empty_tables(spark, texts):
    docs, marks = table(spark, texts), labels(spark, len(texts))
    bench = spark.createDataFrame([(1, BASE), (2, None), (None, "one")], "item_id long, text string")
    assert quality_rules.judged(docs).count() == len(texts)
    assert personal_data.with_findings(docs).count() == len(texts)
    assert secrets.without_secrets(docs).select("text").exceptAll(docs.select("text")).count() == 0
    assert toxicity.toxicity(docs, marks, F.col("doc_id") % 5 == 0).count() == len(texts)
    assert set(resampling.resampled(docs, marks).columns) == set(docs.columns)
    kept = {r.doc_id for r in decontamination.without_leaks(docs, bench).collect()}
    assert kept == {i for i, t in enumerate(texts) if i not in (3, 5, 6, 7)}
    assert mixing.repeated(docs).columns == [*docs.columns, "copy"]
    scores = language_model.text_scores(docs, F.col("doc_id") % 5 == 1).collect()
    assert len(scores) == len(texts) and all(np.isfinite(r.score) and np.isfinite(r.base_score) for r in scores)


def test_similarity_matches_brute_force(spark):
    dice = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        words = [f"w{dice.randrange(400)}" for _ in range(dice.randrange(12, 120))]
        for _ in range(4):
            copy = list(words)
            copy[dice.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [frozenset(zip(w, w[1:], w[2:], strict=False)) if len(w) > 2 else frozenset([tuple(w)] if w else []) for w in ((t or "").encode().lower().split() for t in texts)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    root[i] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.linked_documents(table(spark, texts), 3, 90).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_growing_sides_are_not_broadcast(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(5)], "a long, b long")
    for step in (tables._larger_to_lowest, tables._smaller_to_lowest):
        tied = step(edges)
        tied.collect()  # joins are chosen anew while the plan runs
        plan = tied._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_rows_leave_one(spark):
    docs = table(spark, ODD)
    kept = similarity.one_of_each_group(docs.unionByName(docs), 5, 80).collect()
    assert sorted(r.doc_id for r in kept if (r.text or "").strip()) == [3, 4, 5, 8, 9]
    assert sum(not (r.text or "").strip() for r in kept) == 6


def test_edit_distance_matches_dynamic_programming():
    dice = random.Random(5)
    for _ in range(200):
        pattern, text = ("".join(dice.choice("abc") for _ in range(dice.randrange(1, n))) for n in (9, 25))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, p in enumerate(pattern):
                new.append(min(row[i] + (c != p), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert decontamination.least_distance(pattern, text) == best


def test_edited_benchmark_copy_is_found(spark):
    item = "a question about rivers and the seas that they reach in spring"
    docs = table(spark, ["before " + item.upper().replace("RIVERS", "RIVRS") + "! after", "rivers and seas"])
    found = decontamination.with_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [[x.item_id for x in r.leaks] for r in sorted(found, key=lambda r: r.doc_id)] == [[9], []]


def test_secrets_and_personal_data(spark):
    # All values are invented.
    docs = table(spark, ['é password: "hunter22" x', "key ghp_a8Fj39dKq02LmZx7VbN4tYwE5rUoPi61Ghjk", "mail a.b@c.de IBAN GB82 WEST 1234 5698 7654 32", "4111 1111 1111 1111 and +1 (555) 010-9999"])
    found = secrets.with_secrets(docs).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in found] == [[("assign", 2, 21)], [("random", 4, 44)], [], []]
    kinds = {r.doc_id: [f.kind for f in r.findings] for r in personal_data.with_findings(docs).collect()}
    assert kinds == {0: [], 1: [], 2: ["email", "iban"], 3: ["card", "phone"]}


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 190)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == pytest.approx(180) and got[None] == pytest.approx(90)


def test_page_layout():
    page = "<title>no</title><h1>Head</h1><p>one<p style='display:none'>no<ul><li>a<li>b</ul><table><tr><td>x<td>1<tr><td>long<td>2</table><script>no</script>"
    assert html_text.visible_text(page) == "Head\n\none\n\n- a\n- b\n\nx     1\nlong  2"
    assert html_text.visible_text(None) == ""


def test_kth_largest_with_ties(spark):
    values = [1.0, 5.0, 5.0, 2.5, -3.0, 9.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [resampling.kth_largest(rows, "v", k, bins=2) for k in range(1, 7)] == sorted(values, reverse=True)


def test_shingles_of_a_sliced_column():
    column = pa.array(["skip", "A b c d", None])
    assert [len(s) for s in similarity.shingle_sets(column.slice(1), 3)] == [2, 0]


def test_model_learns_from_every_word_of_a_text():
    stretch = language_model.STRETCH
    lengths = [1, stretch, stretch + 1, 5 * stretch + 7]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    symbols = np.arange(1, bounds[-1] + 1).astype(np.int16)
    rows = language_model.cut(symbols, bounds)
    assert [v for v in rows[:, 1:].ravel() if v != recurrent.PADDING] == symbols.tolist()
    assert [r[0] for r in rows] == [0, 0, 0, rows[3][1] - 1, 0, *(r[1] - 1 for r in rows[5:])]


def test_padding_does_not_change_what_is_learned():
    start = recurrent.initial(np.ones(recurrent.SYMBOLS))
    rows = np.random.default_rng(1).integers(0, recurrent.SYMBOLS, (5, 21))
    padded = np.pad(rows, ((0, 0), (0, 44)), constant_values=recurrent.PADDING)
    assert np.allclose(recurrent.trained(start, rows), recurrent.trained(start, padded), atol=1e-5)


def test_account_numbers_end_before_the_next_word(spark):
    # Published example numbers in invented sentences.
    accounts = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    after = [" Bank", " Please pay", " BIC COBADEFFXXX", " 250 EUR", ", thanks"]
    rows = personal_data.with_findings(table(spark, [f"To {a}{b}" for a, b in zip(accounts, after, strict=True)])).orderBy("doc_id").collect()
    assert [[f.value for f in r.findings if f.kind == "iban"] for r in rows] == [[a] for a in accounts]


def test_random_keys_of_any_alphabet_are_masked(spark):
    # The keys are generated here and open nothing.
    dice = random.Random(11)
    keys = ["".join(dice.choices(alphabet, k=32)) for alphabet in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz") for _ in range(50)]
    keys.append("QwZkXvRtPlMnBgHsJd47")
    names = ["report_2024_final-version", "docs/getting-started/installation", "DYNAMIC_FUNCTION_CODE", "123e4567-e89b-12d3-a456-426614174000"]
    rows = secrets.without_secrets(table(spark, [f"use {v} here" for v in keys + names])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["use [secret] here"] * len(keys) + [f"use {v} here" for v in names]


def test_different_texts_without_or_with_equal_ids_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4]), (None, texts[4]), (None, texts[5])]
    kept = similarity.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert sorted(((r.doc_id or 0), r.text) for r in kept) == sorted(zip([0, 0, 7, 7, 9, 0], texts, strict=True))


def test_threats_before_their_target_and_short_insults(spark):
    grammar = toxicity.Grammar({"idiot": 3.5, "git": 2.0})
    assert grammar.weight("I will kill you") == grammar.weight("you I will kill") > 0
    assert grammar.weight("kill the process. You wait") == 0
    assert grammar.weight("what a git") == 2.0 and grammar.weight("a github page") == 0
    # Invented texts; "zog" stands for a short insult.
    docs = table(spark, [f"what a zog person {i}" if i % 2 else f"what a nice person {i}" for i in range(60)])
    learned = toxicity.learned_grammar(docs, labels(spark, 60))
    assert learned.insult("zog") > 0 and learned.insult("zogs") == 0
    assert toxicity.with_weights(docs, learned).where("weight > 0").count() == 30


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<table><colgroup><col><col><tbody><tr><td>a<td>b</table>", "a  b"),
        ("<table><colgroup><col><tr><td>a<tr><td>b</table>", "a\nb"),
        ("<table><td>a<td>b</table>", "a  b"),
        ("<form><table><form action=x><tr><td>a</td></tr></form><tr><td>b</td></tr></table></form>", "a\nb"),
        ("<table><div>note</div>more<tr><td>a</table>", "note\nmore\na"),
        ("<table><tr><td>a<table><tr><td>b<td>c</table>d<td>e</table>", "a b c d  e"),
        ("<ul>first<li>a<ul><li>b</ul></ul>", "  first\n- a\n  - b"),
        ("<ol><li>a</li><ol><li>b</li></ol><li>c</li></ol>", "1. a\n  1. b\n2. c"),
        ("<html><head><title>no</title><meta charset=utf-8><p>Hello", "Hello"),
        ("<head><style>no</style>\nHello <b>you</b>", "Hello you"),
    ],
)
def test_pages_with_left_out_tags_keep_their_text(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("tags", ["<ul>", "<ul><li>", "<table>", "<table><td>", "<table><div>", "<div>"])
def test_deeply_nested_pages_keep_their_text(tags):
    assert "end" in html_text.visible_text(tags * 2000 + "end")


def test_threats_need_a_target_and_any_form_of_the_verb_counts():
    # Invented sentences.
    grammar = toxicity.Grammar({"idiot": 3.5})
    threat = grammar.weight("I will strangle you")
    assert grammar.weight("you killed it") == grammar.weight("I'll be killing you") == threat > 0
    assert grammar.weight("kill the process before you restart") == 0 < threat
    assert grammar.weight("l'idiot") == grammar.weight("an idiot") == 3.5
    assert 0 < grammar.weight("he said idiot") < grammar.weight("you idiot")
    assert 0 < grammar.weight("not an idiot") < grammar.weight("an idiot")


def test_composed_transducers_take_the_heaviest_reading():
    dice, kinds = random.Random(2), ["insult", "threat", "target", "negation", "report", "determiner", "other"]

    def readings(part, words):
        """Every accepted reading of one transducer, as factors of the words."""
        paths = [(s, ()) for s in part.starts]
        for kind, _ in words:
            paths = [(to, (*done, f)) for state, done in paths for to, f in part.after(state, kind)]
        return {done for state, done in paths if state in part.finals}

    for _ in range(300):
        words = [(k, dice.random() if k in ("insult", "threat") else 0.0) for k in dice.choices(kinds, k=dice.randrange(7))]
        ways = itertools.product(*(readings(part, words) for part in toxicity.ABUSE.parts))
        want = max(sum(w * math.prod(f[i] for f in way) for i, (_, w) in enumerate(words)) for way in ways)
        assert toxicity.ABUSE.weight(words) == pytest.approx(want)


def test_benchmark_items_are_whole_words_with_or_without_an_id(spark):
    docs = table(spark, ["a party in town", "the art of it", "ART", "no id here either"])
    bench = spark.createDataFrame([(1, "art"), (None, "id here")], "item_id long, text string")
    found = decontamination.with_leaks(docs, bench).orderBy("doc_id").collect()
    assert [[x.item_id for x in r.leaks] for r in found] == [[], [1], [1], [None]]


def test_stages_keep_columns_of_any_name(spark):
    names = ["_raw_text", "log_weight", "_log_weight", "leaks", "_leaks", "_new", "size", "source_size", "target", "copies", "row", "n"]
    docs = table(spark, [BASE, "some other text", "one more"]).drop("size", "node")
    docs = docs.select("*", *[F.lit(f"kept {n}").alias(n) for n in names])
    bench = spark.createDataFrame([(1, "nowhere to be found")], "item_id long, text string")
    for result in (secrets.without_secrets(docs), resampling.resampled(docs, labels(spark, 3)), decontamination.without_leaks(docs, bench), mixing.repeated(docs).drop("copy"), similarity.one_of_each_group(docs, 5, 80)):
        assert result.columns == docs.columns
        assert result.exceptAll(docs.select("*").crossJoin(spark.range(3)).drop("id")).count() == 0


def test_equal_texts_weigh_the_same(spark):
    dice = np.random.default_rng(0)
    texts = [BASE if k % 2 else " ".join(f"w{dice.integers(900)}" for _ in range(k)) for k in range(60)]
    weights = resampling.with_log_weights(table(spark, texts).coalesce(1), dice.normal(size=resampling.FEATURES)).collect()
    assert len({r.log_weight for r in weights if r.text == BASE}) == 1
    assert next(r.log_weight for r in weights if not r.text) == 0


def test_every_source_comes_near_its_target(spark, tmp_path):
    dice = random.Random(8)
    rows = [(k, " ".join(["w"] * dice.randrange(1, 60)), f"s{int(dice.random() ** 3 * 9)}" if k % 9 else None) for k in range(900)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = mixing.mixture_sizes(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r.size for r in found)
    for target, size in {(r.target, r.source_size) for r in found}:
        own = [r for r in found if (r.target, r.source_size) == (target, size)]
        assert abs(sum(r.taken for r in own) - target) <= 60
        assert {r.taken // r.size for r in own} <= {int(target / own[0].source_size), int(target / own[0].source_size) + 1}
    assert found == mixing.mixture_sizes(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<pre><code>def f():\n    return 1</code><br>end<b hidden>no</b></pre>", "def f():\n    return 1\nend"),
        ("<p>Pick <select><option>red<option>blue</select><textarea>a\n  b</textarea><svg><title>no</title><text>label</text></svg>", "Pick\nred\nblue\na\n  b\nlabel"),
        ("<div style='visibility: hidden'>no<p style='visibility:visible'>yes</p><i>no</i></div>", "yes"),
        ("<div style='display:none'>no<p style='visibility:visible'>no</p></div>yes", "yes"),
        ("<ol start=3><li>c<li value=7>g<li>h</ol>", "3. c\n7. g\n8. h"),
        ("<table><tr><th colspan=2>wide heading<th>z<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>", "wide heading  z\na  b          c\n   d          e"),
        ("<table><tr><td colspan=99999999999>all<tr><td rowspan=0>a<td>b<tr><td>c</table>", "all\na  b\n   c"),
    ],
)
def test_layout_of_spans_numbers_and_kept_spaces(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize("percent", [80, 90])
def test_pivots_find_every_link_with_fewer_comparisons(percent, monkeypatch):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(40):  # groups of near copies, some of which share a passage
        base = np.concatenate((rng.integers(0, 2**60, 150), np.arange(20) * rng.integers(0, 2)))
        sets += [np.unique(np.concatenate((base[rng.random(len(base)) > 0.08 * rng.random()], rng.integers(0, 2**60, rng.integers(0, 9))))).astype(np.uint64) for _ in range(rng.integers(1, 12))]
    places = np.arange(len(sets))
    home, guest = places[places % 3 > 0], places[places % 5 > 0]
    want = np.array([[100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j])) for j in guest] for i in home])
    compared, plain = [], similarity.overlaps
    monkeypatch.setattr(similarity, "overlaps", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    assert (similarity.close_pairs(sets, home, guest, percent) == want).all() and want.sum() > len(home)
    assert sum(compared) < len(home) * len(guest) / 2


def test_stop_words_are_asked_of_listed_languages_only(spark):
    text = " ".join(f"sana{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, "fi"), (2, text, "en-GB"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.judged(docs, language="lang").collect()} == {1: True, 2: False, 3: False}
