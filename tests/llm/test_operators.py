"""Corpus operators against plain versions of what they compute, on small tables built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickerpulse.llm import decontamination as DC
from tickerpulse.llm import language_spans as LS
from tickerpulse.llm import line_windows as LW
from tickerpulse.llm import mixing as MX
from tickerpulse.llm import page_templates as PT
from tickerpulse.llm import quality_ranking as QR
from tickerpulse.llm import repeated_passages as RP
from tickerpulse.llm import simhash as SH

SCHEMA = "doc_id long, text string, lang string, source string, hash int, version string, id string, removed_lines string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def table(spark, texts: dict, source: str | None = "s"):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, t, "en", source, 1, "v", "x", "y") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    long = " ".join(words(rng, 30_000)) + "\nend"
    rows = [
        (1, "one two three four five six seven. " * 3, "en", "a"), (1, "one two three four five six seven. " * 3, "en", "a"),
        (2, None, None, None), (3, "", "en", "a"), (4, " \n\t\n", "fr", None), (None, "no id here", "en", "a"),
        (None, None, None, None), (5, long, "en", "b"), (6, long, "en", "b"), (7, "été 漢字 \U0001f600", "fr", "b"), (8, "12 34", None, "b"),
    ]
    return spark.createDataFrame([(*r, 1, "v", "x", "y") for r in rows], SCHEMA)


def test_repeated_line_windows(spark):
    rng = random.Random(2)
    pool = [" ".join(words(rng, 4)) for _ in range(12)]
    texts = {i: "\n".join(rng.choice(pool) if rng.random() < 0.9 else "" for _ in range(rng.randint(0, 14))) for i in range(60)}
    texts[60], texts[61] = "a\nb\nc\nd", "x\na\n b \nc\ny"
    texts[62] = "r\n" * 6
    seen, gone = {}, {i: set() for i in texts}
    for i, text in texts.items():
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if line.strip(" ")]
        for k in range(max(len(lines) - 2, 1) if lines else 0):
            part = lines[k : k + 3]
            key = tuple(line for _, line in part)
            if key not in seen:
                seen[key] = (i, part[-1][0])
            else:
                start = max(part[0][0], seen[key][1] + 1) if seen[key][0] == i else part[0][0]
                gone[i] |= set(range(start, part[-1][0] + 1))
    got = {r.doc_id: r for r in LW.remove_repeated_lines(table(spark, texts)).collect()}
    for i, text in texts.items():
        assert set(got[i].removed_lines) == gone[i]
        assert got[i].text == "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i])
    assert got[61].text == "x\ny" and got[62].text == "r\nr\nr\n"


def test_passages_are_removed_once_with_their_offsets(spark):
    rng = random.Random(3)
    passage = ". ".join(" ".join(words(rng, 9)) for _ in range(7)) + "."
    texts = {i: " ".join(words(rng, 40)) + " é " + (passage + " " if i in (3, 5, 9) else "") + " ".join(words(rng, 40)) for i in range(12)}
    docs = table(spark, texts)
    spans = RP.repeated_spans(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in spans} == {(5, 3), (9, 3)}
    clean = {r.doc_id: r for r in RP.remove_repeats(docs).collect()}
    for r in spans:
        # The first sentence joins the clause before it, so up to nine words may stay.
        assert passage.endswith(texts[r.doc_id][r.start : r.end]) and r.words >= 54
        assert clean[r.doc_id].text == texts[r.doc_id][: r.start] + texts[r.doc_id][r.end :]
    assert all(clean[i].text == texts[i] for i in texts if i not in (5, 9))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for i in range(0, 240, 4):
        base = words(rng, rng.randint(3, 120))
        for k in range(4):
            copy = list(base)
            if k:
                copy[rng.randrange(len(copy))] = "other"
            texts[i + k] = " ".join(copy)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in SH.near_duplicates(table(spark, texts)).collect()}
    prints = {i: SH.simhash(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in texts:
        new = {i: min(label[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
        if new == label:
            break
        label = new
    assert {i: c for i, (_, c) in got.items()} == label
    assert all(f % (1 << 64) == prints[i] for i, (f, _) in got.items())
    assert len(set(label.values())) < len(texts)


@pytest.mark.parametrize("n", [0, 100, 10**6, 10**10])
def test_thresholds_keep_the_pigeonhole_bound(n):
    both = np.full((64, 64), n / 4.0)
    np.fill_diagonal(both, n / 2.0)
    parts = SH.choose_parts(n, both, 4)
    assert sum(t + 1 for _, t in parts) == 5
    bits = [b for part, _ in parts for b in part]
    assert len(bits) == len(set(bits)) and max(t for _, t in parts) <= 2


def test_items_in_long_documents(spark):
    rng = random.Random(5)
    items = {k: words(rng, n) for k, n in enumerate([5, 12, 30, 60])}
    texts, want = {}, set()
    for i in range(40):
        body, k = words(rng, 3000 if i % 2 else 50), i % 4
        part = list(items[k])
        changed = i % 3
        for c in range(changed):
            part[(c * 29) % len(part)] = "changed"
        texts[i] = " ".join(body[:20]) + " " + ", ".join(part).upper() + " " + " ".join(body[20:])
        own = {tuple(items[k][a : a + 5]) for a in range(len(items[k]) - 4)}
        left = {tuple(part[a : a + 5]) for a in range(len(part) - 4)}
        if len(own & left) / len(own) >= 0.8:
            want.add((i, k))
    tests = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in DC.contained_items(table(spark, texts), tests).collect()}
    assert got == want and 0 < len(want) < 40


def test_water_filling_matches_resharing(spark):
    rng = random.Random(6)
    for budget_share in (0.5, 1.5, 1.9):
        sizes = {f"s{i}": (rng.randint(0, 1000), rng.choice([1, 2, 3])) for i in range(9)}
        budget = budget_share * sum(s for s, _ in sizes.values())
        target, open_, left = {}, dict(sizes), budget
        while True:
            total = sum(w for _, w in open_.values())
            full = {k for k, (s, w) in open_.items() if left * w / total > 2 * s}
            if not full:
                target |= {k: left * w / total for k, (_, w) in open_.items()}
                break
            for k in full:
                target[k] = 2.0 * open_.pop(k)[0]
            left = budget - sum(target.values())
        rows = spark.createDataFrame([(k, s, float(w)) for k, (s, w) in sizes.items()], "source string, source_size long, weight double")
        got = {r.source: r.target for r in MX.water_fill(rows, F.lit(budget)).collect()}
        assert got == pytest.approx(target)


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    rng = random.Random(7)
    rows = [(i, "w " * min(int(rng.paretovariate(0.9) * 20), 9000), rng.choice(["a", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2)], "source string, weight int")
    plan = MX.plan_mix(docs, weights, 1.5).toPandas()
    again = MX.plan_mix(docs.repartition(7), weights, 1.5).toPandas()
    assert plan.set_index("id").takes.sort_index().equals(again.set_index("id").takes.sort_index())
    taken = (plan.takes * plan["size"]).groupby(plan.source.fillna("-")).sum()
    target = plan.groupby(plan.source.fillna("-")).target.first()
    assert ((taken - target).abs() < 0.01 * target + 20).all() and plan.takes.max() <= 2
    assert MX.mix(docs, weights, 1.5).count() == plan.takes.sum()


def test_spans_of_mixed_languages(spark):
    samples = {
        "en": "the weather is nice and we are going to the beach with our friends this afternoon",
        "fr": "nous allons manger des fruits avec les enfants dans le jardin de la maison ce soir",
        "ru": "сегодня хорошая погода и мы идём гулять в парк вместе с нашими друзьями",
    }
    docs = spark.createDataFrame([(i, t * 3, k) for i, (k, t) in enumerate(samples.items())], "doc_id int, text string, lang string")
    model = LS.train(docs)
    mixed = " ".join([samples["en"], samples["fr"], samples["ru"]])
    found = spark.createDataFrame([(mixed,)], "text string").select(LS.identify(F.col("text"), model)).first()[0]
    assert [s.lang for s in found.spans] == ["en", "fr", "ru"]
    assert [mixed[s.start : s.end] for s in found.spans] == list(samples.values())


def test_best_path_matches_all_paths():
    rng = np.random.default_rng(8)
    counts = np.array([0, 5, 1, 6, 3])
    scores = rng.normal(size=(counts.sum(), 3)).astype(np.float32)
    got = LS.best_path(scores, counts, 0.7)
    at = 0
    for n in counts:
        part = scores[at : at + n]

        def worth(path):
            return sum(part[i, k] for i, k in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))

        assert worth(got[at : at + n]) == pytest.approx(max(map(worth, np.ndindex(*[3] * n))), abs=1e-5)
        at += n


def test_quality_ranking_orders_held_out_texts(spark):
    rng = random.Random(11)
    texts = {i: " ".join(words(rng, 50)) if i % 3 else "BUY NOW!! " * rng.randint(5, 60) for i in range(120)}
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in docs.withColumn("score", QR.train(docs, labels).score(F.col("text"))).collect()}
    assert min(scores[i] for i in range(80, 120) if i % 3) > max(scores[i] for i in range(80, 120) if not i % 3)


def test_article_text_of_templated_pages(spark):
    # Made-up pages: one host with a plain template, one with marked parts inside the article.
    def first(i):
        return (
            f"<html><head><title>T{i}</title><style>p{{}}</style></head><body><div class='top menu'><a>Home</a></div><!-- <p>no</p> -->"
            f"<div class=content><h1>Title {i}</h1><p>Text&nbsp;&amp; more <b>bold</b>\n {i}<br>next<p>Second {'x' * i}</div>"
            f"<div id='comments'><p>Nice post {i}</p></div><script>var a='</p>{i}';</script><footer>F</footer>"
        )

    second = "<header>Site</header><main><article><header><h1>H</h1></header><p>A</p><aside>see also</aside><form>mail</form><p>B</article></main><p>out"
    rows = [(i, f"http://a.org/{i}", first(i)) for i in range(4)] + [(9, "https://b.org", second), (10, None, None), (11, "x", "no tags")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.main_text for r in PT.main_text(pages).collect()}
    for i in range(4):
        assert got[i] == f"Title {i}\nText & more bold {i} next\nSecond {'x' * i}".strip()
    assert got[9] == "H\nA\nB" and got[10] == "" and got[11] == "no tags"


def test_layout_classes_do_not_hide_the_article():
    # A made-up page.
    page = "<html class='menu'><body class='has-sidebar'><main id='nav'><article class='post comments-open'><p>A</p><div class=share>no</div></article></main></body>"
    assert PT.fill_of_main_slot(page, set(), {}) == "A"
