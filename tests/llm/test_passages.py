"""Repeated passages against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from tickerpulse.llm import repeated_passages as RP

MARKS = ".,;:!?\n。，！؟"


def plain_spans(texts: dict[int, str], min_words: int) -> set[tuple]:
    """(id, start, end, words): runs of units that an earlier place has too, one document after the other."""
    seen, out = set(), set()
    for i in sorted(texts):
        run: list[tuple[int, int, int]] = []

        def close():
            if run and sum(r[2] for r in run) >= min_words:
                out.add((i, run[0][0], run[-1][1], sum(r[2] for r in run)))
            run.clear()

        for unit in re.finditer(f"[^{MARKS}]*[{MARKS}]|[^{MARKS}]+$", texts[i]):
            key = "".join(c for c in unit[0].lower() if c.isalnum())
            if not key:
                continue
            start = unit.start() + len(unit[0]) - len(unit[0].lstrip(" \n"))
            # A word belongs to the unit in which it begins.
            begins = sum(1 for w in re.finditer(r"[^ \n]+", texts[i]) if unit.start() <= w.start() < unit.end())
            words = begins + len(re.findall("[一-鿿]", unit[0])) // 2
            if key in seen:
                run.append((start, unit.end(), words))
            else:
                close()
                seen.add(key)
        close()
    return out


def found_spans(spark, texts: dict[int, str], min_words: int) -> set[tuple]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {(r.doc_id, r.start, r.end, r.words) for r in RP.repeated_spans(docs, min_words=min_words).collect()}


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    letters = "abcdefgéü"
    clauses = [" ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    clauses += ["".join(rng.choice("水火山石田土木金月日") for _ in range(rng.randint(2, 12))) for _ in range(30)]
    texts = {i: "".join(rng.choice(clauses) + rng.choice([". ", ", ", "! ", "\n", "。", "，", "؟ "]) for _ in range(rng.randint(0, 20))) for i in range(60)}
    want = plain_spans(texts, 12)
    assert len(want) > 30 and found_spans(spark, texts, 12) == want


def test_copies_in_scripts_without_blanks_are_found(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choice("水火山石田土木金月日人口手足") for _ in range(20)) for _ in range(15)]
    text = "\n".join(lines)
    assert found_spans(spark, {1: text, 2: text}, RP.MIN_WORDS) == {(2, 0, len(text), 165)}


def test_passage_without_marks_inside_other_words_is_found(spark):
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))

    found = 0
    for _ in range(5):
        passage = words(80)
        texts = {1: f"{words(40)} {passage} {words(40)}", 2: f"{words(15)} {passage}, {words(3)}", 3: words(150)}
        spans = found_spans(spark, texts, RP.MIN_WORDS)
        assert {s[0] for s in spans} <= {2}
        at = texts[2].index(passage)
        assert all(at <= start and end <= at + len(passage) + 1 for _, start, end, _ in spans)
        found += sum(end - start for _, start, end, _ in spans) / len(passage)
    # Cuts stand about every eight words, so some eight of the 80 stay at either end.
    assert found / 5 > 0.7
