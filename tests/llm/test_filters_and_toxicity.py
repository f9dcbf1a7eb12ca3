"""The filter audit against plain counting, and toxicity on held-out texts.  All texts are made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from cardmart.llm import filter_audit, text_tries, toxicity

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def test_trie_ends_hold_the_smallest_id():
    rng = random.Random(3)
    trie, least, ends = text_tries.TextTrie(), {}, {}
    for number in rng.sample(range(3000), 3000):
        text = "".join(rng.choice("ab") for _ in range(rng.randint(0, 12))).encode() * rng.choice([1, 1, 40])
        ends.setdefault(text, trie.insert(text, number))
        assert trie.insert(text, number) is ends[text]
        least[text] = min(least.get(text, number), number)
    assert {text: end.least for text, end in ends.items()} == least
    assert len(set(map(id, ends.values()))) == len(ends)


@pytest.mark.parametrize("text, letters", [
    ("", "A"), ("word " * 200, "B"), ("Aa " * 250, "BC"), ("x", "A"), ("a|b", "AD"), ("É" * 10, "A"),
    (" ".join(map(str, range(200))), ""), (" ".join(map(str, range(199))), "A")])
def test_filters_on_one_text(text, letters):
    assert filter_audit.failed_filters(text.encode()) == letters


def test_audit_counts_every_order(spark, monkeypatch):
    """Repeats spread over many ranges, odd rows included."""
    monkeypatch.setattr(text_tries, "TASK_BYTES", 2000)
    rng = random.Random(5)
    texts = ["", None, "Some | text", "word " * 250, " ".join(map(str, range(300))), "same start " * 30 + "a", "same start " * 30 + "b"]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(300)]
    rows += [(None, "no id", "en"), (None, "", "en"), rows[0], rows[250]]
    labels = [(i, i % 2, int(i % 7 == 0)) for i in range(0, 300, 3)] + [(3, None, None), (None, 1, 1)]
    seen = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit_filters(
        spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()}

    least = {}
    for number, text, _ in rows:
        if number is not None:
            least[text or ""] = min(least.get(text or "", number), number)
    marks = {number: (quality, toxic) for number, quality, toxic in labels if quality is not None and number is not None}
    described = []
    for number, text, lang in rows:
        repeats = (text or "") in least and (number is None or number > least[text or ""])
        described.append((lang or "", filter_audit.failed_filters((text or "").encode()) + "E" * repeats,
                          *marks.get(number, (0, 0))))
    expected, shares = {}, {}
    for part in {row[0] for row in described}:
        own = [row[1:] for row in described if row[0] == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                failing = [row for row in own if letter in row[0]]
                removed = [row for row in failing if not set(row[0]) & set(order[:step - 1])]
                expected[part, order, step] = [sum(not set(f) & set(order[:step]) for f, *_ in own), len(removed),
                                               len(failing) - len(removed), sum(len(row[0]) == 1 for row in failing),
                                               sum(row[1] for row in removed), sum(row[2] for row in removed)]
                shares[part, letter] = shares.get((part, letter), 0) + len(removed)
    assert seen == {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_audit_of_an_empty_table(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], LABELS)).isEmpty()


def test_toxic_texts_are_found_with_gaps(spark):
    """The insults are made up for the test; each toxic text has two of six, held-out ones with a letter or dot put in."""
    rng = random.Random(12)
    insults = ["blorkhead", "snivelface", "grubwit", "muckbrain", "dolthorn", "crudling"]
    rows = []
    for i in range(700):
        words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        for insult in rng.sample(insults, 2) if i % 4 == 0 else ():
            if i >= 500:
                cut = rng.randint(2, len(insult) - 2)
                insult = insult[:cut] + rng.choice(".x-") + insult[cut:]
            words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), "en"))
    rows += [(900, None, None), (901, "", "en"), (None, "no id", "en"), (902, "calm words " * 30_000, "en")]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(500)] + [(None, 1, 1), (3, None, None)], LABELS)
    documents = spark.createDataFrame(rows, DOCUMENTS)
    scored = toxicity.score_documents(documents, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    held = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in scored if r["doc_id"] is not None and 500 <= r["doc_id"] < 700]
    assert sum(held) >= 0.95 * len(held)
    assert not any(r["predicted"] for r in scored if r["doc_id"] is None or r["doc_id"] >= 900)
    assert {r["score"] for r in toxicity.score_documents(documents, labels.limit(0)).collect()} == {0.0}
    assert toxicity.score_documents(documents.limit(0), labels).isEmpty()
