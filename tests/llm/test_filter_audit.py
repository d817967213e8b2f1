"""What document filters remove in every order, against a version that applies each order to each document."""

import itertools
import random
import re

import numpy as np

from courtside.llm.filter_audit import failed_filters, filter_interactions, positional_popcount

SCHEMA = "doc_id long, text string, lang string, kept string, same int, part string"
LABELS = "doc_id long, quality int, toxic int, good string"


def failures(rows):
    """The failed filters of each row (doc_id, text, lang), as letters."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append(
            "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))
            + "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * any((t or "") == text and i < doc_id for i, t, _ in rows)
        )
    return out


def by_hand(rows, labels):
    good, toxic = ({i for i, *l in labels if l[k] == 1} for k in (0, 1))
    failed = failures(rows)
    found = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, failed) if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == letter for _, f in own),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                ]
        for (p, order, step), values in found.items():
            if p == part:
                values.append(shapley[order[step - 1]])
    return {k: tuple(v) for k, v in found.items()}


def made_up_rows():
    """Texts made up so that every filter has documents that fail it alone and with others."""
    r = random.Random(5)
    texts = [None, "", "   ", "ÄÖ Ü", "x" * 30_000]
    for _ in range(120):
        words = [r.choice(["word", "Word", "WORD", "más", "a|b", str(r.random())]) if r.random() < 0.5 else f"w{r.randint(0, 10**6)}" for _ in range(r.choice([5, 199, 200, 400]))]
        texts.append(r.choice([" ", "\n", "  "]).join(words))
    texts += r.choices(texts, k=80)
    return [(i * 3 - 50, t, r.choice(["en", "es", "", None])) for i, t in enumerate(texts)]


def test_every_order_and_step(spark):
    rows = made_up_rows()
    labels = [(i, random.Random(i).choice([0, 1, None]), random.Random(-i).choice([0, 1, None])) for i, _, _ in rows[::2]]
    labels += [labels[0], (10**9, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame([(*row, "clash", 1, "clash") for row in rows], SCHEMA).repartition(5)
    got = filter_interactions(docs, spark.createDataFrame([(*row, "clash") for row in labels], LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == by_hand(rows, labels)
    assert len(got) == 600 * 3


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)
    assert filter_interactions(docs, labels).count() == 0
    one = filter_interactions(spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA), labels).where("filter_order = 'BACDE'").orderBy("step").collect()
    assert [(r.part, r.kept, r.removed, r.unique_fails) for r in one[:2]] == [("", 1, 0, 0), ("", 0, 1, 1)]


def test_popcount_and_single_text_filters():
    import pyarrow as pa

    for n in (0, 1, 2, 3, 100, 4099):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int(((words >> k) & 1).sum()) for k in range(32)]
    rows = made_up_rows()
    got = failed_filters(pa.array([t for _, t, _ in rows], type=pa.string()))
    assert ["".join(c for k, c in enumerate("ABCD") if f >> k & 1) for f in got] == [f.replace("E", "") for f in failures(rows)]
