"""Personal data in made-up texts: patterns against plain expressions, and what the model adds."""

import hashlib
import random
import re

import pytest

from zonewarden.llm import personal_data as pd
from zonewarden.llm.labelled_contacts import NOTES, filled

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD, PHONE = r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"


def _check_digit(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(CARD, text) if 14 <= len(digits(m)) <= 19 and _check_digit(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(PHONE, text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    for _ in range(20000):
        text = "".join(rng.choice(rng.choice(["0123456789", "a@.", "+( )-.%", "1 25.", "@@a..é "])) for _ in range(rng.randrange(60)))
        assert pd.pattern_spans(text) == _plain(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "1 ", "."])
def test_long_texts_take_no_longer_than_their_length(unit):
    pd.pattern_spans(unit * 400_000)


def test_notes_that_the_model_never_saw():
    right = words = 0
    for left_out in range(5):
        model = pd.fit([note for i, note in enumerate(NOTES) if i % 5 != left_out])
        rng = random.Random(7)
        for text, marked in (filled(note, rng) for note in NOTES[left_out::5] for _ in range(4)):
            document = pd.marks(text, pd.pattern_spans(text))
            single, _ = pd.beliefs(pd._graph([document], model.feature), model)
            for (start, end), label in zip(document.spans, single.argmax(1)):
                true = next((pd.KINDS.index(k) + 1 for k, a, b in marked if a < end and start < b), 0)
                right, words = right + (label == true), words + 1
    assert right / words >= 0.9


def _found(text):
    return [(pd.KINDS[k], text[a:b], sure) for a, k, b, sure in next(pd.find([text], pd.default_model()))]


def test_a_number_found_once_is_found_where_it_stands_alone():
    alone = "they wrote 471-3920 down twice"
    assert _found(alone) == []
    assert _found(f"Her phone is 471-3920. {'Nothing else to say here. ' * 50} {alone}, and once as 4713920!") == [
        ("phone", "471-3920", False), ("phone", "471-3920", False), ("phone", "4713920", False)]


def test_clean_numbers_stay():
    assert _found('In 1998, 250 people paid $ 19.99 on 2024-05-17 at 12:30 for version 2.4.1. token = "a8b540ef2c226668" 4952935900253053') == []


def test_summary_of_documents(spark, tmp_path):
    texts = ["é😀 a.b@c.example, +1 (441) 555-3597 and 10.0.0.1", None, "", "nothing", "4111 1111 1111 1111 or 300.1.1.1", "call 030 1234567 now"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y"), (None, texts[0], "y")]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(str(tmp_path / "documents.parquet"))
    joined = lambda spans: ",".join(f"{pd.KINDS[k]}:{a}:{b}" for a, k, b in spans)
    expected = []
    for doc_id, text, _ in rows:
        base = _plain(text or "")
        counts = [sum(k == i for _, k, _ in base) for i in range(4)]
        everything = joined(base) if doc_id != 5 else "phone:5:16"
        expected.append((doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), everything))
    got = [tuple(r) for r in pd.document_personal_data(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
