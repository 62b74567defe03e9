import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hourcast.llm.personal_data import KINDS, entities, find_personal_data, mask_personal_data, personal_data_report


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_entities(text):
    """The four patterns as they read, tried everywhere."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 14, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 10, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in re.findall("[0-9]", m[0])]
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], ["email", "ip", "card", "phone"].index(s[0])))


PARTS = ["a", "b.c", "@", "x@y.z", ".", "-", "+", " ", "1", "255", "256", "007", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "é", "(", "\n"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_entities_equal_plain_patterns(text):
    assert entities(text) == plain_entities(text)


def test_long_runs_take_linear_time():
    assert entities("a" * 300_000 + "@" + "1" * 3_000) == []


def test_revealing_words(spark):
    # Made-up people and addresses.
    texts = [f"Report {'abcdefgh'[i]} by Zelda from {'pqrstuvw'[i]} office mail zz@example.com today and more" for i in range(8)]
    texts += ["Monday plans", None, "", "Monday is fine", texts[0], "x" * 100_000] + [f"Monday call of{i} zz@example.com ok" for i in range(3)] + ["Monday Monday Monday"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    found = find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "words", "personal_data"]
    rows = {r.doc_id: r for r in mask_personal_data(found).collect()}
    assert len(rows) == len(texts)
    assert "Zelda" not in rows[0].text and "<email>" in rows[0].text and rows[0].text == rows[12].text
    assert rows[8].text == "Monday plans" and rows[9].text is None and rows[10].text == "" and rows[13].text == "x" * 100_000
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_that_only_occur_with_an_entity(spark):
    # Made-up people and addresses. The user name also stands in the address; the surname is in the greeting, far from the address, too.
    texts = [f"note {c} mk4711 mk4711@example.com end {c}" for c in "abcdef"]
    texts += [f"Dear Quill {'so much for today ' * 9} {c} Quill quill@example.com yours {c}" for c in "abcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in mask_personal_data(find_personal_data(docs)).collect()]
    assert len(masked) == len(texts) and not any("mk4711" in t or "Quill" in t for t in masked)


def test_report_equals_plain_patterns(spark, data_root):
    docs = {(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    expected = sorted((i, *(sum(k == kind for k, *_ in found) for kind in KINDS), hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest())
                      for i, text in docs for found in [plain_entities(text or "")])
    rows = personal_data_report(spark, f"{data_root}/odd").distinct().collect()
    assert sorted(tuple(r)[:6] for r in rows) == expected
    assert sum(r.n_email for r in rows) > 5
