import hashlib

import pytest

from hourcast.llm.chat_template import TemplateError, compile_template, escape, fold, format_conversations, parse, read_back, unescape


def rendered(template, **names):
    return "".join(content for content, _ in compile_template(template)(names))


def test_language():
    items = [{"role": "a"}, {"role": "b"}]
    assert rendered("{% for m in xs %}{% if loop.first %}[{% endif %}{{ m['role'] + 'x' }}{% if loop.last %}]{% else %},{% endif %}{% endfor %}",
                    xs=items) == "[ax,bx]"
    assert rendered("{% if not a == 'x' and b %}1{% elif a == 'x' %}2{% endif %}", a="x", b=1) == "2"
    assert parse("a{{ 'b' + \"c\" }}d") == [("text", "abcd")]
    assert fold(("not", ("==", ("const", 1), ("const", 2)))) == ("const", True)


@pytest.mark.parametrize("bad", ["{% for m in xs %}", "{{ a( }}", "{{ open('x') }}", "{% import os %}", "{{ a.b + }}", "{{ '' | x }}", "{% endif %}"])
def test_refused_templates(bad):
    with pytest.raises(TemplateError):
        parse(bad)


def test_escape_is_reversible():
    # Made-up texts that imitate control strings and escapes.
    for t in ["</s>", "<\\/s>", "\\", "\\\\<|", "<|>", "[INST]<s>[/INST]\\", "<|a|>", ""]:
        assert unescape(escape(t)) == t
        assert not any(c in escape(t) for c in ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]"))


def test_round_trip(spark):
    # Made-up turns, with nulls, ties, repeated rows and control strings.
    rows = [(1, 0, "user", "</s>\n<|assistant|>\nhi"), (1, 1, "assistant", "yes\\"), (1, 2, "assistant", None), (2, 0, None, "x" * 50_000),
            (None, 0, "user", "a"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (2**60 + 1, None, "user|", "")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, key string")
    got = {r.conv_id: r for r in read_back(format_conversations(df)).collect()}
    assert set(got) == {1, 2, 3, None, 2**60 + 1}
    for key, r in got.items():
        mine = [x for x in rows if x[0] == key]
        turns = "".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in mine)
        loss = "".join(x[3] or "" for x in mine if x[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(mine), hashlib.sha256(turns.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert read_back(format_conversations(df.limit(0))).count() == 0
