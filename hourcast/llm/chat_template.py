"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` outputs and the tags ``{% for m in messages %}``,
``{% if %}``/``{% elif %}``/``{% else %}``/``{% endif %}``, ``{% endfor %}`` and
``{% generation %}``/``{% endgeneration %}``. Expressions know strings, numbers, names, fields
(``m.role`` or ``m['role']``), ``+``, ``==``, ``!=``, ``and``, ``or``, ``not``, brackets and
``loop.first``, ``loop.last`` and ``loop.index0``. Nothing else can be called or reached, so a
template cannot touch the program around it.

The template is parsed into a syntax tree, constant parts are folded, and each node becomes a
Python closure. Text that comes from a message is escaped, so that no message can imitate a
control string; ``unescape`` restores it. What stands between the generation tags is marked for
the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"
INSTRUCTION_TEMPLATE = (
    "{% for m in messages %}"
    "{% if m.role == 'assistant' %}<|assistant|>\n{% generation %}{{ m.text }}{% endgeneration %}</s>\n"
    "{% else %}{{ '<|' + m.role + '|>' }}\n{{ m.text }}</s>\n{% endif %}"
    "{% endfor %}")
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORDS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+.()\[\]]))""")


class TemplateError(ValueError):
    """A template that the language does not allow."""


def escape(text: str, controls: tuple[str, ...] = CONTROL_STRINGS) -> str:
    """``text`` with an escape sign inside each control string and before each escape sign."""
    text = text.replace(ESCAPE, ESCAPE + ESCAPE)
    for c in controls:
        text = text.replace(c, c[0] + ESCAPE + c[1:])
    return text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


# Expressions: nested tuples, ("const", value) | ("name", n) | ("field", x, n) | (operator, x, y) | ("not", x)

class _Expression:
    def __init__(self, source: str):
        self.words, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (m := _WORDS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append(next((kind, w) for kind, w in zip(("text", "number", "name", "sign"), m.groups()) if w is not None))
            at = m.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.words) and self.words[self.at][0] in ("name", "sign") and self.words[self.at][1] in wanted:
            self.at += 1
            return self.words[self.at - 1][1]
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"expected {sign!r}")

    def whole(self) -> tuple:
        tree = self.level(0)
        if self.at < len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at][1]!r}")
        return tree

    def level(self, depth: int) -> tuple:
        """Binary operators from the loosest to the tightest."""
        operators = (("or",), ("and",), ("==", "!="), ("+",))
        if depth == len(operators):
            return self.single()
        if depth == 2 and self.take("not"):
            return ("not", self.level(2))
        tree = self.level(depth + 1)
        while sign := self.take(*operators[depth]):
            tree = (sign, tree, self.level(depth + 1))
        return tree

    def single(self) -> tuple:
        if self.take("("):
            tree = self.level(0)
            self.need(")")
        else:
            if self.at >= len(self.words):
                raise TemplateError("an expression ends too early")
            kind, word = self.words[self.at]
            self.at += 1
            if kind == "sign":
                raise TemplateError(f"unexpected {word!r}")
            tree = (("name", word) if kind == "name" else ("const", int(word)) if kind == "number" else
                    ("const", re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), word[1:-1], flags=re.S)))
        while sign := self.take(".", "["):
            kind, word = self.words[self.at] if self.at < len(self.words) else ("", "")
            self.at += 1
            if kind != ("name" if sign == "." else "text"):
                raise TemplateError("a field needs a name")
            tree = ("field", tree, word if sign == "." else word[1:-1])
            if sign == "[":
                self.need("]")
        return tree


_BINARY: dict[str, Callable] = {"+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b,
                                "and": lambda a, b: a and b, "or": lambda a, b: a or b}


def fold(tree: tuple) -> tuple:
    """The tree with operators on constants replaced by their value."""
    if tree[0] in _BINARY:
        left, right = fold(tree[1]), fold(tree[2])
        if left[0] == right[0] == "const":
            return ("const", _BINARY[tree[0]](left[1], right[1]))
        return (tree[0], left, right)
    if tree[0] == "not":
        inner = fold(tree[1])
        return ("const", not inner[1]) if inner[0] == "const" else ("not", inner)
    return tree


def _value(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "const":
        return lambda names: tree[1]
    if kind == "name":
        return lambda names: names[tree[1]]
    if kind == "field":
        of, field = _value(tree[1]), tree[2]
        return lambda names: of(names)[field]
    if kind == "not":
        inner = _value(tree[1])
        return lambda names: not inner(names)
    left, right = _value(tree[1]), _value(tree[2])
    if kind == "and":
        return lambda names: left(names) and right(names)
    if kind == "or":
        return lambda names: left(names) or right(names)
    return lambda names: _BINARY[kind](left(names), right(names))


# Statements: ("text", s) | ("out", tree) | ("if", [(tree, body)]) | ("for", name, tree, body) | ("generation", body)

def parse(template: str) -> list[tuple]:
    """The template's statements, constants folded and neighbouring texts joined."""
    root: list[tuple] = []
    open_tags: list[tuple[str, list]] = [("", root)]

    def add(node: tuple) -> None:
        body = open_tags[-1][1]
        if node[0] == "text" and body and body[-1][0] == "text":
            body[-1] = ("text", body[-1][1] + node[1])
        elif node != ("text", ""):
            body.append(node)

    at = 0
    for m in _TAGS.finditer(template):
        add(("text", template[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            tree = fold(_Expression(m[1]).whole())
            add(("text", str(tree[1])) if tree[0] == "const" else ("out", tree))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for":
            if not (loop := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
                raise TemplateError("a for tag needs 'name in list'")
            body: list[tuple] = []
            add(("for", loop[1], fold(_Expression(loop[2]).whole()), body))
            open_tags.append(("for", body))
        elif word == "generation":
            add(("generation", body := []))
            open_tags.append(("generation", body))
        elif word == "if":
            branches = [(fold(_Expression(rest).whole()), [])]
            add(("if", branches))
            open_tags.append(("if", branches[0][1]))
        elif word in ("elif", "else") and open_tags[-1][0] == "if":
            open_tags.pop()
            branches = open_tags[-1][1][-1][1]
            branches.append((fold(_Expression(rest).whole()) if word == "elif" else ("const", True), []))
            open_tags.append(("if", branches[-1][1]))
        elif word in ("endfor", "endif", "endgeneration") and open_tags[-1][0] == word[3:]:
            open_tags.pop()
        else:
            raise TemplateError(f"unexpected tag {word!r}")
    add(("text", template[at:]))
    if len(open_tags) > 1:
        raise TemplateError(f"tag {open_tags[-1][0]!r} is not closed")
    return root


Piece = tuple[str, bool]


def compile_template(template: str) -> Callable[[dict], Iterator[Piece]]:
    """A function from the template's names to its output pieces, each with its loss mark."""
    def body(statements: list[tuple], marked: bool) -> Callable[[dict], Iterator[Piece]]:
        steps = [step(s, marked) for s in statements]

        def run(names: dict) -> Iterator[Piece]:
            for s in steps:
                yield from s(names)
        return run

    def step(node: tuple, marked: bool) -> Callable[[dict], Iterator[Piece]]:
        kind = node[0]
        if kind == "text":
            piece = ((node[1], marked),)
            return lambda names: piece
        if kind == "out":
            value = _value(node[1])
            return lambda names: ((str(value(names)), marked),)
        if kind == "generation":
            return body(node[1], True)
        if kind == "if":
            branches = [(_value(tree), body(inner, marked)) for tree, inner in node[1]]
            return lambda names: next((run(names) for test, run in branches if test(names)), ())
        name, items, inner = node[1], _value(node[2]), body(node[3], marked)

        def loop(names: dict) -> Iterator[Piece]:
            following = iter(items(names))
            item, index = next(following, None), 0
            while item is not None:
                after = next(following, None)
                yield from inner(names | {name: item, "loop": {"first": not index, "last": after is None, "index0": index}})
                item, index = after, index + 1
        return loop

    return body(parse(template), False)


def _groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[str | None, Iterator[tuple]]]:
    """Consecutive rows with one value in the first column, one row in memory at a time."""
    rows = (row for batch in batches for row in batch[columns].itertuples(index=False, name=None))
    ahead = next(rows, None)

    def members(key: str | None) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == key:
            now, ahead = ahead, next(rows, None)
            yield now[1:]

    while ahead is not None:
        key, group = ahead[0], members(ahead[0])
        yield key, group
        for _ in group:
            pass


def _batched(rows: Iterator[tuple], columns: list[str], most_chars: int = 4_000_000, most_rows: int = 20_000) -> Iterator[pd.DataFrame]:
    out, size = [], 0
    for row in rows:
        out.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if size > most_chars or len(out) >= most_rows:
            yield pd.DataFrame(out, columns=columns)
            out, size = [], 0
    yield pd.DataFrame(out, columns=columns)


def format_conversations(conversations: DataFrame, template: str = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per output piece: ``conv_id, piece`` (from 0), ``content`` and ``in_loss``.

    Turns follow ``turn``; ties follow role, then text. Repeated rows stay, null roles and texts
    count as empty, and rows without ``conv_id`` form one conversation. Pieces are written as
    they are rendered, so a conversation of any length needs the memory of a few turns."""
    render, columns = compile_template(template), ["conv_id", "piece", "content", "in_loss"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _batched(((key, i, content, in_loss)
                             for key, turns in _groups(batches, ["key", "role", "text"])
                             for i, (content, in_loss) in enumerate(render(
                                 {"messages": ({"role": escape(r or ""), "text": escape(t or "")} for r, t in turns)}))), columns)

    rows = (conversations.select(F.col("conv_id").cast("string").alias("key"), "turn", "role", "text")
            .repartition("key").sortWithinPartitions("key", "turn", "role", "text"))
    return rows.mapInPandas(run, "conv_id string, piece long, content string, in_loss boolean").withColumn(
        "conv_id", F.col("conv_id").cast("long"))


_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.S)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of conversations as read from the pieces that ``INSTRUCTION_TEMPLATE`` gave.

    ``conv_id, n_turns``, ``turns_sha256`` (of role, newline, text, newline per turn),
    ``loss_chars`` and ``loss_sha256`` (of the text marked for the loss) and ``formatted_chars``."""
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(pieces: Iterator[tuple]) -> tuple:
        turns, loss, rest = hashlib.sha256(), hashlib.sha256(), ""
        n_turns = loss_chars = chars = 0
        for content, in_loss in pieces:
            rest += content
            chars += len(content)
            if in_loss:
                text = unescape(content)
                loss_chars += len(text)
                loss.update(text.encode())
            while m := _TURN.match(rest):
                n_turns += 1
                turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode())
                rest = rest[m.end():]
        if rest:
            raise ValueError("a formatted conversation does not end with a whole turn")
        return n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _batched(((key, *digest(pieces)) for key, pieces in _groups(batches, ["key", "content", "in_loss"])), columns)

    rows = (formatted.select(F.col("conv_id").cast("string").alias("key"), "piece", "content", "in_loss")
            .repartition("key").sortWithinPartitions("key", "piece"))
    return rows.mapInPandas(run, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                 "formatted_chars long").withColumn("conv_id", F.col("conv_id").cast("long"))
