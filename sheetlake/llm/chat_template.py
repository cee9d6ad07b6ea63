"""Chat formatting with a small sandboxed template language.

A template is parsed into a syntax tree, constant parts are folded, and the rest becomes Python
closures; a template can read the values it is given and nothing else.  It knows ``{{ value }}``,
``{% for x in values %}``, ``{% if %}/{% elif %}/{% else %}`` and ``{% generation %}``, which marks
the text that a model is to learn.  Values are names, members (``turn.role``), strings, ``+``,
``==``, ``!=``, ``and``, ``or``, ``not``, parentheses, and filters: ``trim``, ``lower``, ``upper``, ``escape``.

``escape`` changes a text only where it holds one of the template's control strings, so that it can't
be taken for one: a backslash goes in after the control string's first character, one more than are
there already.  ``unescape`` takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import ship_package
from sheetlake.sources.tables import read_table

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
#: Each turn is its role between [INST] and [/INST], its text, and </s>; only assistants are learned.
CHAT_TEMPLATE = (
    "{% for turn in turns %}[INST]{{ turn.role | escape }}[/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}"
    "</s>{% endfor %}"
)
#: A conversation's formatted text goes on in a further row after so many characters.
PART_CHARS = 4 << 20

_PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+().|]))")
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template's text breaks a rule of the language."""


class Expression:
    """Parses one expression into a tree of tuples whose first item names the kind of node."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        while source[at:].strip():
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:].strip()!r}")
            self.tokens.append(match[0].strip())
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and (not wanted or self.tokens[0] in wanted) else None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = ("and", left, self.negated())
        return left

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.joined()
        sign = self.take("==", "!=")
        return (sign, left, self.joined()) if sign else left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.take("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.single()
        while self.take("|"):
            value = ("filter", self.take() or "", value)
        return value

    def single(self) -> tuple:
        token = self.take()
        if token == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis isn't closed")
        elif token and token[0] in "'\"":
            value = ("constant", token[1:-1])
        elif token and (token[0].isalpha() or token[0] == "_"):
            value = ("name", token)
        else:
            raise TemplateError(f"a value is missing before {token!r}")
        while self.take("."):
            value = ("member", value, self.take() or "")
        return value


class Template:
    """A compiled template; ``pieces`` renders it bit by bit and never holds the whole text."""

    def __init__(self, source: str, controls: tuple[str, ...] = CONTROLS):
        rests: dict[str, list[str]] = {}
        for control in controls:
            rests.setdefault(control[0], []).append(re.escape(control[1:]))
        if any(first in control[1:] for first in rests for control in controls):
            raise TemplateError("a control string's first character must not occur later in one")
        self.control = re.compile("|".join(rf"(?<={re.escape(c)})(?=\\*(?:{'|'.join(r)}))" for c, r in rests.items()))
        self.escaped = re.compile("|".join(rf"(?<={re.escape(c)})\\(?=\\*(?:{'|'.join(r)}))" for c, r in rests.items()))
        self.filters: dict[str, Callable[[str], str]] = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "escape": self.escape}
        parts = _PIECE.split(source)
        # Text, then the inside of {{ }} or of {% %}, in turn.
        self.parts = [("text", parts[0])]
        for value, tag, text in zip(parts[1::3], parts[2::3], parts[3::3]):
            self.parts += [("value", value) if tag is None else ("tag", tag.strip()), ("text", text)]
        self.parts.reverse()
        body, end = self._block(())
        self._run = self._compile_block(body)

    def escape(self, text: str) -> str:
        return self.control.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)

    def pieces(self, **values) -> Iterator[Piece]:
        """The formatted text in pieces, each with whether it is to be learned."""
        return self._run(values, False)

    # Syntax tree.

    def _block(self, ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        body: list[tuple] = []
        while self.parts:
            kind, source = self.parts.pop()
            word = source.split(None, 1)[0] if kind == "tag" and source else ""
            if kind == "text":
                body.append(("output", ("constant", source)))
            elif kind == "value":
                body.append(("output", self._fold(Expression(source).parse())))
            elif word in ends:
                return self._merge(body), source
            elif word == "for":
                match = re.fullmatch(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", source, re.S)
                if not match:
                    raise TemplateError(f"not understood: {source!r}")
                body.append(("for", match[1], Expression(match[2]).parse(), self._block(("endfor",))[0]))
            elif word == "if":
                body.append(self._choice(source[2:]))
            elif word == "generation":
                body.append(("generation", self._block(("endgeneration",))[0]))
            else:
                raise TemplateError(f"not understood: {source!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return self._merge(body), ""

    def _choice(self, condition: str) -> tuple:
        test = self._fold(Expression(condition).parse())
        body, end = self._block(("elif", "else", "endif"))
        if end.startswith("elif"):
            return ("if", test, body, [self._choice(end[4:])])
        return ("if", test, body, self._block(("endif",))[0] if end == "else" else [])

    def _fold(self, tree: tuple) -> tuple:
        """Replace every part that only depends on constants by its value."""
        if tree[0] in ("constant", "name"):
            return tree
        tree = tuple(self._fold(x) if isinstance(x, tuple) else x for x in tree)
        inner = [x for x in tree[1:] if isinstance(x, tuple)]
        return ("constant", self._compile(tree)({})) if all(x[0] == "constant" for x in inner) else tree

    def _merge(self, body: list[tuple]) -> list[tuple]:
        """Join neighbouring constants, drop empty ones, and settle choices with a constant test."""
        out: list[tuple] = []
        for node in body:
            if node[0] == "if" and node[1][0] == "constant":
                out += node[2] if node[1][1] else node[3]
            elif node[0] == "output" and node[1][0] == "constant" and out and out[-1][0] == "output" and out[-1][1][0] == "constant":
                out[-1] = ("output", ("constant", out[-1][1][1] + _text(node[1][1])))
            elif node != ("output", ("constant", "")):
                out.append(node)
        return out

    # Closures.

    def _compile(self, tree: tuple) -> Callable[[dict], object]:
        kind = tree[0]
        if kind == "constant":
            return lambda values, x=tree[1]: x
        if kind == "name":
            return lambda values, name=tree[1]: values.get(name)
        if kind == "filter":
            if tree[1] not in self.filters:
                raise TemplateError(f"no filter {tree[1]!r}")
            change, inner = self.filters[tree[1]], self._compile(tree[2])
            return lambda values: change(_text(inner(values)))
        left = self._compile(tree[1])
        if kind == "member":
            return lambda values, name=tree[2]: x.get(name) if isinstance(x := left(values), dict) else None
        if kind == "not":
            return lambda values: not left(values)
        right = self._compile(tree[2])
        return {
            "or": lambda values: left(values) or right(values),
            "and": lambda values: left(values) and right(values),
            "==": lambda values: left(values) == right(values),
            "!=": lambda values: left(values) != right(values),
            "+": lambda values: _text(left(values)) + _text(right(values)),
        }[kind]

    def _compile_block(self, body: list[tuple]) -> Callable[[dict, bool], Iterator[Piece]]:
        steps = [self._compile_step(node) for node in body]

        def run(values: dict, learned: bool) -> Iterator[Piece]:
            for step in steps:
                yield from step(values, learned)

        return run

    def _compile_step(self, node: tuple) -> Callable[[dict, bool], Iterable[Piece]]:
        if node[0] == "output":
            value = self._compile(node[1])
            return lambda values, learned: ((_text(value(values)), learned),)
        if node[0] == "generation":
            inner = self._compile_block(node[1])
            return lambda values, learned: inner(values, True)
        if node[0] == "if":
            test, yes, no = self._compile(node[1]), self._compile_block(node[2]), self._compile_block(node[3])
            return lambda values, learned: (yes if test(values) else no)(values, learned)
        name, items, inner = node[1], self._compile(node[2]), self._compile_block(node[3])

        def loop(values: dict, learned: bool) -> Iterator[Piece]:
            for item in items(values) or ():
                yield from inner({**values, name: item}, learned)

        return loop


def _text(value: object) -> str:
    return "" if value is None else str(value)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text): ``conv_id, part, text, learned_from, learned_to``.

    One row per conversation; ``learned_from`` and ``learned_to`` list where the learned stretches of
    the text start and end.  Turns go by turn number, then role and text, missing ones first;
    repeated rows are turns of their own, and a missing role or text is an empty one.  A very long
    conversation goes on in further parts, so that no task holds more than ``part_chars`` and one
    piece of it.  Rows without a conv_id make one conversation.  The rows of a conversation stand
    together, in order of their parts.
    """
    compiled = Template(template)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for pdf in batches for row in pdf.astype({"conv_id": "Int64"}).astype(object).where(pdf.notna(), None).itertuples(index=False))
        out: list[tuple] = []
        held = 0
        for conv_id, turns_of in groupby(rows, key=lambda row: row.conv_id):
            part, texts, size, starts, ends = 0, [], 0, [], []
            for text, learned in compiled.pieces(turns=({"role": r.role or "", "text": r.text or ""} for r in turns_of)):
                if learned and text:
                    starts.append(size)
                    ends.append(size + len(text))
                texts.append(text)
                size += len(text)
                if size >= part_chars:
                    yield _formatted([(conv_id, part, "".join(texts), starts, ends)], out)
                    part, texts, size, starts, ends, held = part + 1, [], 0, [], [], 0
            out.append((conv_id, part, "".join(texts), starts, ends))
            held += size
            if held >= part_chars:
                yield _formatted([], out)
                held = 0
        yield _formatted([], out)

    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    return ordered.mapInPandas(run, "conv_id long, part int, text string, learned_from array<long>, learned_to array<long>")


def _formatted(more: list[tuple], waiting: list[tuple]) -> pd.DataFrame:
    """The waiting rows and ``more`` as a frame; nothing waits afterwards."""
    rows = [*waiting, *more]
    waiting.clear()
    return pd.DataFrame(rows, columns=["conv_id", "part", "text", "learned_from", "learned_to"]).astype({"conv_id": "Int64", "part": "int32"})


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover the turns from texts that ``CHAT_TEMPLATE`` formatted, as digests.

    ``conv_id, n_turns, turns_sha256`` (of role, line feed, text, line feed for each turn),
    ``loss_chars, loss_sha256`` (of all learned text, unescaped), ``formatted_chars``.
    """
    compiled = Template(CHAT_TEMPLATE)
    turn = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.S)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (row for pdf in batches for row in pdf.astype({"conv_id": "Int64"}).itertuples(index=False))
        rows = []
        for conv_id, parts_of in groupby(parts, key=lambda row: None if pd.isna(row.conv_id) else row.conv_id):
            turns, learned, n_turns, loss_chars, chars, rest = sha256(), sha256(), 0, 0, 0, ""
            for part in parts_of:
                chars += len(part.text)
                for start, end in zip(part.learned_from, part.learned_to):
                    said = compiled.unescape(part.text[start:end])
                    loss_chars += len(said)
                    learned.update(said.encode("utf-8", "replace"))
                text, done = rest + part.text, 0
                for match in turn.finditer(text):
                    turns.update("".join(compiled.unescape(x) + "\n" for x in match.groups()).encode("utf-8", "replace"))
                    n_turns, done = n_turns + 1, match.end()
                rest = text[done:]
            rows.append((conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def conversation_turns(spark: SparkSession, root: str) -> DataFrame:
    """The conversations table below ``root``, with the package available to its Python workers."""
    ship_package(spark)
    return read_table(spark, root, "conversations")
