"""A small, sandboxed template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value; ``{% for x in list %}``, ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% generation %}`` enclose text and end with ``{% end... %}``. Expressions know names, ``a.b`` for fields
of a turn, strings, numbers, ``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and filters (``x | escape``). Nothing
else can be reached from a template. Text inside ``generation`` is what a model is trained to write.
"""

from __future__ import annotations

import re
from collections.abc import Callable

TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|(\w+)|(==|!=|[.|+()]))""")
PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)


def escape(text: str) -> str:
    """Break up every ``<|`` so that no control string is left; ``unescape`` restores the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class Expression:
    """Recursive-descent parser of one expression into nested tuples, with constant parts folded."""

    def __init__(self, source: str) -> None:
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise SyntaxError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[0].strip())
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise SyntaxError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = fold(("or", left, self.both()))
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = fold(("and", left, self.negated()))
        return left

    def negated(self) -> tuple:
        if self.take("not"):
            return fold(("not", self.negated()))
        left = self.sum()
        while operator := self.take("==", "!="):
            left = fold((operator, left, self.sum()))
        return left

    def sum(self) -> tuple:
        left = self.value()
        while self.take("+"):
            left = fold(("+", left, self.value()))
        return left

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise SyntaxError("missing )")
        else:
            if not self.tokens:
                raise SyntaxError("missing value")
            token = self.tokens.pop(0)
            if token[0] in "\"'":
                tree = ("constant", token[1:-1])
            elif token.isdigit():
                tree = ("constant", int(token))
            elif re.fullmatch(r"\w+", token):
                tree = ("name", token)
            else:
                raise SyntaxError(f"unexpected {token!r}")
        while operator := self.take(".", "|"):
            name = self.tokens.pop(0) if self.tokens else ""
            if operator == "|" and name not in FILTERS:
                raise SyntaxError(f"no filter {name!r}")
            tree = fold(("field" if operator == "." else "filter", tree, ("constant", name)))
        return tree


def fold(tree: tuple) -> tuple:
    """The constant that a tree of constants stands for, else the tree."""
    if all(part[0] == "constant" for part in tree[1:]):
        return ("constant", compile_expression(tree)({}))
    return tree


def compile_expression(tree: tuple) -> Callable[[dict], object]:
    """A closure that evaluates a tree with the names it is given; unknown names and fields are empty."""
    kind, *parts = tree
    if kind == "constant":
        return lambda names: parts[0]
    if kind == "name":
        return lambda names: names.get(parts[0], "")
    if kind == "filter":
        inner, apply = compile_expression(parts[0]), FILTERS[parts[1][1]]
        return lambda names: apply(str(inner(names)))
    if kind == "field":
        inner, field = compile_expression(parts[0]), parts[1][1]
        return lambda names: value.get(field, "") if isinstance(value := inner(names), dict) else ""
    a, b = compile_expression(parts[0]), compile_expression(parts[-1])
    return {
        "or": lambda names: a(names) or b(names),
        "and": lambda names: a(names) and b(names),
        "not": lambda names: not a(names),
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "+": lambda names: str(a(names)) + str(b(names)),
    }[kind]


class Output:
    """Text written so far, and the spans of it that lie inside ``generation``."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Step = Callable[[dict, Output], None]


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from names (such as ``messages``) to the formatted text and its generation spans."""
    pieces: list[tuple[str, str]] = []
    at = 0
    for found in PIECE.finditer(source):
        pieces += [("text", source[at : found.start()]), ("value", found[1]) if found[1] is not None else ("tag", found[2].strip())]
        at = found.end()
    pieces.append(("text", source[at:]))
    body, end = _block(pieces, ())
    if end:
        raise SyntaxError(f"unexpected {end!r}")

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(names, out)
        return "".join(out.parts), out.spans

    return render


def _block(pieces: list[tuple[str, str]], ends: tuple[str, ...]) -> tuple[Step, str]:
    """Compile pieces up to one of the tags ``ends``; neighbouring constant texts become one."""
    steps: list[Step | str] = []

    def add(step: Step | str) -> None:
        if isinstance(step, str) and steps and isinstance(steps[-1], str):
            steps[-1] += step
        elif step != "":
            steps.append(step)

    end = ""
    while pieces and not end:
        kind, source = pieces.pop(0)
        word = source.split(" ")[0] if kind == "tag" else ""
        if kind == "text":
            add(source)
        elif kind == "value":
            tree = Expression(source).parse()
            add(str(tree[1]) if tree[0] == "constant" else _writer(compile_expression(tree)))
        elif word in ends:
            end = source
        elif word == "generation":
            add(_generation(_block(pieces, ("endgeneration",))[0]))
        elif word == "if":
            add(_condition(source[2:], pieces))
        elif found := re.fullmatch(r"for (\w+) in (.+)", source):
            add(_loop(found[1], compile_expression(Expression(found[2]).parse()), _block(pieces, ("endfor",))[0]))
        else:
            raise SyntaxError(f"unexpected {source!r}")
    if ends and not end:
        raise SyntaxError(f"missing {ends[-1]}")
    ready = [_writer(lambda names, text=s: text) if isinstance(s, str) else s for s in steps]

    def run(names: dict, out: Output) -> None:
        for step in ready:
            step(names, out)

    return run, end


def _writer(value: Callable[[dict], object]) -> Step:
    return lambda names, out: out.write(str(value(names)))


def _generation(body: Step) -> Step:
    def run(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return run


def _loop(name: str, items: Callable[[dict], object], body: Step) -> Step:
    def run(names: dict, out: Output) -> None:
        for item in items(names) or ():
            body({**names, name: item}, out)

    return run


def _condition(test: str, pieces: list[tuple[str, str]]) -> Step:
    check = compile_expression(Expression(test).parse())
    then, end = _block(pieces, ("elif", "else", "endif"))
    other: Step = lambda names, out: None
    if end.startswith("elif"):
        other = _condition(end[4:], pieces)
    elif end == "else":
        other, _ = _block(pieces, ("endif",))
    return lambda names, out: (then if check(names) else other)(names, out)
