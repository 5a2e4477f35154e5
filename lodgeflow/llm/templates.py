"""A small sandboxed template language for chat formats.

`{{ value }}` prints, `{% if %}`, `{% elif %}`, `{% else %}`, `{% endif %}` choose,
`{% for x in xs %}`, `{% endfor %}` repeat, `{% set x = value %}` names, and
`{% generation %}`, `{% endgeneration %}` mark what a model is to learn to write.
Values are strings, whole numbers, `true`, `false`, `none`, names, `x.key`,
`x[key]`, `+`, comparisons, `in`, `and`, `or`, `not` and `value | filter`. A
template reads only what it is given: keys of mappings, items of lists and the
filters passed in, never attributes or functions of Python objects. A dash next
to a delimiter, as in `{%- if x -%}`, removes the blanks on that side.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

PARTS = re.compile(r"\{([%{])(-?)((?:'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|[^'\"])*?)(-?)([%}])\}", re.S)
TOKENS = re.compile(r"\s*(?:(\d+)|('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|([A-Za-z_]\w*)|(==|!=|<=|>=|[-<>+|.()\[\],=]))", re.S)
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
COMPARISONS = {"==": operator.eq, "!=": operator.ne, "<": operator.lt, ">": operator.gt, "<=": operator.le, ">=": operator.ge}
CONSTANTS = {"true": True, "false": False, "none": None, "True": True, "False": False, "None": None}


class TemplateError(ValueError):
    """A template that cannot be read, or a value that it may not use."""


@dataclass
class Const:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Apply:
    """A function of other expressions; pure, so it folds when all of them are constant."""

    function: Callable
    arguments: list


@dataclass
class Choice:
    """`and` and `or`, which may leave the second value unread."""

    first: Any
    second: Any
    stop_at: bool


@dataclass
class Text:
    text: str


@dataclass
class Print:
    value: Any


@dataclass
class If:
    branches: list  # of (condition, body)


@dataclass
class For:
    name: str
    items: Any
    body: list


@dataclass
class Set:
    name: str
    value: Any


@dataclass
class Generation:
    body: list


@dataclass
class Output:
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _item(value: Any, key: Any) -> Any:
    if isinstance(value, Mapping):
        return value.get(key)
    if isinstance(value, (list, tuple, str)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    raise TemplateError(f"no key {key!r} in a {type(value).__name__}")


def _printed(value: Any) -> str:
    if value is None:
        return ""
    if isinstance(value, (str, int)):
        return str(value)
    raise TemplateError(f"a {type(value).__name__} can't be printed")


def _truth(node: Any) -> bool | None:
    """The truth of a constant, None for anything else."""
    return bool(node.value) if isinstance(node, Const) else None


def _apply(function: Callable, *arguments: Any) -> Any:
    if all(isinstance(a, Const) for a in arguments):
        return Const(function(*(a.value for a in arguments)))
    return Apply(function, list(arguments))


class _Expression:
    """Recursive descent over the tokens of one expression, folding constants as it goes."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.tokens: list[tuple[str, str]] = []
        self.filters = filters
        at = 0
        source = source.rstrip()
        while at < len(source):
            m = TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((("number", "string", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *texts: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "string" and self.tokens[self.at][1] in texts:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, text: str) -> None:
        if not self.take(text):
            raise TemplateError(f"{text!r} is missing")

    def name(self) -> str:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == "name":
            self.at += 1
            return self.tokens[self.at - 1][1]
        raise TemplateError("a name is missing")

    def whole(self) -> Any:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Any:
        node = self.both()
        while self.take("or"):
            node = self.choice(node, self.both(), True)
        return node

    def both(self) -> Any:
        node = self.negated()
        while self.take("and"):
            node = self.choice(node, self.negated(), False)
        return node

    def choice(self, first: Any, second: Any, stop_at: bool) -> Any:
        known = _truth(first)
        return Choice(first, second, stop_at) if known is None else first if known == stop_at else second

    def negated(self) -> Any:
        return _apply(operator.not_, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Any:
        node = self.summed()
        while True:
            if sign := self.take(*COMPARISONS):
                node = _apply(COMPARISONS[sign], node, self.summed())
            elif self.take("in"):
                node = _apply(lambda x, many: x in many, node, self.summed())
            else:
                return node

    def summed(self) -> Any:
        node = self.filtered()
        while sign := self.take("+", "-"):
            node = _apply(operator.add if sign == "+" else operator.sub, node, self.filtered())
        return node

    def filtered(self) -> Any:
        node = self.read()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            node = _apply(self.filters[name], node)
        return node

    def read(self) -> Any:
        node = self.single()
        while sign := self.take(".", "["):
            if sign == ".":
                node = _apply(_item, node, Const(self.name()))
            else:
                node = _apply(_item, node, self.either())
                self.need("]")
        return node

    def single(self) -> Any:
        if self.take("("):
            node = self.either()
            self.need(")")
            return node
        if self.at == len(self.tokens):
            raise TemplateError("a value is missing")
        kind, text = self.tokens[self.at]
        self.at += 1
        if kind == "number":
            return Const(int(text))
        if kind == "string":
            return Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S))
        if kind == "name":
            return Const(CONSTANTS[text]) if text in CONSTANTS else Name(text)
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str, filters: Mapping[str, Callable] | None = None) -> list:
    """The syntax tree of a template."""
    parts, at, strip = [], 0, False
    for m in PARTS.finditer(source):
        if (m[1] == "%") != (m[5] == "%"):
            raise TemplateError(f"can't read {m[0]!r}")
        text = source[at : m.start()]
        text = text.lstrip() if strip else text
        parts.append((None, text.rstrip() if m[2] else text))
        parts.append((m[1], m[3].strip()))
        at, strip = m.end(), bool(m[4])
    parts.append((None, source[at:].lstrip() if strip else source[at:]))
    body, end = _body(parts, 0, filters or {}, ())
    return body


def _body(parts: list, at: int, filters: Mapping, ends: tuple[str, ...]) -> tuple[list, int]:
    """Statements up to one of `ends`, and the number of the part that holds it."""
    body: list = []
    while at < len(parts):
        kind, source = parts[at]
        if kind is None:
            body.append(Text(source))
        elif kind == "{":
            value = _Expression(source, filters).whole()
            body.append(Text(_printed(value.value)) if isinstance(value, Const) else Print(value))
        else:
            word, _, rest = source.partition(" ")
            if word in ends:
                return _joined(body), at
            if word == "if":
                at = _if(parts, at, filters, body)
            elif word == "for":
                head = _Expression(rest, filters)
                name = head.name()
                head.need("in")
                inner, at = _body(parts, at + 1, filters, ("endfor",))
                body.append(For(name, head.whole(), inner))
            elif word == "generation":
                inner, at = _body(parts, at + 1, filters, ("endgeneration",))
                body.append(Generation(inner))
            elif word == "set":
                head = _Expression(rest, filters)
                name = head.name()
                head.need("=")
                body.append(Set(name, head.whole()))
            else:
                raise TemplateError(f"unexpected {source!r}")
        at += 1
    if ends:
        raise TemplateError(f"{ends[-1]!r} is missing")
    return _joined(body), at


def _joined(body: list) -> list:
    """`body` with neighbouring texts as one and without empty ones."""
    joined: list = []
    for node in body:
        if isinstance(node, Text) and joined and isinstance(joined[-1], Text):
            joined[-1] = Text(joined[-1].text + node.text)
        elif node != Text(""):
            joined.append(node)
    return joined


def _if(parts: list, at: int, filters: Mapping, body: list) -> int:
    branches = []
    while True:
        word, _, rest = parts[at][1].partition(" ")
        if word == "endif":
            break
        condition = Const(True) if word == "else" else _Expression(rest, filters).whole()
        inner, at = _body(parts, at + 1, filters, ("endif",) if word == "else" else ("elif", "else", "endif"))
        if _truth(condition) is not False and not (branches and _truth(branches[-1][0])):
            branches.append((condition, inner))
    if branches and _truth(branches[0][0]):
        body.extend(branches[0][1])
    elif branches:
        body.append(If(branches))
    return at


def _value(node: Any) -> Callable[[dict], Any]:
    match node:
        case Const(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Apply(function, [one]):
            get = _value(one)
            return lambda names: function(get(names))
        case Apply(function, [one, two]):
            first, second = _value(one), _value(two)
            return lambda names: function(first(names), second(names))
        case Choice(one, two, stop_at):
            first, second = _value(one), _value(two)
            return lambda names: x if bool(x := first(names)) == stop_at else second(names)
    raise TypeError(type(node).__name__)


def _steps(body: list) -> Callable[[Output, dict], None]:
    steps = [_step(node) for node in body]

    def run(out: Output, names: dict) -> None:
        for step in steps:
            step(out, names)

    return run


def _step(node: Any) -> Callable[[Output, dict], None]:
    match node:
        case Text(text):
            return lambda out, names: out.write(text)
        case Print(value):
            get = _value(value)
            return lambda out, names: out.write(_printed(get(names)))
        case Set(name, value):
            get = _value(value)
            return lambda out, names: names.update({name: get(names)})
        case If(branches):
            return _choose([(_value(condition), _steps(body)) for condition, body in branches])
        case For(name, items, body):
            return _repeat(name, _value(items), _steps(body))
        case Generation(body):
            return _mark(_steps(body))
    raise TypeError(type(node).__name__)


def _choose(branches: list) -> Callable[[Output, dict], None]:
    def run(out: Output, names: dict) -> None:
        for holds, body in branches:
            if holds(names):
                return body(out, names)

    return run


def _repeat(name: str, items: Callable, body: Callable) -> Callable[[Output, dict], None]:
    def run(out: Output, names: dict) -> None:
        every = list(items(names) or ())
        for i, item in enumerate(every):
            body(out, {**names, name: item, "loop": {"index0": i, "index": i + 1, "first": i == 0, "last": i == len(every) - 1}})

    return run


def _mark(body: Callable) -> Callable[[Output, dict], None]:
    def run(out: Output, names: dict) -> None:
        start = out.length
        body(out, names)
        if out.length > start:
            out.spans.append((start, out.length))

    return run


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template with the names it is given.

    It returns the text and the spans, in code points, that lie inside
    `generation` blocks. Unknown names and keys are empty.
    """
    body = _steps(parse(source, filters))

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        body(out, names)
        return "".join(out.pieces), out.spans

    return render
