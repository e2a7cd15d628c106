"""A compiler for chat templates: text with ``{{ value }}`` and ``{% statement %}`` parts.

Statements are ``for x in y``, ``if`` / ``elif`` / ``else`` and ``generation``, which marks what
a model is to learn; each ends with ``end...``. Values are names, fields (``m.role``), quoted
text, numbers, ``==  !=  and  or  not  ~`` (joining) and filters after ``|``. In a loop,
``loop.first``, ``loop.last`` and ``loop.index`` are known. There are no calls and no access to
Python attributes, so a template can only read what it is given.

A template is parsed into nested tuples, constant parts are computed once, and what is left
becomes Python closures. Rendering yields pieces of text as it goes, so a conversation of any
length passes through without being gathered.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

Piece = tuple[str, bool]   # text, and whether it is marked as generated
_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[~|().]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template is not in the language."""


class _Values:
    """Recursive descent over the tokens of one value."""

    def __init__(self, source: str, filters: dict[str, Callable[[str], str]]):
        self.tokens, self.filters, at = [], filters, 0
        while at < len(source.rstrip()):
            m = _TOKENS.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            text, number, name, sign = m.groups()
            if text is not None:
                self.tokens.append(("const", re.sub(r"\\(.)", lambda e: _ESCAPES.get(e[1], e[1]), text[1:-1], flags=re.S)))
            elif number is not None:
                self.tokens.append(("const", int(number)))
            else:
                self.tokens.append(("name", name) if name else ("sign", sign))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> tuple:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return value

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
        if self.take("not"):
            return ("not", self.negated())
        left = self.joined()
        while sign := self.take("==", "!="):
            left = (sign, left, self.joined())
        return left

    def joined(self) -> tuple:
        left = self.filtered()
        while self.take("~"):
            left = ("~", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif not self.tokens or self.tokens[0][0] == "sign":
            raise TemplateError("missing value")
        else:
            value = self.tokens.pop(0)
        while sign := self.take(".", "|"):
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError(f"missing name after {sign}")
            name = self.tokens.pop(0)[1]
            if sign == "|" and name not in self.filters:
                raise TemplateError(f"unknown filter {name}")
            value = ("field" if sign == "." else "filter", value, name)
        return value


def _parse(parts: list[str], filters: dict, ends: tuple[str, ...]) -> tuple[list[tuple], str]:
    """Statements up to one of ``ends``, which is returned too."""
    body: list[tuple] = []
    while parts:
        part = parts.pop(0)
        if part.startswith("{{"):
            body.append(("put", _Values(part[2:-2], filters).whole()))
        elif part.startswith("{%"):
            word, _, rest = part[2:-2].strip().partition(" ")
            if word in ends:
                return body, f"{word} {rest}".strip()
            if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
                inner, _ = _parse(parts, filters, ("endfor",))
                body.append(("for", m[1], _Values(m[2], filters).whole(), inner))
            elif word == "generation":
                body.append(("generation", _parse(parts, filters, ("endgeneration",))[0]))
            elif word == "if":
                cases, test = [], _Values(rest, filters).whole()
                while True:
                    inner, end = _parse(parts, filters, ("elif", "else", "endif"))
                    cases.append((test, inner))
                    if end == "endif":
                        break
                    test = ("const", True) if end == "else" else _Values(end[4:], filters).whole()
                body.append(("if", cases))
            else:
                raise TemplateError(f"unknown statement {part}")
        elif part:
            body.append(("put", ("const", part)))
    if ends:
        raise TemplateError(f"missing {ends[-1]}")
    return body, ""


_APPLY = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "~": lambda a, b: _text(a) + _text(b)}


def _text(value) -> str:
    return "" if value is None else str(value)


def _value(node: tuple, filters: dict) -> tuple[Callable | None, object]:
    """A closure for a value, or ``(None, constant)`` where its parts are all constant."""
    kind = node[0]
    if kind == "const":
        return None, node[1]
    if kind == "name":
        return (lambda scope: scope.get(node[1])), None
    parts = [_value(x, filters) for x in node[1:] if isinstance(x, tuple)]
    closures = [f or (lambda scope, c=c: c) for f, c in parts]
    a, b = closures[0], closures[-1]
    if kind == "field":
        made = lambda scope: x.get(node[2]) if isinstance(x := a(scope), dict) else None
    elif kind == "filter":
        made = lambda scope, f=filters[node[2]]: f(_text(a(scope)))
    elif kind == "not":
        made = lambda scope: not a(scope)
    elif kind in ("and", "or"):
        made = (lambda scope: a(scope) and b(scope)) if kind == "and" else (lambda scope: a(scope) or b(scope))
    else:
        made = lambda scope, f=_APPLY[kind]: f(a(scope), b(scope))
    return (None, made({})) if all(f is None for f, _ in parts) else (made, None)


def _block(body: list[tuple], filters: dict, marked: bool) -> Callable[[dict], Iterator[Piece]]:
    steps: list = []   # constant text, or a closure that yields pieces
    for node in body:
        if node[0] == "put":
            made, constant = _value(node[1], filters)
            if made:
                steps.append(lambda scope, f=made: iter(((_text(f(scope)), marked),)))
            elif steps and isinstance(steps[-1], str):
                steps[-1] += _text(constant)
            else:
                steps.append(_text(constant))
        elif node[0] == "generation":
            steps.append(_block(node[1], filters, True))
        elif node[0] == "for":
            steps.append(_loop(node[1], _value(node[2], filters), _block(node[3], filters, marked)))
        else:
            steps.append(_choice([(_value(test, filters), _block(inner, filters, marked)) for test, inner in node[1]]))

    def run(scope):
        for step in steps:
            if isinstance(step, str):
                yield step, marked
            else:
                yield from step(scope)
    return run


def _loop(name: str, value: tuple, inner: Callable) -> Callable:
    def run(scope):
        items, end = iter((value[0](scope) if value[0] else value[1]) or ()), object()
        item, index = next(items, end), 1
        while item is not end:
            following = next(items, end)
            yield from inner({**scope, name: item, "loop": {"index": index, "first": index == 1, "last": following is end}})
            item, index = following, index + 1
    return run


def _choice(cases: list[tuple]) -> Callable:
    # Constant tests are settled now: false ones go, and nothing follows a true one.
    kept = []
    for (made, constant), inner in cases:
        if made or constant:
            kept.append((made or (lambda scope: True), inner))
        if not made and constant:
            break

    def run(scope):
        for test, inner in kept:
            if test(scope):
                yield from inner(scope)
                return
    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Iterator[Piece]]:
    """A function from named values to pieces ``(text, marked as generated)``."""
    body, _ = _parse(_PARTS.split(source), filters, ())
    return _block(body, filters, False)
