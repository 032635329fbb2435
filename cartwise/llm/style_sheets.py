"""Which elements the styles of a page hide on a normal screen."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

#: A desktop browser's window in pixels; rules for other screens, or for print, do not apply.
WINDOW = {"width": 1280.0, "height": 720.0}
#: Other media features that hold there; those not listed do not.
HOLDS = frozenset("""color hover hover:hover any-hover:hover pointer:fine any-pointer:fine orientation:landscape
    prefers-color-scheme:light prefers-reduced-motion:no-preference scripting:enabled update:fast""".split())
_PIXELS = {"px": 1.0, "em": 16.0, "rem": 16.0, "": 1.0}

_SKIPPED = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->|\"[^\"\n]*\"|'[^'\n]*'", re.S)
_PIECE = re.compile(r"([^{};]*)([{};]|\Z)")
_LENGTH = r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)(px|r?em|)"
_BOUND = re.compile(rf"(min|max)-(?:device-)?(width|height):{_LENGTH}")
_ABOVE = re.compile(rf"(width|height)([<>])=?{_LENGTH}")
_BELOW = re.compile(rf"{_LENGTH}([<>])=?(width|height)(.*)")


def _feature(text: str) -> bool:
    """Whether one media type or feature, written without spaces and brackets, holds."""
    if m := _BOUND.fullmatch(text):
        size, limit = WINDOW[m[2]], float(m[3]) * _PIXELS[m[4]]
        return size >= limit if m[1] == "min" else size <= limit
    if m := _ABOVE.fullmatch(text):
        size, limit = WINDOW[m[1]], float(m[3]) * _PIXELS[m[4]]
        return size >= limit if m[2] == ">" else size <= limit
    if m := _BELOW.fullmatch(text):
        size, limit = WINDOW[m[4]], float(m[1]) * _PIXELS[m[2]]
        return (limit >= size if m[3] == ">" else limit <= size) and (not m[5] or _feature(m[4] + m[5]))
    return text in ("all", "screen") or text in HOLDS


def applies(media: str) -> bool:
    """Whether a media query list holds on a normal screen; an empty one does."""
    def holds(query: str) -> bool:
        query = re.sub(r"^only\s+", "", query.strip())
        bare = re.sub(r"^not\b\s*", "", query)
        parts = [re.sub(r"[\s()]", "", part) for part in re.split(r"\band\b", bare)]
        return all(map(_feature, parts)) != (bare != query)

    return not media.strip() or any(map(holds, re.split(r",|\bor\b", media.lower())))


#: A tag name, class names and ids that must all fit an element; other selectors are left out.
_COMPOUND = re.compile(r"(\*|[\w-]+)?((?:[.#][\w-]+)*)")
_INLINE = re.compile(r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!)?", re.I)


class Rule(NamedTuple):
    #: Per element on the way down: whether its parent must fit the step before, and the names it needs.
    steps: tuple[tuple[bool, frozenset[str]], ...]
    name: str
    value: str
    #: Important or not, inline or not, numbers of ids, classes and tags, then place in the sheets.
    weight: tuple[int, ...]


class Shown(NamedTuple):
    """What an element hands down to its children."""

    visible: bool = True
    #: Steps of rules, as (rule, step), that the element fits, and those that it or one around it fits.
    own: frozenset[tuple[int, int]] = frozenset()
    above: frozenset[tuple[int, int]] = frozenset()


def _steps(selector: str) -> tuple[tuple[bool, frozenset[str]], ...] | None:
    """The steps of a selector such as ``div.menu > li a``; None if it says more than that."""
    pieces = re.split(r"\s*(>)\s*|\s+", selector.strip())
    steps, inside = [], False
    for piece in pieces:
        if piece == ">":
            inside = True
        elif piece is not None:
            found = _COMPOUND.fullmatch(piece)
            if not found or not piece:
                return None
            names = re.findall(r"[.#][\w-]+", found[2]) + [found[1] or "*"]
            steps.append((inside, frozenset(names)))
            inside = False
    return tuple(steps)


class StyleRules:
    """The rules of a page's style sheets that hide or show elements on a normal screen.

    Rules name elements by tag, class and id, and by the elements around them.
    Selectors with attributes, states or siblings are left out, and so are
    rules within rules.
    """

    def __init__(self, sheets: Iterable[tuple[str, str]]):
        self.rules: list[Rule] = []
        #: For one name that each step needs, the steps.
        self.by_name: dict[str, list[tuple[int, int]]] = {}
        for media, text in sheets:
            self._read(media, text)

    def _read(self, media: str, text: str) -> None:
        # Whether the rules of each open block apply, and the selectors that its declarations are for.
        blocks: list[tuple[bool, list[str]]] = [(applies(media), [])]
        for prelude, mark in _PIECE.findall(_SKIPPED.sub("", text)):
            prelude, (active, selectors) = prelude.strip().lower(), blocks[-1]
            if mark == "{" and prelude.startswith("@"):
                blocks.append((active and (not prelude.startswith("@media") or applies(prelude[6:])), selectors))
            elif mark == "{":
                blocks.append((active and not selectors, prelude.split(",")))
            else:
                name, _, value = (x.strip() for x in prelude.partition(":"))
                if active and name in ("display", "visibility"):
                    for selector in selectors:
                        self._add(selector, name, value)
                if mark == "}" and len(blocks) > 1:
                    blocks.pop()

    def _add(self, selector: str, name: str, value: str) -> None:
        steps = _steps(selector)
        if not steps:
            return
        names = [n for _, needed in steps for n in needed if n != "*"]
        ids, classes = (sum(n[0] == sign for n in names) for sign in "#.")
        weight = (int("!" in value), 0, ids, classes, len(names) - ids - classes, len(self.rules))
        for at, (_, needed) in enumerate(steps):
            self.by_name.setdefault(min(needed), []).append((len(self.rules), at))
        self.rules.append(Rule(steps, name, value.split("!")[0].strip(), weight))

    def shown(self, tag: str, attrs: dict[str, str | None], parent: Shown) -> Shown | None:
        """What the element hands down; None if neither it nor anything in it is displayed."""
        found = {name.lower(): ((int(bool(mark)), 1), value.lower())
                 for name, value, mark in _INLINE.findall(attrs.get("style") or "")}
        own = set()
        if self.rules:
            names = {"*", tag, "#" + (attrs.get("id") or "").lower()}
            names.update("." + c for c in (attrs.get("class") or "").lower().split())
            for number, at in (step for name in names for step in self.by_name.get(name, ())):
                steps, name, value, weight = self.rules[number]
                inside, needed = steps[at]
                if not needed <= names or at and (number, at - 1) not in (parent.own if inside else parent.above):
                    continue
                if at < len(steps) - 1:
                    own.add((number, at))
                elif name not in found or weight > found[name][0]:
                    found[name] = weight, value
        display = found.get("display", (None, "none" if "hidden" in attrs else ""))[1]
        if display == "none":
            return None
        visibility = found.get("visibility", (None, "inherit"))[1]
        visible = parent.visible if visibility == "inherit" else visibility not in ("hidden", "collapse")
        return Shown(visible, frozenset(own), parent.above | own if own else parent.above)
