"""A small reader of HTML that takes time in proportion to a page's length, however broken the page is."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = "script style textarea title noscript template iframe svg"
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr
ul""".split())
#: An element of the first kind is ended by the start of one of the others next to it.
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option"]), "head": frozenset(["body"]), "p": BLOCKS - frozenset(["body", "caption", "head", "html", "option"]),
}
#: The end of an open element is not looked for beyond these.
_LIMITS = frozenset("table ul ol dl select article section div body html".split())
#: Elements that a start tag can end.
_ENDS = {tag: frozenset(k for k, tags in ENDED_BY.items() if tag in tags) for tag in frozenset().union(*ENDED_BY.values())}
_MARKUP = re.compile(rf"<(?:(?P<comment>!--)|(?P<other>[!?])|(?P<raw>{'|'.join(RAW.split())})\b|(?P<end>/?)(?P<tag>[a-z][^\s/>]*))", re.I)
_RAW_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW.split()}
_TO_END_OF_TAG = re.compile(r"""(?:[^>"']+|"[^"]*"|'[^']*')*+>""")
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


@dataclass
class Element:
    """An element and its parts in order, text or elements."""

    tag: str
    attributes: str = ""
    parts: list[str | Element] = field(default_factory=list)

    def attribute(self, name: str) -> str | None:
        """The value of an attribute: empty if it has none, None if it is absent."""
        if name not in self.attributes.lower():
            return None
        return next((html.unescape(a or b or c) for key, a, b, c in _ATTRIBUTE.findall(self.attributes) if key.lower() == name), None)


def _markup(source: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """(begin, end, tag, whether it is an end tag, attributes) of all markup; the tag is empty for what holds no text of the page.

    Every character is looked at a bounded number of times: once a quote in a
    tag is never closed, tags end at their next ``>``, and a tag without one is text.
    """
    at, quotes = 0, True
    while found := _MARKUP.search(source, at):
        begin, inside = found.span()
        if found["comment"] or found["other"]:
            end = source.find("-->" if found["comment"] else ">", inside)
            at = len(source) if end < 0 else end + (3 if found["comment"] else 1)
            yield begin, at, "", False, ""
            continue
        whole = _TO_END_OF_TAG.match(source, inside) if quotes else None
        at = whole.end() if whole else source.find(">", inside) + 1
        quotes = whole is not None
        if not at:
            return
        if found["raw"]:
            close = _RAW_ENDS[found["raw"].lower()].search(source, at)
            at = close.end() if close else len(source)
            yield begin, at, "", False, ""
        else:
            yield begin, at, found["tag"].lower(), bool(found["end"]), source[inside:at - 1]


def parse(source: str) -> Element:
    """The tree of a page. Missing and surplus end tags are tolerated; scripts, styles and comments are left out."""
    root = Element("html")
    stack, at = [root], 0
    n_open: Counter[str] = Counter()
    ending: list[int] = []  # places of the open elements that a start tag can end, or that keep it from ending others

    def close(place: int) -> None:
        n_open.subtract(element.tag for element in stack[place:])
        del stack[place:]
        while ending and ending[-1] >= place:
            ending.pop()

    for begin, end, tag, is_end, attributes in _markup(source):
        if begin > at:
            stack[-1].parts.append(source[at:begin])
        at = end
        if not tag:
            continue
        if is_end:
            if n_open[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        for i in reversed(ending) if tag in _ENDS else ():
            if stack[i].tag in _ENDS[tag]:
                close(i)
                break
            if stack[i].tag in _LIMITS:
                break
        element = Element(tag, attributes)
        stack[-1].parts.append(element)
        if tag not in VOID and not attributes.endswith("/"):
            if tag in ENDED_BY or tag in _LIMITS:
                ending.append(len(stack))
            stack.append(element)
            n_open[tag] += 1
    if at < len(source):
        stack[-1].parts.append(source[at:])
    return root
