"""The main text of web pages, by a tree-structured model over the elements of a page.

Every block element is content, or stands around content, or has none in it.
Its tag, its class and id names, the length of its own text and the part of it
that stands in links each speak for one of these, and so does what its parent
is. Messages passed from the leaves to the root and back give every element its
exact marginal probability of being content; the text of elements above one
half is the result.

All potentials are counted on labelled pages. Pages label themselves where
they mark their article: what is in it is content, save for parts whose role
says otherwise, and everything else is not. Names only choose these labels; on
the pages that are read, they are evidence like any other. A part whose name
merely contains a role, such as ``with-sidebar``, may be either and is not counted.

A block's white space becomes single spaces; blocks are joined by newlines. A
null page is an empty one, and an empty page has an empty text. Unclosed tags,
comments and scripts reach as far as a browser would let them.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg|select|button)(?![^\s/>])[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)(?:>|\Z)"
    r"|</?[!?a-z][^>]*(?:>|\Z)", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[a-z]{2,}")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr link meta".split())
NO_CONTENT = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre "
                           "section table ul".split())
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags and class words of page parts that are not the article's text.
OTHER_ROLES = frozenset("nav header footer aside form menu sidebar ad ads advert advertisement banner promo sponsored notice cookie "
                        "consent comment comments reply replies disqus share social related newsletter subscribe breadcrumb pagination".split())
MOST_EVIDENCE = 6.0    # log odds that a tag or name gives at most
MOST_BY_TEXT = 2.0     # and the length of a text or its links; a heading is as short as a menu entry
UNSEEN_ROLE = -16.0    # log odds of content in a part whose whole name is a role, if no labelled page has it
LEAST_LOG = -300.0     # keeps products of chances above zero
UNSEEN = 0.05          # share of elements that may be anything, whatever their parent is
STATES = NONE, AROUND, CONTENT = range(3)    # no content in it, not content but with some in it, content
NONE_BELOW = (1 - 2e-6, 1e-6, 1e-6)          # what elements are in one without content; the rest keeps messages above zero


@dataclass
class Element:
    parent: int
    tag: str
    names: list[str]
    chars: int = 0
    linked: int = 0

    def features(self) -> list[str]:
        found = [f"tag {self.tag}", *(f"name {name}" for name in self.names)]
        if self.chars:
            found += [f"length {self.chars.bit_length()}", f"links {4 * self.linked // self.chars}"]
        return found


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Block elements, parents first, and the blocks of text with the element that each stands in."""
    elements, blocks = [Element(-1, "page", [])], []
    stack, open_tags, links = [0], Counter(), 0
    parts: list[str] = []

    def end_block():
        if text := " ".join("".join(parts).split()):
            blocks.append((stack[-1], text))
            elements[stack[-1]].chars += len(text)
        parts.clear()

    def close(tags):
        end_block()
        while True:
            tag = elements[stack.pop()].tag
            open_tags[tag] -= 1
            if tag in tags:
                return

    at = 0
    for token in MARKUP.finditer(html):
        if token.start() > at:
            parts.append(text := unescape(html[at:token.start()]))
            if links:
                elements[stack[-1]].linked += len(text)
        at = token.end()
        if not (tag := (token[3] or "").lower()):
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        if tag == "br":
            parts.append("\n")    # white space inside its block
        if tag in INLINE or tag == "br":
            continue
        if token[2]:
            if open_tags[tag]:
                close({tag})
            else:
                end_block()
            continue
        end_block()
        if tag in NO_CONTENT:
            continue
        if tag in ENDS_PARAGRAPH and elements[stack[-1]].tag == "p":
            close({"p"})
        if elements[stack[-1]].tag in CLOSES_ITSELF.get(tag, ()):
            close(CLOSES_ITSELF[tag])
        names = [name for m in NAMED.finditer(token[4]) for name in (m[1] or m[2] or m[3] or "").lower().split()] if token[4] else []
        elements.append(Element(stack[-1], tag, names))
        stack.append(len(elements) - 1)
        open_tags[tag] += 1
    parts.append(unescape(html[at:]))
    end_block()
    return elements, blocks


def own_labels(elements: list[Element]) -> list[int | None] | None:
    """What each element is by the page's own marks, None where they leave it open; None if it marks no article."""
    if not any(e.tag in ARTICLE for e in elements):
        return None
    labels: list[int | None] = []
    for e in elements:
        within = labels[e.parent] if e.parent >= 0 else NONE
        if e.tag in OTHER_ROLES or e.tag not in HEADINGS and not OTHER_ROLES.isdisjoint(e.names):
            labels.append(NONE)
        elif e.tag in ARTICLE:
            labels.append(CONTENT)
        elif within == CONTENT and e.tag not in HEADINGS and any(not OTHER_ROLES.isdisjoint(NAME_PART.findall(name)) for name in e.names):
            labels.append(None)
        else:
            labels.append(within)
    for i in range(len(elements) - 1, 0, -1):
        if labels[i] != NONE and labels[elements[i].parent] == NONE:
            labels[elements[i].parent] = AROUND
    return labels


def _scaled(weights: list[float]) -> list[float]:
    total = sum(weights)
    return [w / total for w in weights]


@dataclass(frozen=True)
class PageModel:
    evidence: dict[str, tuple[float, ...]]     # log odds of each state against the one a feature speaks for most
    inherited: tuple[tuple[float, ...], ...]   # chance of each state under a parent in each state

    def own_evidence(self, element: Element) -> list[float]:
        known = [self.evidence[f] for f in element.features() if f in self.evidence]
        odds = [sum(each) for each in zip(*known)] or [0.0] * len(STATES)
        return [exp(max(x - max(odds), LEAST_LOG)) for x in odds]

    def marginals(self, elements: list[Element]) -> list[float]:
        """Probability of content for each element, by one pass up and one down the tree."""
        # Messages are likelihoods of the states, scaled to sum to 1.
        own = [self.own_evidence(e) for e in elements]
        parents = {e.parent for e in elements}
        for i, weights in enumerate(own):
            if i not in parents:
                weights[AROUND] = 0.0
        up: list = [None] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            x, y, z = own[i] = _scaled(own[i])
            parent = elements[i].parent
            up[i] = [x * a + y * b + z * c for a, b, c in self.inherited]
            own[parent] = _scaled([p * q for p, q in zip(own[parent], up[i])])
        found = [_scaled(own[0])]
        for i in range(1, len(elements)):
            # What the parent knows without this child, then the child's own evidence.
            x, y, z = (p / q for p, q in zip(found[elements[i].parent], up[i]))
            found.append(_scaled([w * (x * a + y * b + z * c) for w, a, b, c in zip(own[i], *self.inherited)]))
        return [each[CONTENT] for each in found]

    def text(self, html: str | None) -> str:
        elements, blocks = parse(html or "")
        content = self.marginals(elements)
        return "\n".join(text for element, text in blocks if content[element] > 0.5)


def fit(pages: DataFrame, html: str = "html", sample: int = 5_000) -> PageModel:
    """Count potentials on about ``sample`` pages that mark their article, drawn by a hash of the page."""
    bound_batches(pages.sparkSession)
    marked = pages.select(F.col(html).alias("html")).where(F.col("html").rlike("(?i)<(article|main)\\b"))
    share = min(1.0, sample / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches):
        for batch in batches:
            counts: Counter = Counter()
            for page in batch["html"]:
                elements, _ = parse(page.as_py())
                labels = own_labels(elements)
                for e, label in zip(elements, labels or []):
                    if label is None:
                        continue
                    counts.update((f, label) for f in [*e.features(), "any"])
                    if e.parent >= 0:
                        counts[f"under {labels[e.parent]}", label] += 1
            yield pa.RecordBatch.from_pydict({"feature": pa.array([f for f, _ in counts], pa.string()),
                                              "state": pa.array([s for _, s in counts], pa.int32()),
                                              "n": pa.array(list(counts.values()), pa.int64())})

    rows = drawn.mapInArrow(count, "feature string, state int, n long").groupBy("feature", "state").agg(F.sum("n").alias("n")).collect()
    seen = Counter({(row.feature, row.state): row.n for row in rows})
    features = {f for f, _ in seen if f != "any" and not f.startswith("under ")}
    rates = {f: [log((seen[f, s] + 0.5) / (seen["any", s] + 1)) for s in STATES] for f in features}
    evidence = {f: tuple(max(rate - max(each), -(MOST_EVIDENCE if f.startswith(("tag ", "name ")) else MOST_BY_TEXT)) for rate in each)
                for f, each in rates.items()}
    chances = [tuple((1 - UNSEEN) * share + UNSEEN / len(STATES) for share in _scaled([seen[f"under {parent}", s] + 0.5 for s in STATES]))
               for parent in (AROUND, CONTENT)]
    # A role that no labelled page has is evidence too, which a few paragraphs outweigh.
    evidence = {f"name {role}": (0.0, UNSEEN_ROLE, UNSEEN_ROLE) for role in OTHER_ROLES} | evidence
    return PageModel(evidence, (NONE_BELOW, *chances))


def main_text_column(html: str | Column, model: PageModel) -> Column:
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.text(page.as_py()) for page in pages], pa.string())

    return extract(html)
