"""Main text of web pages, found where text is dense and links are few."""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# An attribute value in quotes may hold ">"; a quote that never closes is an ordinary character.
START = re.compile(r"""<([a-z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp")}

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(("a abbr acronym audio b bdi bdo big br button cite code data del dfn em embed font i img input ins kbd label map mark meter "
              "object picture progress q ruby rb rp rt s samp select small source span strike strong sub sup svg td th time track tt u "
              "var video wbr").split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
NEVER_TEXT = set(("aside button canvas dialog footer form iframe input menu nav noscript object script select style svg "
                  "template textarea title").split())
# Words in names of classes and ids that mark what is not the article.
LABELS = set(("ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation menu "
              "breadcrumb breadcrumbs masthead footer sidebar aside widget cookie cookies consent gdpr notice notices popup modal overlay "
              "newsletter subscribe subscription signup login related recommended share sharing social toolbar pagination pager complementary "
              "contentinfo search").split())
READERS = set("comment comments disqus respond reply replies discussion".split())
STATES = {"has", "with", "without", "no", "show", "hide", "is", "not"}  # "has-sidebar" says what else the page holds


@dataclass
class Page:
    """The elements of a page in order, each with its parent, and the texts between tags."""

    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    labelled: list[bool] = field(default_factory=lambda: [False])  # named as something beside the main content
    by_readers: list[bool] = field(default_factory=lambda: [False])
    marked: list[bool] = field(default_factory=lambda: [False])  # named as the main content
    texts: list[tuple[int, int, str]] = field(default_factory=list)  # element, block and text


def _labels(attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element's names mark it as something beside the article, as readers' comments, and as the article itself."""
    aside = readers = main = False
    for key, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
            main |= key.lower() == "role" and name == "main" or key.lower() == "itemprop" and name == "articleBody"
            if words and words[0] not in STATES and key.lower() != "itemprop":
                aside |= not LABELS.isdisjoint(words)
                readers |= not READERS.isdisjoint(words)
    return aside, readers, main


def parse(source: str) -> Page:
    """Read a page as browsers do in the main: end tags may be missing, and stray ones mean nothing."""
    page, open_, blocks, counts, block, at = Page(), [0], [0], {}, 0, 0

    def close(until: int) -> None:
        while len(open_) > 1 and open_[-1] >= until:
            element = open_.pop()
            counts[page.names[element]] -= 1
            if blocks[-1] == element:
                blocks.pop()

    while at < len(source):
        tag = source.find("<", at)
        text = source[at:tag if tag >= 0 else len(source)]
        if text:
            page.texts.append((open_[-1], block, html.unescape(text)))
        if tag < 0:
            break
        following = source[tag + 1:tag + 2]
        if source.startswith("<!--", tag):
            end = source.find("-->", tag + 2)
            at = end + 3 if end >= 0 else len(source)
        elif following.isascii() and following.isalpha():
            start = START.match(source, tag)
            if not start:  # the page ends inside this tag
                break
            name, at = start[1].lower(), start.end()
            if name not in INLINE:
                block += 1
                if page.names[blocks[-1]] == "p":
                    close(blocks[-1])
                while page.names[blocks[-1]] in CLOSED_BY.get(name, ()):
                    close(blocks[-1])
            if name in ("br", "td", "th"):
                page.texts.append((open_[-1], block, " "))
            aside, readers, main = _labels(start[2]) if start[2] else (False, False, False)
            page.names.append(name)
            page.parents.append(open_[-1])
            page.labelled.append(aside)
            page.by_readers.append(readers and name not in ("html", "body"))
            page.marked.append(main or name in ("article", "main"))
            if name in VOID:
                continue
            if name in END:
                end = END[name].search(source, at)
                at = end.start() if end else len(source)
            open_.append(len(page.names) - 1)
            counts[name] = counts.get(name, 0) + 1
            if name not in INLINE:
                blocks.append(open_[-1])
        elif following in ("/", "!", "?"):
            end = source.find(">", tag)
            name = source[tag + 2:end].strip().lower() if following == "/" and end >= 0 else ""
            at = end + 1 if end >= 0 else len(source)
            if name and name not in INLINE:
                block += 1
            if counts.get(name):
                element = next(i for i in reversed(open_) if page.names[i] == name)
                close(element)
        else:
            page.texts.append((open_[-1], block, "<"))
            at = tag + 1
    return page


def _sum_up(values: list[int], parents: list[int]) -> list[int]:
    """Each element's value with those of all elements inside it."""
    total = list(values)
    for i in range(len(total) - 1, 0, -1):
        total[parents[i]] += total[i]
    return total


def _passed_down(own: list[bool], parents: list[int]) -> list[bool]:
    """Whether an element or any around it is meant."""
    result = list(own)
    for i in range(1, len(result)):
        result[i] = result[i] or result[parents[i]]
    return result


def composite_densities(chars: list[int], link_chars: list[int], tags: list[int], link_tags: list[int]) -> list[float]:
    """Characters per tag of each element, lower the more of them are links; the first element is the whole page."""
    linked = link_chars[0] / max(1, chars[0])
    result = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        base = math.log(c / max(1, c - lc) * max(1, lc) + linked * c + math.e)
        value = max(1.0, c / max(1, lc) * (max(1, t) / max(1, lt)))
        result.append(c / max(1, t) * math.log(value) / math.log(base) if c else 0.0)
    return result


def main_elements(page: Page) -> tuple[list[bool], list[bool]]:
    """For each element whether it belongs to the article, and whether it is to be left out even there.

    The densities of an element's children add up to its sum, and the element
    with the greatest sum holds the article's paragraphs.  The article is the
    element around it that the page marks as such.  Without such a mark, all
    other elements count too that have at least as many characters per tag, less
    for links, as the sparsest one on the way from the greatest sum up to the
    whole page, and so does the page's first heading.
    """
    size, names, parents = len(page.names), page.names, page.parents
    by_readers = _passed_down(page.by_readers, parents)
    inside = _sum_up([int(m and not r) for m, r in zip(page.marked, by_readers)], parents)
    headings = _sum_up([int(n == "h1") for n in names], parents)
    whole = inside if inside[0] else headings
    in_mark = _passed_down(page.marked, parents)
    out = [n in NEVER_TEXT or by_readers[i] or n == "header" and not in_mark[i] or page.labelled[i] and not (whole[0] and whole[i] == whole[0])
           for i, n in enumerate(names)]
    out = _passed_down(out, parents)
    in_link = _passed_down([n == "a" for n in names], parents)
    chars, link_chars = [0] * size, [0] * size
    for element, _, text in page.texts:
        if not out[element]:
            length = len("".join(text.split()))
            chars[element] += length
            link_chars[element] += length * in_link[element]
    own = chars
    tags = [t - int(not o) for t, o in zip(_sum_up([int(not o) for o in out], parents), out)]
    link_tags = _sum_up([int(link and not o) for link, o in zip(in_link, out)], parents)
    chars, link_chars = _sum_up(chars, parents), _sum_up(link_chars, parents)
    density = composite_densities(chars, link_chars, tags, link_tags)
    sums = [float(n) for n in own]  # text of its own is a child with one tag
    for i in range(1, size):
        sums[parents[i]] += density[i]

    some_marked = any(m and c and not o for m, c, o in zip(page.marked, chars, out))
    candidates = [i for i in range(size) if chars[i] and not out[i] and (in_mark[i] or not some_marked)]
    if not candidates:
        return [False] * size, out
    best = max(candidates, key=lambda i: (sums[i], -i))
    way = [best]
    while way[-1]:
        way.append(parents[way[-1]])
    article = next((i for i in reversed(way) if names[i] == "article"), next((i for i in reversed(way) if page.marked[i]), None))
    if article is not None:
        return _passed_down([i == article for i in range(size)], parents), out
    density = [min(d, c / max(1, t)) for d, c, t in zip(density, chars, tags)]
    least, on_way = min(density[i] for i in way), set(way)
    title = next((i for i in range(size) if names[i] == "h1" and not out[i]), None)
    dense = [i == best or i == title or i not in on_way and density[i] >= least and not in_link[i] for i in range(size)]
    return _passed_down(dense, parents), out


def main_text(source: str | None) -> str:
    """The article of a page, its blocks separated by an empty line."""
    page = parse(source or "")
    chosen, out = main_elements(page)
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element] and not out[element]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page as ``text_column``, replacing a column of that name.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts
    and reader comments are left out, by their tags, by the names of their
    classes, or because links make up most of them.  Character references are
    decoded, and white space within a block is one space.  All pages are read
    whole; a null, empty or textless page has an empty text.
    """
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(page) for page in pages], dtype="object"), "string")
    source: Column = F.col(f"`{html_column}`")
    return pages.withColumn(text_column, extract(source))
