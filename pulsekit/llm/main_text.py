"""The main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut into blocks at block-level tags.  The tree sees how many words a
block and its neighbours have, how many of them are links, and whether the
page itself marks the surroundings as content or as furniture.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Elements whose content is never text of the page.
RAW = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "object", "select", "math"}
#: Elements that start and end a block.
BLOCK = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre
    search section summary table tbody td tfoot th thead tr ul""".split())
#: Of these, the ones that may be left open, so they enclose nothing that counts.
OPEN_ENDED = set("p li dt dd tr td th thead tbody tfoot option hr body html caption".split())
#: Elements, roles and words in class or id that mark furniture: menus, notices, adverts, comments and so on.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "dialog", "menu", "search", "fieldset", "head"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form",
         "menu", "menubar", "toolbar"}
MARKS = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies
    consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login sidebar sidebars nav
    navbar navigation menu breadcrumb breadcrumbs pagination pager header masthead footer copyright comment comments
    commentlist respond disqus replies social share sharing related recommended widget toolbar hidden""".split())
CONTENT = {"article", "main"}
#: Words that may stand beside a furniture word in a class name, as in site-footer.  Any other word, as in share-price or
#: has-sidebar, says that the name means something else.
NEUTRAL = set("""area bar block bottom box btn button buttons container global icons inner item left links list main page
    panel post primary right secondary section site top wrap wrapper""".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_MARKED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Labelled blocks, one per line: furniture around it, content element around it, words and link share of the block,
#: of the one before and of the one after, and 1 if the block is main text.
LABELLED = """
0 1  80 0.0  60 0.0  90 0.0  1
0 1  40 0.1   5 0.0  70 0.0  1
0 1   5 0.0   2 1.0  60 0.0  1
0 1   1 0.0  50 0.0   1 0.0  1
0 1   2 0.0   1 0.0   3 0.0  1
0 1   9 0.0   6 0.0   8 0.0  1
0 1   6 1.0  90 0.0  40 0.0  1
0 1  30 0.6  80 0.0  70 0.0  1
0 1   3 0.0  70 0.0   0 0.0  1
0 1   3 0.3   1 0.0   2 0.5  1
0 1   4 1.0   3 1.0   2 1.0  1
0 1   2 0.5   0 0.0   1 1.0  1
0 1   4 0.0   3 1.0   2 1.0  1
0 1   1 0.0   2 1.0   1 1.0  1
0 1   5 0.0   3 1.0   0 0.0  1
0 1   1 1.0   1 1.0   1 1.0  1
0 1   2 1.0  60 0.0   0 0.0  1
0 1   1 0.0   2 0.0   0 0.0  1
0 1  10 0.9   5 1.0   6 1.0  1
0 0  70 0.0  60 0.0  80 0.0  1
0 0  45 0.1   4 0.0  50 0.0  1
0 0  25 0.0  30 0.0  40 0.1  1
0 0   6 0.0   3 1.0  60 0.0  1
0 0   3 0.0   1 1.0   9 0.0  1
0 0   2 0.0   3 1.0   4 0.0  1
0 0   3 0.0   3 1.0   1 0.0  1
0 0   4 0.0   2 1.0   2 0.0  1
0 0   4 0.0  50 0.0  70 0.0  1
0 0   3 0.0   3 0.0   2 0.0  1
0 0   1 0.0   2 0.0   1 0.0  1
0 0   2 0.0  40 0.0   0 0.0  1
0 0   4 0.0  30 0.0   2 1.0  1
0 0   3 0.0   0 0.0   0 0.0  1
0 0  35 0.0   2 1.0   3 1.0  1
0 0  60 0.0   1 1.0   0 0.0  1
0 0  18 0.2  40 0.0   2 1.0  1
0 0  12 0.3  50 0.0  40 0.0  1
0 0   4 1.0  60 0.0  50 0.0  1
0 0   2 1.0   9 0.0  12 0.0  1
0 0   1 1.0   1 1.0   1 1.0  0
0 0   3 1.0   0 0.0   2 1.0  0
0 0   2 1.0   0 0.0  60 0.0  0
0 0   5 0.9   3 1.0   4 1.0  0
0 0   3 1.0   2 1.0  80 0.0  0
0 0   2 1.0  70 0.0   3 1.0  0
0 0   2 1.0  60 0.0   0 0.0  0
0 0  20 0.9   5 1.0   6 1.0  0
0 0   1 0.0   3 1.0   2 1.0  0
0 0   2 0.0   2 1.0   6 1.0  0
0 0   4 0.0   2 1.0   3 1.0  0
0 0   5 0.0   3 1.0   0 0.0  0
0 0   6 0.3   4 0.5   0 0.0  0
0 0   2 0.0   1 1.0   1 1.0  0
1 0   1 1.0   1 1.0   1 1.0  0
1 0   9 0.1  70 0.0   0 0.0  0
1 0  12 0.0   1 1.0   8 0.0  0
1 0  60 0.0   3 1.0  50 0.0  0
1 0  45 0.1  40 0.0  30 0.0  0
1 1  50 0.0  70 0.0  40 0.0  0
1 1   3 1.0  80 0.0   3 1.0  0
1 1  15 0.0  60 0.0  70 0.0  0
"""
DEPTH = 7


def grow(x: np.ndarray, y: np.ndarray, depth: int = DEPTH):
    """A decision tree by Gini impurity: a share of ones, or (feature, limit, tree below or at it, tree above)."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= limit
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, float(limit), low
    if best is None:
        return float(y.mean())
    _, f, limit, low = best
    return f, limit, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


def is_main(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        f, limit, low, high = tree
        tree = low if features[f] <= limit else high
    return tree >= 0.5


def trained(table: str = LABELLED):
    rows = np.array([line.split() for line in table.strip().splitlines()], dtype=float)
    return grow(rows[:, :-1], rows[:, -1])


def _furniture(name: str, attributes: str, in_content: bool) -> int:
    """2 if an element is furniture by its kind or role or is hidden, 1 if only its class or id says so, else 0."""
    if name in FURNITURE and not (name == "header" and in_content):
        return 2
    if not attributes.strip():
        return 0
    if _HIDDEN.search(attributes):
        return 2
    level = 0
    for what, *values in _MARKED.findall(attributes):
        role = what.lower() == "role"
        for value in "".join(values).lower().split():
            found = set(re.findall(r"[a-z]+", value))
            if value in ROLES if role else found & MARKS and found <= MARKS | NEUTRAL:
                level = max(level, 2 if role and name not in CONTENT else 1)
    return level


def blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """(text, words, link share, furniture around it, content element around it) of every block with text."""
    out, parts, linked = [], [], []
    stack: list[tuple[str, int, int]] = []  # open elements, and what was around each
    opened: Counter[str] = Counter()
    furniture = content = at = 0
    in_link = False

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            n = len(text.split(" "))
            links = len(unescape(" ".join(linked)).split())
            out.append((text, n, min(links / n, 1.0), int(furniture > 0), int(content > 0)))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                linked.append(text)

    while (tag := _TAG.search(html, at)) is not None:
        add(html[at:tag.start()])
        at = tag.end()
        end, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name in RAW:
            if not end and not attributes.endswith("/"):
                stop = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = stop.end() if stop else len(html)
        elif name == "a":
            in_link = not end
        elif name == "br":
            add(" ")
        elif name in BLOCK:
            close()
            if name in OPEN_ENDED:
                continue
            if not end:
                stack.append((name, furniture, content))
                opened[name] += 1
                level = _furniture(name, attributes, content > 0)
                if name not in CONTENT or level == 2:
                    furniture = max(furniture, level)
                elif furniture == 1 and not content and (name == "main" or not level):
                    furniture = 0  # the marks were those of a wrapper around the content
                content = int(content or name in CONTENT)
            elif opened[name]:
                while True:
                    was, furniture, content = stack.pop()
                    opened[was] -= 1
                    if was == name:
                        break
    add(html[at:])
    close()
    return out


def main_text(html: str | None, tree) -> str:
    """The main text blocks in page order, separated by empty lines."""
    found = blocks(html or "")
    sizes = [(0, 0.0), *((b[1], b[2]) for b in found), (0, 0.0)]
    return "\n\n".join(b[0] for i, b in enumerate(found, 1) if is_main(
        tree, (b[3], b[4], *sizes[i], *sizes[i - 1], *sizes[i + 1])))


def extracted(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Character references are decoded and white space within a block becomes
    one space.  A null or empty page, or one without main text, has an empty
    text.  A page that was cut off is read as far as it goes.
    """
    tree = trained()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(h, tree) for h in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(run, "page_id long, url string, text string, n_chars long")


def run_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return extracted(spark.read.parquet(f"{base_dir}/pages.parquet"))
