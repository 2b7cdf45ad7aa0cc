"""Main text of web pages from flat text blocks.

A page becomes a list of text blocks.  A decision tree, trained on the small table below,
keeps or drops each block by its word count, its link density, those of its neighbours, and
the kind of element that holds it.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.sources.tables import read_table

# words, link density, words before, link density before, words after, link density after,
# inside a page furniture element, inside an article element, keep
EXAMPLES = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (6, 1.0, 3, 1.0, 12, 0.0, 1, 0, 0), (14, 0.0, 6, 1.0, 9, 0.0, 1, 0, 0),
    (40, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0), (12, 0.1, 90, 0.0, 0, 0.0, 1, 0, 0), (25, 0.0, 30, 0.0, 60, 0.0, 1, 1, 0),
    (3, 1.0, 50, 0.0, 4, 1.0, 1, 1, 0), (120, 0.0, 5, 1.0, 70, 0.0, 1, 0, 0), (9, 0.0, 14, 0.0, 90, 0.0, 0, 1, 1),
    (1, 0.0, 60, 0.0, 0, 0.0, 0, 1, 1), (90, 0.0, 9, 0.0, 80, 0.0, 0, 1, 1), (35, 0.2, 50, 0.0, 70, 0.0, 0, 1, 1),
    (2, 1.0, 40, 0.0, 30, 0.0, 0, 1, 1), (5, 0.0, 2, 1.0, 3, 1.0, 0, 1, 1), (70, 0.0, 8, 0.0, 60, 0.0, 0, 0, 1),
    (45, 0.1, 60, 0.0, 30, 0.0, 0, 0, 1), (18, 0.0, 50, 0.0, 40, 0.0, 0, 0, 1), (30, 0.0, 4, 1.0, 55, 0.1, 0, 0, 1),
    (4, 1.0, 3, 1.0, 5, 1.0, 0, 0, 0), (20, 0.9, 10, 1.0, 8, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (6, 0.0, 3, 0.5, 4, 0.0, 0, 0, 0), (60, 0.8, 5, 1.0, 5, 0.0, 0, 0, 0), (8, 0.5, 20, 0.8, 0, 0.0, 0, 0, 0),
    # main text before short blocks or at the end, without an article element
    (60, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1), (45, 0.0, 70, 0.0, 5, 0.0, 0, 0, 1), (80, 0.1, 6, 0.0, 3, 1.0, 0, 0, 1),
    (35, 0.1, 4, 1.0, 8, 0.0, 0, 0, 1), (25, 0.0, 2, 1.0, 2, 1.0, 0, 0, 1), (120, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (12, 0.0, 3, 1.0, 3, 1.0, 0, 0, 1), (7, 0.0, 60, 0.0, 9, 0.0, 0, 0, 1), (9, 0.0, 45, 0.0, 0, 0.0, 0, 0, 1),
    (3, 0.0, 80, 0.0, 4, 0.0, 0, 0, 1), (5, 0.0, 0, 0.0, 9, 0.0, 0, 0, 1), (2, 0.0, 4, 0.0, 6, 0.0, 0, 0, 1),
    (6, 0.0, 1, 1.0, 50, 0.0, 0, 0, 1), (4, 0.0, 1, 1.0, 8, 0.0, 0, 0, 1), (8, 0.0, 30, 0.0, 2, 1.0, 0, 0, 1),
    (5, 0.0, 3, 1.0, 40, 0.0, 0, 0, 1), (2, 0.0, 6, 1.0, 70, 0.0, 0, 0, 1), (4, 0.0, 4, 1.0, 12, 0.0, 0, 0, 1),
    (2, 0.0, 0, 0.0, 60, 0.0, 0, 0, 1), (1, 0.0, 0, 0.0, 5, 0.0, 0, 0, 1), (3, 0.0, 1, 1.0, 60, 0.0, 0, 0, 1),
    (2, 0.0, 1, 1.0, 6, 0.0, 0, 0, 1), (1, 0.0, 2, 1.0, 30, 0.0, 0, 0, 1), (3, 0.0, 3, 0.0, 0, 0.0, 0, 0, 1),
    (2, 0.0, 1, 1.0, 4, 0.0, 0, 0, 1), (3, 0.0, 2, 1.0, 2, 0.0, 0, 0, 1), (50, 0.0, 6, 0.5, 3, 0.0, 0, 0, 1),
    (15, 0.0, 3, 0.5, 0, 0.0, 0, 0, 1), (9, 0.0, 8, 0.5, 2, 0.0, 0, 0, 1), (30, 0.0, 4, 0.5, 4, 1.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1), (8, 0.0, 2, 0.0, 20, 0.0, 0, 0, 1), (6, 0.0, 3, 1.0, 12, 0.0, 0, 0, 1),
    (7, 0.0, 3, 0.0, 3, 0.0, 0, 0, 1), (8, 0.0, 2, 1.0, 5, 0.0, 0, 0, 1), (6, 0.0, 2, 0.0, 0, 0.0, 0, 0, 1),
    (4, 0.0, 50, 0.0, 2, 1.0, 0, 0, 1), (2, 0.0, 30, 0.0, 1, 1.0, 0, 0, 1), (6, 0.0, 60, 0.0, 3, 0.0, 0, 0, 1),
    (5, 0.0, 4, 0.0, 3, 0.0, 0, 0, 1), (3, 0.0, 12, 0.0, 4, 1.0, 0, 0, 1), (6, 0.0, 5, 1.0, 4, 0.0, 0, 0, 1),
    (6, 0.0, 3, 0.0, 4, 0.0, 0, 0, 1), (5, 0.0, 3, 0.0, 4, 0.0, 0, 0, 1), (5, 0.0, 3, 0.0, 1, 0.0, 0, 0, 1),
    # links without an article element, also beside main text
    (3, 1.0, 60, 0.0, 4, 1.0, 0, 0, 0), (5, 1.0, 4, 1.0, 70, 0.0, 0, 0, 0), (30, 0.9, 40, 0.0, 50, 0.0, 0, 0, 0),
    (1, 1.0, 60, 0.0, 2, 1.0, 0, 0, 0), (2, 1.0, 1, 1.0, 0, 0.0, 0, 0, 0), (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0),
    # short blocks and links that are part of an article element's text
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 1, 1), (2, 0.0, 0, 0.0, 4, 1.0, 0, 1, 1), (1, 0.0, 3, 1.0, 1, 1.0, 0, 1, 1),
    (6, 0.0, 3, 0.5, 4, 0.0, 0, 1, 1), (3, 0.0, 9, 0.5, 0, 0.0, 0, 1, 1), (40, 0.0, 8, 0.5, 0, 0.0, 0, 1, 1),
    (6, 1.0, 40, 0.0, 30, 0.0, 0, 1, 1), (4, 1.0, 3, 1.0, 5, 1.0, 0, 1, 1), (30, 0.9, 50, 0.0, 4, 0.0, 0, 1, 1),
    # adverts and comments inside an article element
    (30, 0.0, 60, 0.0, 5, 0.0, 1, 1, 0), (12, 0.0, 50, 0.0, 3, 0.0, 1, 1, 0), (60, 0.0, 40, 0.0, 0, 0.0, 1, 1, 0),
    (5, 0.0, 70, 0.0, 8, 0.0, 1, 1, 0), (45, 0.0, 5, 0.0, 8, 0.0, 1, 1, 0), (8, 0.5, 3, 0.0, 80, 0.0, 1, 1, 0),
]
FURNITURE = set("nav header footer aside form button select dialog menu".split())
# last words of the class, id and role names of elements that hold no main text
FURNITURE_WORDS = set(
    "ad ads advert advertisement banner sponsored promo sidebar menu nav navigation navbar breadcrumb breadcrumbs header"
    " footer cookie cookies consent notice popup newsletter subscribe share social related comment comments reply"
    " contentinfo complementary search".split()
)
# words that may follow them, and first words of names that tell what else the page has
HOLDERS = set("area bar block box button buttons container form inner item items link links list section slot text unit widget wrapper".split())
OTHERS = set("has hide is no not with without".split())
LONG = 100  # words; an element with more of them than the rest of the page is no furniture, whatever its class
INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
# no tag runs past the next "<" outside of quotes, so a page is scanned once, however broken it is
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|head|noscript|template|svg|iframe|textarea)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][\w:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^<>]*+>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)


def _named_furniture(attributes: str) -> bool:
    """Whether a class, id or role says that an element holds no main text: ``site-footer``, not ``no-ads``."""
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = [w for w in re.split(r"[^a-z]+", name) if w]
            while len(words) > 1 and words[-1] in HOLDERS:
                words.pop()
            if words and words[-1] in FURNITURE_WORDS and words[0] not in OTHERS:
                return True
    return False


def text_blocks(page: str | None) -> list[tuple[str, float, bool, bool]]:
    """(text, link density, in furniture, in article) of each block, in page order."""
    page = _HIDDEN.sub(" ", page or "")
    blocks, parts, linked, links, at = [], [], 0, 0, 0
    # open elements: name, whether it is furniture by its kind, and its number if it is by its name
    stack, named, paragraph = [], 0, False

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            size = len(text.split())
            by_name = [s[2] for s in stack if s[2]]
            blocks.append((text, min(1.0, linked / size), paragraph or any(s[1] for s in stack), by_name, any(s[0] == "article" for s in stack), size))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        text, at = page[at : tag.start()], tag.end()
        parts.append(text)
        linked += len(text.split()) if links else 0
        name = (tag[2] or "").lower()
        if name == "a":
            links = 0 if tag[1] else 1
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        close()
        paragraph = name == "p" and not tag[1] and _named_furniture(tag[3])
        if tag[1]:
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID and name != "p" and not tag[3].endswith("/"):
            by_name = name not in ("body", "html", "article", "main") and _named_furniture(tag[3])
            named += by_name
            stack.append((name, name in FURNITURE, named if by_name else 0))
    parts.append(page[at:])
    close()

    held = Counter()
    for _, _, furniture, by_name, _, size in blocks:
        if not furniture:
            held.update(dict.fromkeys([0, *by_name], size))
    main = {n for n, size in held.items() if size > LONG and 2 * size > held[0]}
    return [(text, density, furniture or any(n not in main for n in by_name), article) for text, density, furniture, by_name, article, _ in blocks]


def train_tree(rows: np.ndarray):
    """Nested (column, limit, low branch, high branch) with the share to keep at the leaves."""
    labels = rows[:, -1]
    best = None
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * labels[part].var() for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, column, limit, low)
    if best is None or labels.var() == 0:
        return float(labels.mean())
    _, column, limit, low = best
    return column, limit, train_tree(rows[low]), train_tree(rows[~low])


def main_text(page: str | None, tree) -> str:
    """Kept blocks of a page, an empty line between them; empty for null and empty pages."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *((len(b[0].split()), b[1]) for b in blocks), (0, 0.0)]
    kept = []
    for i, (text, _, furniture, article) in enumerate(blocks, 1):
        row, node = (*shape[i], *shape[i - 1], *shape[i + 1], furniture, article), tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars of every row of ``pages``.

    Null and empty pages have an empty text; repeated rows are read each.  Very long pages are
    scanned once from start to end.  Ids are passed on as text, so that nulls don't round them.
    """
    tree = train_tree(np.array(EXAMPLES, float))

    def extract(frames):
        for frame in frames:
            texts = [main_text(page, tree) for page in frame["html"]]
            yield pd.DataFrame(
                {"page_id": frame["page_id"], "url": frame["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
    texts = rows.mapInPandas(extract, "page_id string, url string, text string, n_chars long")
    return texts.withColumn("page_id", F.col("page_id").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
