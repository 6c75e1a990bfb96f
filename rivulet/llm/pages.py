"""Main text of web pages, by a graphical model over their element trees."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.treemodel import Forest, TreeModel, fit, marginals
from rivulet.sources.tables import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no text for readers.
SILENT = set("head script style noscript template svg annotation object iframe canvas audio video select textarea title".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: The parts of a formula, which stands within its sentence.
INLINE |= set("math menclose merror mfrac mfenced mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle".split())
INLINE |= set("msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
#: Elements and names that mark what surrounds an article, and those that mark the article.
AROUND = set("nav footer header aside form menu dialog button fieldset".split())
CORE = {"article", "main"}
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
AROUND_NAMES = re.compile(
    r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|foot\w*|head|header|masthead|side\w*|widget\w*"
    r"|cookies?|consent|gdpr|notice\w*|alert|popup|modal|overlay|comments?|commentlist|repl(y|ies)|respond|disqus|shar(e|ing)|social\w*"
    r"|form|login|signup|search\w*|subscri\w*|newsletter|related|recommend\w*|copyright|complementary|contentinfo|navigation|toolbar)(?=$|[\s_-])",
    re.IGNORECASE,
)
CORE_NAMES = re.compile(r"(^|[\s_-])(article\w*|main|content|post|entry|story|body|text)(?=$|[\s_-])", re.IGNORECASE)
#: An opening tag ends open elements of the same set, up to the nearest enclosing container.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "select", "menu"}
FEATURES = 9


class Page(HTMLParser):
    """The element tree of a page: parent, depth, tag and names of each element, and its pieces of text in page order."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.depth, self.tags, self.names = [-1], [0], [""], [""]
        self.pieces: list[tuple[int, str]] = []
        self.open, self.open_paragraphs = [0], 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and self.open_paragraphs:
            self._end({"p"}, set())
        if tag in SIBLINGS:
            self._end(SIBLINGS[tag], HOLDERS)
        if tag not in INLINE or tag == "br":
            self.pieces.append((self.open[-1], "\n" if tag != "br" else " "))
        if tag in VOID:
            return
        self.parent.append(self.open[-1])
        self.depth.append(len(self.open))
        self.tags.append(tag)
        self.names.append(" ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        self.open.append(len(self.tags) - 1)
        self.open_paragraphs += tag == "p"

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, set())

    def _end(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.tags[self.open[at]]
            if name in tags:
                if name not in INLINE:
                    self.pieces.append((self.open[at], "\n"))
                self.open_paragraphs -= sum(self.tags[i] == "p" for i in self.open[at:])
                del self.open[at:]
                return
            if name in within:
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], re.sub(r"\s+", " ", data)))


def markup(tag: str, names: str) -> tuple[int, int, int, int]:
    """What the tag and names say: around an article, the article itself, textual, a link."""
    around = tag in AROUND or bool(AROUND_NAMES.search(names))
    return around, not around and (tag in CORE or bool(CORE_NAMES.search(names))), tag in TEXTUAL, tag == "a"


def page_features(page: Page) -> np.ndarray:
    """Features of each element.

    Constant; lies in something around an article; lies in the article that the
    markup names; lies outside of it; is textual; is a link; amount of text; share of
    that in links; long text.
    """
    n = len(page.tags)
    x, size, linked = np.zeros((n, FEATURES)), np.zeros(n), np.zeros(n)
    for node, text in page.pieces:
        size[node] += len(text)
    for i in range(1, n):
        around, core, x[i, 4], x[i, 5] = markup(page.tags[i], page.names[i])
        above = x[page.parent[i]]
        if page.tags[i] == "header" and above[2]:
            around = bool(AROUND_NAMES.search(page.names[i]))  # an article's own head
        x[i, 1], x[i, 2] = around or above[1], core or above[2]
        linked[i] = size[i] if page.tags[i] == "a" else 0
    for i in range(n - 1, 0, -1):
        if page.tags[i] not in SILENT:
            size[page.parent[i]] += size[i]
            linked[page.parent[i]] += linked[i]
    x[:, 0] = 1
    x[:, 3] = x[:, 2].any() & (x[:, 2] == 0)
    x[:, 6] = np.log1p(size) / 5
    x[:, 7] = linked / np.maximum(size, 1)
    x[:, 8] = size > 80
    return x


def forest_of(pages: list[Page]) -> Forest:
    starts = np.cumsum([0, *(len(p.tags) for p in pages)])
    parent = [np.where(np.array(p.parent) < 0, -1, np.array(p.parent) + s) for p, s in zip(pages, starts)]
    return Forest(np.concatenate(parent), np.concatenate([p.depth for p in pages]), np.concatenate([page_features(p) for p in pages]))


def declared_labels(page: Page) -> np.ndarray | None:
    """Labels of a page that declares its article by element: what lies in it, but for what surrounds articles."""
    if not CORE.intersection(page.tags):
        return None
    labels = np.zeros(len(page.tags), dtype=np.int64)
    for i in range(1, len(labels)):
        around = markup(page.tags[i], page.names[i])[0] or page.tags[i] in SILENT
        labels[i] = (page.tags[i] in CORE or labels[page.parent[i]]) and not around
    return labels


def grafted(html: str) -> Page:
    """The page with copies of what surrounds its article put into the article, as adverts and forms often are."""
    page = Page(html)
    core = next((i for i, tag in enumerate(page.tags) if tag in CORE), 0)
    copies: dict[int, int] = {}
    for i in range(1, len(page.tags)):
        above = copies.get(page.parent[i])
        if above is None and markup(page.tags[i], page.names[i])[0]:
            above = core
        if above is not None:
            copies[i] = len(page.tags)
            page.parent.append(above)
            page.depth.append(page.depth[above] + 1)
            page.tags.append(page.tags[i])
            page.names.append(page.names[i])
    page.pieces += [(copies[node], text) for node, text in page.pieces if node in copies]
    return page


def learn(pages: DataFrame, sample: int = 400, longest: int = 20_000) -> TreeModel:
    """Fit the model to about ``sample`` pages of at most ``longest`` characters that declare their article.

    Half of them are learnt with copies of their menus and adverts inside the article.
    Each page is learnt twice, the second time without the signs of an article in
    its markup, so that the model can also find articles by their text.
    """
    rows = pages.where(F.col("html").isNotNull() & (F.length("html") <= longest)).select("page_id", "html")
    drawn = F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) * F.lit(max(rows.count(), 1)) < F.lit(sample << 20)
    chosen = [r["html"] for r in rows.where(drawn).orderBy("page_id").collect()]
    parsed = [grafted(h) if i % 2 else Page(h) for i, h in enumerate(chosen)]
    labelled = [(p, y) for p in parsed if (y := declared_labels(p)) is not None]
    if not labelled:
        return TreeModel(np.array([-2.0, -8, 6, -6, 1, -1, 0.5, -3, 1]), np.array([[1.0, -1], [-1, 1]]))
    seen = forest_of([p for p, _ in labelled] * 2)
    seen.features[len(seen.features) // 2 :, 2:4] = 0
    return fit(seen, np.concatenate([y for _, y in labelled] * 2))


def main_text(page: Page, content: np.ndarray) -> str:
    """Text of the content elements: white space folded within blocks, blocks joined by an empty line."""
    silent = np.zeros(len(page.tags), dtype=bool)
    for i in range(1, len(silent)):
        silent[i] = silent[page.parent[i]] or page.tags[i] in SILENT
    whole = "".join(text if text == "\n" or (content[node] and not silent[node]) else "" for node, text in page.pieces)
    return "\n\n".join(block for b in whole.split("\n") if (block := re.sub(r"\s+", " ", b).strip()))


def extracted(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add text, the main text of each page; empty if the page is null or has none.  Other columns but html are kept."""
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, html = [], batch.column(len(kept))
            for at in range(0, len(html), 64):
                parsed = [Page(h.as_py() or "") for h in html[at : at + 64]]
                content = marginals(model, forest_of(parsed))[0] > 0.5
                ends = np.cumsum([len(p.tags) for p in parsed])
                texts += [main_text(p, c) for p, c in zip(parsed, np.split(content, ends[:-1]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, "text"])

    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return pages.select(*kept, "html").mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extracted(pages, learn(pages)).withColumn("n_chars", F.length("text").cast("long"))
