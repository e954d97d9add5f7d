"""The main text of web pages, told from menus, adverts and comments block by block.

A page is a sequence of leaf blocks: stretches of text that no block element
interrupts. A linear-chain conditional random field labels them as article or
other from the elements around each block, the names these carry, the shape of
the text and the label before. It is trained on labelled layouts and decoded by
Viterbi's algorithm.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that don't interrupt a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of the page, each with a pattern of its end tag.
SILENT = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "svg", "template", "title")}
# What an opening element ends when its end tag was left out, up to the element that holds both.
LEFT_OPEN = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
             "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
MAX_NAMES = 20
# Names that sites give to the elements of a page, for the layouts to choose from.
ELEMENT_NAMES = {
    "advert": "ad ads advert adverts advertisement adsense banner-ad promo promotion sponsor sponsored werbung anzeige publicite pub "
              "publicidad anuncio",
    "article": "article article-body story story-text post post-content entry entry-content content main-content text body-text "
               "artikel beitrag articulo contenido contenu",
    "comments": "comment comments comment-list reader-comments responses replies discussion disqus kommentare kommentar "
                "commentaires commentaire comentarios comentario",
    "footer": "footer site-footer bottom legal copyright colophon fusszeile pie",
    "header": "header site-header masthead top banner logo kopf cabecera",
    "menu": "menu nav navbar navigation top-nav breadcrumb breadcrumbs main-menu tabs navi",
    "notice": "notice cookie-notice cookies consent gdpr alert warning message paywall hinweis avis aviso",
    "related": "related related-posts related-links recommended more-stories read-more see-also popular trending",
    "share": "share sharing share-buttons social social-links follow tools",
    "sidebar": "sidebar side-bar aside widget widgets widget-area rail column-right",
    "signup": "newsletter signup sign-up subscribe subscription form login register contact-form",
}


@dataclass
class Block:
    text: str
    traits: set[str]


_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)")
# The rest of a tag; a > inside a quoted value doesn't end it.
_TAG_END = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""")
_NAMING = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_NAME = re.compile("[A-Z]?[^\\W\\d_A-Z]+|[A-Z]+")


class _Page:
    """Collects the blocks of one page, with the traits that ``known`` holds (all if None).

    Reads each character a fixed number of times, however broken the markup is.
    """

    def __init__(self, known: set[str] | None = None) -> None:
        self.known, self.blocks = known, []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.depth: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = 0
        self.in_link = self.after_heading = False

    def read(self, html: str) -> list[Block]:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._add_text(html[at:start])
            if tag := _TAG.match(html, start):
                rest = _TAG_END.match(html, tag.end())
                if not rest:
                    break
                at, name = rest.end(), tag[2].lower()
                if tag[1]:
                    self._end(name)
                elif name in SILENT:
                    if not (end := SILENT[name].search(html, at)):
                        break
                    at = end.start()
                else:
                    self._start(name, rest[1])
            elif html.startswith(("<!", "<?", "</"), start):
                mark = "-->" if html.startswith("<!--", start) else ">"
                if (end := html.find(mark, start + 2)) < 0:
                    break
                at = end + len(mark)
            else:
                self._add_text("<")
                at = start + 1
        else:
            self._add_text(html[at:])
        self._end_block()
        return self.blocks

    def _add_text(self, text: str) -> None:
        if text:
            self.text.append(unescape(text) if "&" in text else text)
            if self.in_link:
                self.linked += len(text)

    def _known(self, traits: set[str]) -> set[str]:
        return traits if self.known is None else traits & self.known

    def _end_block(self) -> None:
        if not self.text:
            return
        words = "".join(self.text).split()
        if words:
            text, (tag, around) = " ".join(words), self.open[-1]
            traits = {"block", f"is {tag}", f"words {min(len(words).bit_length(), 6)}",
                      f"linked {round(3 * min(self.linked / len(text), 1))}", f"ends {text[-1] in '.!?:'}",
                      f"after heading {self.after_heading}", f"copyright {'©' in text}"}
            if len(words) <= 12:
                traits.update(f"word {w.strip('.,:').lower()}" for w in words)
            self.blocks.append(Block(text, self._known(traits) | around))
            self.after_heading |= tag == "h1"
        self.text, self.linked = [], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost of ``tags`` unless one of ``within`` lies between."""
        if not any(self.depth[t] for t in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in within:
                return
            if self.open[i][0] in tags:
                for tag, _ in self.open[i:]:
                    self.depth[tag] -= 1
                del self.open[i:]
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in INLINE:
            return
        self._end_block()
        if self.depth["p"]:
            self._close({"p"}, set())
        if tag in LEFT_OPEN:
            self._close(*LEFT_OPEN[tag])
        if tag in VOID:
            return
        traits = {f"in {tag}"}
        if "=" in attributes and tag not in ("html", "body"):
            names = " ".join(max(found) for found in _NAMING.findall(attributes))
            traits.update(f"named {n.lower()}" for n in _NAME.findall(names[:1000])[:MAX_NAMES])
        around = self.open[-1][1]
        new = self._known(traits) - around
        self.open.append((tag, around | new if new else around))
        self.depth[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag not in INLINE and tag not in SILENT:
            self._end_block()
            if self.depth[tag]:
                self._close({tag}, set())


def page_blocks(html: str | None, known: set[str] | None = None) -> list[Block]:
    """The leaf blocks of a whole page in order; none for a null or empty one."""
    return _Page(known).read(html or "")


@dataclass
class BlockLabeller:
    """The trained field: gains of labelling a block as article, by trait, and of label pairs."""

    gains: dict[str, float]
    start: list[float]
    steps: list[list[float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks together (Viterbi)."""
        if not blocks:
            return []
        (oo, oa), (ao, aa) = self.steps
        other, article, came = *self.start, []
        for i, block in enumerate(blocks):
            if i:
                came.append((article + ao > other + oo, article + aa >= other + oa))
                other, article = max(other + oo, article + ao), max(other + oa, article + aa)
            article += sum(map(self.gains.__getitem__, block.traits))
        labels = [article > other]
        for before in reversed(came):
            labels.append(before[labels[-1]])
        return labels[::-1]


def filled_layouts(copies: int, seed: int = 1) -> list[str]:
    """Every layout ``copies`` times, each time with other made-up words and element names."""
    rng = random.Random(seed)

    def words(match: re.Match) -> str:
        count = max(round(int(match[1]) * rng.uniform(0.5, 1.7)), 1)
        out = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(count)]
        return " ".join(out).capitalize() + ("." if rng.random() < (0.9 if count > 8 else 0.3) else "")

    layouts = resources.files(__package__).joinpath("page_layouts.html").read_text(encoding="utf-8").splitlines()[1:]
    named = [re.sub(r"\[(\w+)\]", lambda m: rng.choice(ELEMENT_NAMES[m[1]].split()), x) for _ in range(copies) for x in layouts]
    return [re.sub(r"\{(\d+)\}", words, layout) for layout in named]


def _expected(gains: np.ndarray, start: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label per block, and of each label pair summed over neighbours."""
    odds = np.exp(np.clip(np.stack([np.zeros_like(gains), gains], 1), -30, 30))
    move, n = np.exp(steps), len(gains)
    ahead, behind = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = np.exp(start) * odds[0]
    for i in range(1, n):
        ahead[i] = (ahead[i - 1] / ahead[i - 1].sum()) @ move * odds[i]
    for i in range(n - 2, -1, -1):
        behind[i] = move @ (behind[i + 1] * odds[i + 1])
        behind[i] /= behind[i].sum()
    each = ahead * behind
    pairs = ahead[:-1, :, None] * move * (odds[1:] * behind[1:])[:, None, :]
    return each / each.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def train_labeller(pages: list[tuple[list[Block], list[bool]]], epochs: int = 12, rate: float = 0.3,
                   decay: float = 1e-3, least: int = 5, seed: int = 1) -> BlockLabeller:
    """Fit the field to labelled pages by adaptive gradient steps on their likelihood.

    Traits on fewer than ``least`` blocks are left out.
    """
    seen = Counter(t for blocks, _ in pages for b in blocks for t in b.traits)
    index = {t: i for i, t in enumerate(sorted(t for t, n in seen.items() if n >= least))}
    data = []
    for blocks, labels in pages:
        pairs = [(i, index[t]) for i, b in enumerate(blocks) for t in sorted(b.traits) if t in index]
        data.append((np.array(pairs).reshape(-1, 2).T, np.array(labels, int)))
    gains, start, steps = np.zeros(len(index)), np.zeros(2), np.zeros((2, 2))
    sums = [np.full_like(x, 1e-2) for x in (gains, start, steps)]
    order = random.Random(seed)
    for _ in range(epochs):
        order.shuffle(data)
        for (block, trait), labels in data:
            each, pairs = _expected(np.bincount(block, gains[trait], len(labels)), start, steps)
            true_pairs = np.zeros((2, 2))
            np.add.at(true_pairs, (labels[:-1], labels[1:]), 1)
            slope = np.bincount(trait, (each[:, 1] - labels)[block], len(gains))
            for value, total, grad in ((gains, sums[0], slope + decay * gains),
                                       (start, sums[1], each[0] - np.eye(2)[labels[0]]), (steps, sums[2], pairs - true_pairs)):
                total += grad * grad
                value -= rate * grad / np.sqrt(total)
    return BlockLabeller({t: float(gains[i]) for t, i in index.items()}, start.tolist(), steps.tolist())


def labelled_blocks(html: str) -> tuple[list[Block], list[bool]]:
    """Blocks of a filled layout without its marks, and whether they belong to the article."""
    blocks = page_blocks(html)
    labels = ["in y" in b.traits and "in n" not in b.traits for b in blocks]
    return [Block(b.text, b.traits - {"in y", "in n", "is y", "is n"}) for b in blocks], labels


def default_labeller() -> BlockLabeller:
    """The field trained on the labelled layouts that come with the library."""
    return train_labeller([labelled_blocks(page) for page in filled_layouts(20)])


def main_text(html: str | None, labeller: BlockLabeller) -> str:
    """The article blocks of one page, joined by an empty line."""
    blocks = page_blocks(html, labeller.gains.keys())
    return "\n\n".join(b.text for b, article in zip(blocks, labeller.label(blocks)) if article)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page, from its whole ``html``.

    Character references are decoded, and white space inside a block becomes one
    space. A null or empty page, or one without an article, has an empty text. Equal
    pages get equal texts; other columns are ignored.
    """
    labeller = labeller or default_labeller()

    def texts(batches):
        for batch in batches:
            found = [main_text(html.as_py(), labeller) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(found, pa.string()),
                 pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
