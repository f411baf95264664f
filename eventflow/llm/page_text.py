"""The main text of web pages, told apart from menus, notices and the like by a conditional random field.

A page is cut into its leaf blocks: runs of text without a block-level tag inside. Each block has
features of the elements around it (tags, classes, roles) and of its text (length, links,
punctuation). A linear-chain conditional random field, trained on pages with known main text,
weighs them together with the labels of neighbouring blocks; the best labelling of a whole page
(Viterbi) decides which blocks stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import whole

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav ol optgroup option p pre section "
    "select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never shown as text.
UNSEEN_TAGS = frozenset("iframe noscript object script style svg template textarea title".split())
EMPTY_TAGS = frozenset(("hr",))
#: Open elements that end where another begins; any block ends a paragraph.
ENDED_BY = {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "option": {"option"},
    "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"},
}
#: A comment, a declaration, or a tag with its slash, name and attributes. Quotes only count after an equals sign.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z))""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLANK = re.compile(r"[\x20\x09-\x0D]+")

MAX_PAGES = 2000
STEPS = 150
STEP_SIZE = 0.1
DECAY = 1e-3


@lru_cache(maxsize=1 << 14)
def element_features(tag: str, attributes: str) -> frozenset[str]:
    """An element's tag and the words of its class, id, role and item property."""
    names = " ".join(NAMES.findall(attributes))
    return frozenset([f"in:{tag}", *(f"named:{part.lower()}" for part in NAME_PART.findall(names))])


def text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return [
        "any", f"words:{min(words.bit_length(), 7)}", f"linked:{0 if not linked else 1 + 3 * min(linked, len(text)) // len(text)}",
        f"ends:{'stop' if text[-1] in '.!?…:;。！？' else 'letter' if text[-1].isalpha() else 'other'}",
        f"starts:{'upper' if text[0].isupper() else 'lower' if text[0].islower() else 'digit' if text[0].isdigit() else 'other'}",
        *(f"has:{mark}" for mark in "©·|»," if mark in text),
    ]


def page_blocks(html: str) -> list[tuple[str, list[str]]]:
    """(text, features) of a page's leaf blocks in order, with character references decoded and white space collapsed."""
    blocks: list[tuple[str, list[str]]] = []
    around: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = BLANK.sub(" ", "".join(parts)).strip(" ")
        if text:
            tag, features = around[-1]
            blocks.append((text, [*text_features(text, linked), f"parent:{tag}", *features]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            linked += len(text) * in_link

    while found := TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if tag in UNSEEN_TAGS and not closing:
            over = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = over.start() if over else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            if closing:
                place = next((k for k in range(len(around) - 1, 0, -1) if around[k][0] == tag), 0)
                del around[place or len(around) :]
            elif tag not in EMPTY_TAGS:
                while around[-1][0] in ENDED_BY.get(tag, {"p"}):
                    around.pop()
                own, outer = element_features(tag, attributes), around[-1][1]
                around.append((tag, outer if own <= outer else outer | own))
    add(html[at:])
    end_block()
    return blocks


@dataclass
class Chain:
    """Weights of the random field: of each feature for main text, and of each label (0, 1) after another."""

    features: dict[str, float]
    after: list[list[float]]

    def labels(self, blocks: list[tuple[str, list[str]]]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        weight, after = self.features.get, self.after
        back, other, main = [], 0.0, None
        for _, features in blocks:
            own = sum(weight(f, 0.0) for f in features)
            if main is None:
                main = own
                continue
            to_other, to_main = main + after[1][0] > other + after[0][0], main + after[1][1] > other + after[0][1]
            back.append((int(to_other), int(to_main)))
            other, main = (main + after[1][0] if to_other else other + after[0][0]), own + (main + after[1][1] if to_main else other + after[0][1])
        if main is None:
            return []
        path = [int(main > other)]
        for step in reversed(back):
            path.append(step[path[-1]])
        return path[::-1]


def known_labels(blocks: list[tuple[str, list[str]]], text: str) -> list[int]:
    """Which blocks make up the known main text, a line for each block, in page order."""
    lines, labels, at = text.split("\n"), [], 0
    for block, _ in blocks:
        labels.append(int(at < len(lines) and block == lines[at]))
        at += labels[-1]
    return labels


def trained_chain(pages: list[tuple[str, str]]) -> Chain:
    """Weights under which the known labels of the pages (html, main text) are most likely.

    Follows the gradient of the penalised log-likelihood with Adam steps, all pages at once: the
    forward and backward sums of a page give each block's probability of being main text.
    """
    read = [(blocks, known_labels(blocks, text)) for html, text in pages if (blocks := page_blocks(html))]
    names = {f: k for k, f in enumerate(sorted({f for blocks, _ in read for _, features in blocks for f in features}))}
    longest = max((len(b) for b, _ in read), default=0)
    label, inside = np.zeros((len(read), longest), np.int64), np.zeros((len(read), longest), bool)
    place, feature = [], []
    for row, (blocks, labels) in enumerate(read):
        label[row, : len(labels)], inside[row, : len(labels)] = labels, True
        for column, (_, features) in enumerate(blocks):
            place += [row * longest + column] * len(features)
            feature += [names[f] for f in features]
    place, feature = np.array(place, np.int64), np.array(feature, np.int64)
    weights, mean, spread = (np.zeros(len(names) + 4) for _ in range(3))
    both = inside[:, 1:] & inside[:, :-1]
    seen = np.bincount((2 * label[:, :-1] + label[:, 1:])[both], minlength=4)
    for step in range(1, STEPS + 1 if read else 1):
        own = np.bincount(place, weights[feature], label.size).reshape(label.shape)
        scores = np.stack([np.zeros_like(own), own], 2)
        after = weights[-4:].reshape(2, 2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for k in range(1, longest):
            moved = np.logaddexp.reduce(forward[:, k - 1, :, None] + after, axis=1) + scores[:, k]
            forward[:, k] = np.where(inside[:, k, None], moved, forward[:, k - 1])
            j = longest - 1 - k
            moved = np.logaddexp.reduce(after + (scores[:, j + 1] + backward[:, j + 1])[:, None, :], axis=2)
            backward[:, j] = np.where(inside[:, j + 1, None], moved, 0.0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * inside
        joint = forward[:, :-1, :, None] + after + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected = np.exp(joint[both]).sum(0).ravel()
        slope = np.append(np.bincount(feature, (label * inside - main).ravel()[place], len(names)), seen - expected) / len(read) - DECAY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Chain({f: float(weights[k]) for f, k in names.items()}, weights[-4:].reshape(2, 2).tolist())


def main_texts(pages: DataFrame, labelled: DataFrame, html: str = "html", max_pages: int = MAX_PAGES) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text``, one line for each block.

    ``labelled`` has pages (html) with their known main text (text: a line for each block, as
    this function writes it); at most ``max_pages`` of them, those with the smallest hash, train
    the model. Without any, no block counts as main text. A null or empty page, or one without
    main text, gets ''. An input column ``text`` is replaced; repeated rows are treated alike.
    """
    known = labelled.select(whole(F.col("html")).alias("html"), whole(F.col("text")).alias("text"))
    chain = trained_chain([tuple(r) for r in known.orderBy(F.xxhash64("html", "text"), "html", "text").limit(max_pages).collect()])

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(list(extracted(column, chain)), pa.string())

    own = [c for c in pages.columns if c.lower() != "text"]
    return pages.select(*own, extract(whole(F.col(html))).alias("text"))


def extracted(column: pa.Array, chain: Chain) -> Iterator[str]:
    for page in column:
        blocks = page_blocks(page.as_py())
        yield "\n".join(text for (text, _), main in zip(blocks, chain.labels(blocks), strict=True) if main)
