"""The main text of web pages: boosted trees judge the elements, the page's tree settles conflicts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.boosted_trees import Trees, fit_trees
from reelrank.llm.page_layouts import Layouts
from reelrank.llm.page_tree import PageTree
from reelrank.llm.tables import whole_text
from reelrank.session import ship_package

#: Labelled layouts that the model learns from.
LAYOUTS = 800
#: Elements around everything, which are never dropped.
FRAME = {"page", "html", "body"}


class Model(NamedTuple):
    scores: dict[str, float]
    trees: Trees


def train_model(layouts: int = LAYOUTS) -> Model:
    """Learn how far each tag and attribute word speaks for main text, and the trees on all features."""
    source = Layouts()
    pages = [PageTree(source.page()) for _ in range(layouts)]
    seen: dict[str, Counter] = {"0": Counter(), "1": Counter()}
    for element in (e for page in pages for e in page.elements if e.main):
        seen[element.main].update({"<" + element.tag, *element.names})
    scores = {name: float(np.log((seen["1"][name] + 1) / (seen["0"][name] + 1))) for name in seen["0"] | seen["1"]}
    known = [np.array([bool(e.main) for e in page.elements]) for page in pages]
    table = np.concatenate([page.features(scores)[k] for page, k in zip(pages, known, strict=True)])
    labels = np.array([e.main == "1" for page in pages for e in page.elements if e.main], float)
    return Model(scores, fit_trees(table, labels))


@lru_cache(maxsize=1)
def default_model() -> Model:
    return train_model()


def decode(page: PageTree, chances: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which nothing inside a dropped element is kept."""
    chances = np.clip(chances, 1e-4, 1 - 1e-4)
    dropped, kept = np.log(1 - chances), np.log(chances)
    for i in range(len(chances) - 1, 0, -1):
        above = page.elements[i].parent
        kept[above] += max(kept[i], dropped[i])
        dropped[above] += dropped[i]
    chosen = np.zeros(len(chances), bool)
    for i, element in enumerate(page.elements):
        chosen[i] = element.tag in FRAME or (chosen[element.parent] and kept[i] >= dropped[i])
    return chosen


def extract(htmls: list[str], model: Model) -> list[str]:
    """The main text of each page."""
    pages = [PageTree(html) for html in htmls]
    sizes = np.cumsum([len(page.elements) for page in pages])[:-1]
    chances = model.trees.probabilities(np.concatenate([page.features(model.scores) for page in pages]))
    texts = []
    for page, own in zip(pages, np.split(chances, sizes), strict=True):
        chosen = decode(page, own)
        texts.append("\n".join(text for at, text in page.blocks() if chosen[at]))
    return texts


def extract_main_text(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """The article of each page without menus, headers, footers, notices, adverts, forms and comments.

    Returns one row per input row: page_id, url, text and n_chars.  Character
    references are decoded, white space inside a block becomes one space, and
    blocks are joined by line feeds.  A null or empty page has an empty text;
    broken markup is read as far as it goes; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    model = model or default_model()

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            htmls, found = batch["html"].tolist(), []
            for a in range(0, len(htmls), 256):
                found += extract(htmls[a : a + 256], model)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found})

    found = pages.select("page_id", "url", whole_text("html")).mapInPandas(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
