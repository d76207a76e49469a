"""Extract the main text from HTML pages and remove boilerplate.

Boosted trees predict the log-odds that each node contains main text. Classifying nodes
independently could keep a paragraph inside a dropped sidebar, so decoding picks the most likely
labelling of the whole page in which every selected node has a selected parent.
"""

from collections.abc import Iterable, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.errors import InvalidModel
from wardlens.functions.columns import identifier
from wardlens.llm.arrays import as_bytes, run_offsets
from wardlens.llm.html.boosting import BoostedTrees
from wardlens.llm.html.dom import Forest
from wardlens.llm.html.features import Tree, node_features
from wardlens.llm.html.layouts import generate_example_pages
from wardlens.llm.tasks import Columns, map_slices, spread
from wardlens.operators.frames import require_columns


def extract_main_text(
    pages: DataFrame,
    model: BoostedTrees | None = None,
    carry: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `carry` columns, the main `text` extracted from `html`, and its `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. `<br>` ends a block. Scripts, styles, form controls and hidden
    elements are excluded. Null HTML, or a page without an article, yields an empty string.
    Rows are processed independently, without a shuffle.
    """
    require_columns(pages, [*carry, "html"])
    carry_cols = [
        identifier(name) for name in carry if name not in ("html", "text", "n_chars")
    ]
    schema = ", ".join(
        filter(None, [pages.select(*carry_cols).schema.toDDL(), "text string"])
    )
    input_df = spread(pages.selectExpr(*carry_cols, "string(html) AS html"))
    extract = partial(_extract_batch, model or default_model())
    text_df = map_slices(input_df, extract, schema, by="html")
    return text_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def fit_model(examples: Iterable[tuple[str, str]]) -> BoostedTrees:
    """Train on (HTML, main text) pairs with one text block per line. They must fit in memory."""
    examples = list(examples)
    if not examples:
        raise InvalidModel("Training an extractor takes at least one labelled page")
    forest = Forest.of([page for page, _ in examples])
    tree = Tree(forest)
    targets = {
        root: set(text.split("\n")) - {""}
        for root, (_, text) in zip(forest.roots, examples)
    }
    is_main = [text in targets[root] for text, root in zip(forest.texts, tree.root)]
    return BoostedTrees.fit(node_features(forest, tree), tree.below(is_main) > 0)


@cache
def default_model(pages: int = 2500) -> BoostedTrees:
    """Return a model trained on `pages` synthetic pages. Training is deterministic."""
    return fit_model(generate_example_pages(pages))


def extract_page_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    forest = Forest.of(pages)
    tree = Tree(forest)
    selected = np.flatnonzero(decode(tree, model.log_odds(node_features(forest, tree))))
    return [
        "\n".join(filter(None, map(forest.texts.__getitem__, nodes.tolist())))
        for nodes in np.split(selected, np.searchsorted(selected, forest.roots[1:]))
    ]


def decode(tree: Tree, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds. Selecting a node requires its parent."""
    scores = log_odds.copy()
    order = np.argsort(tree.depth, kind="stable")
    levels = np.split(order, run_offsets(tree.depth[order])[1:-1])
    for nodes in reversed(levels[1:]):
        np.add.at(scores, tree.parent[nodes], np.maximum(scores[nodes], 0))
    return tree.above(scores <= 0) == 0


def _extract_batch(model: BoostedTrees, batch: pa.RecordBatch) -> Columns:
    pages = [
        page.decode("utf-8-sig", "replace")
        for page in as_bytes(batch["html"]).to_pylist()
    ]
    return {
        **dict(zip(batch.column_names, batch.columns)),
        "text": extract_page_texts(pages, model),
    }
