"""Extract the main text of web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is parsed into text blocks. A block's features are its word count and link density, those of its neighbours,
whether it is among the siblings with the most words, and a few flags derived from semantic markup. A decision tree,
trained on a small table of labelled pages, classifies each block as content or boilerplate. The training set also
includes each page with its semantic markup stripped, so the tree does not depend on that markup. Only HTML parsing
runs in Python: feature extraction, prediction and concatenation are SQL expressions over each page's array of blocks,
so no shuffle is needed.
"""

import re
import tomllib
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tourlake.llm.frames import to_valid_utf8
from tourlake.llm.text_blocks import extract_text_blocks

_BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, link_density: double, in_article: boolean, in_frame: boolean, "
    "in_aside: boolean, is_heading: boolean, is_prose: boolean, in_wordiest: boolean>>"
)
# SQL expressions for block `b` at index `i` of `blocks`. Order matters: ties between splits go to the earlier feature.
FEATURES = {
    "in_aside": "int(b.in_aside)",
    "in_article": "int(b.in_article)",
    "beside_article": "int(has_article AND NOT b.in_article)",
    "in_frame": "int(b.in_frame)",
    "in_wordiest": "int(b.in_wordiest)",
    "is_heading": "int(b.is_heading)",
    "is_prose": "int(b.is_prose)",
    "link_density": "b.link_density",
    "words": "b.words",
    "previous_words": "coalesce(get(blocks, i - 1).words, 0)",
    "next_words": "coalesce(get(blocks, i + 1).words, 0)",
    "previous_link_density": "coalesce(get(blocks, i - 1).link_density, 0)",
    "next_link_density": "coalesce(get(blocks, i + 1).link_density, 0)",
}

# Minimum impurity decrease for a split, weighted by block count, to avoid overfitting to a single outlier.
_MIN_SPLIT_GAIN = 1.0
_SEMANTIC_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role|itemprop)=(?:"[^"]*"|'[^']*')"""
)
_SEMANTIC_TAGS = re.compile(
    r"(</?)(?:article|aside|dialog|footer|form|header|main|menu|nav|section)\b"
)


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans indicating whether to keep the block."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def extract_main_text(
    pages: DataFrame, tree: Split | bool | None = None, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all blocks classified as content, in page order and separated by blank lines.

    The default tree is trained on ``labelled_pages``. Character references are decoded and whitespace within a block
    is collapsed. One ``<br>`` becomes a space and two end a block. Null pages, empty pages and pages with no article
    yield an empty string, and malformed markup is parsed on a best-effort basis. Rows are processed independently, so
    duplicates are preserved and page length is limited only by task memory. An existing ``text`` column is replaced;
    all other columns are preserved.
    """
    if tree is None:
        tree = fit_block_tree(labelled_pages(pages.sparkSession))
    text_expr = f"array_join(filter(blocks, (b, i) -> {_tree_to_sql(tree)}).text, '\\n\\n') AS text"
    passthrough_expr = (
        "given.* EXCEPT (text)"
        if "text" in map(str.lower, pages.columns)
        else "given.*"
    )
    return _parse_blocks(pages, html, F.struct("*").alias("given")).selectExpr(
        passthrough_expr, text_expr
    )


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training set: synthetic pages in common layouts (``html``) and their articles (``text``).

    Each page appears twice: once unchanged and once with its semantic markup stripped by ``without_marks``.
    """
    pages = tomllib.loads(
        files(__package__).joinpath("labelled_pages.toml").read_text("utf-8")
    )["page"]
    stripped_pages = [page | {"html": without_marks(page["html"])} for page in pages]
    return spark.createDataFrame(pa.Table.from_pylist(pages + stripped_pages))


def without_marks(html: str) -> str:
    """Replace semantic tags with ``div`` and remove ``class``, ``id``, ``role`` and ``itemprop`` attributes."""
    return _SEMANTIC_TAGS.sub(r"\1div", _SEMANTIC_ATTRIBUTES.sub("", html))


def fit_block_tree(
    training_pages: DataFrame, *, max_depth: int = 8, max_blocks: int = 200_000
) -> Split | bool:
    """Train the block classifier on pages (``html``) and their articles (``text``, one block per line).

    At most ``max_blocks`` blocks are sampled by hash and collected to the driver. If there are no training blocks,
    the tree keeps every block.
    """
    content_blocks = F.coalesce(F.split("text", "\n"), F.array()).alias("wanted")
    features = ", ".join(FEATURES.values())
    example_expr = f"struct(array_contains(wanted, b.text) AS keep, array({features}) AS features, b.text)"
    examples = _parse_blocks(training_pages, "html", content_blocks).selectExpr(
        f"inline(transform(blocks, (b, i) -> {example_expr}))"
    )
    rows = (
        examples.orderBy(F.xxhash64("text", "features"))
        .limit(max_blocks)
        .drop("text")
        .collect()
    )
    return _grow_tree(
        np.array([row.features for row in rows]),
        np.array([row.keep for row in rows], bool),
        max_depth,
    )


def _parse_blocks(pages: DataFrame, html: str, passthrough_col: Column) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    @F.arrow_udf(_BLOCKS_SCHEMA)
    def parse_html(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_blocks(page.as_py()) for page in html_batch], arrow_type
        )

    parsed = pages.select(
        passthrough_col, parse_html(to_valid_utf8(html)).alias("blocks")
    )
    return parsed.selectExpr(
        "*", "exists(blocks, b -> b.in_article AND NOT b.in_aside) AS has_article"
    )


def _grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> Split | bool:
    """Split recursively to minimise Gini impurity, stopping at ``max_depth`` or a gain below ``_MIN_SPLIT_GAIN``."""
    candidates = []
    if max_depth and labels.any() and not labels.all():
        for feature_index, values in enumerate(features.T):
            distinct, bin_indices = np.unique(values, return_inverse=True)
            low = np.cumsum(np.bincount(bin_indices))[:-1]
            positives_low = np.cumsum(np.bincount(bin_indices, labels))[:-1]
            high = len(labels) - low
            positives_high = labels.sum() - positives_low
            impurity = positives_low * (1 - positives_low / low) + positives_high * (
                1 - positives_high / high
            )
            candidates += zip(
                impurity.round(9),
                [feature_index] * len(low),
                (distinct[:-1] + distinct[1:]) / 2,
            )
    if (
        not candidates
        or labels.sum() * (1 - labels.mean()) - min(candidates)[0] < _MIN_SPLIT_GAIN
    ):
        return bool(2 * labels.sum() >= len(labels))
    _, feature_index, threshold = min(candidates)
    is_low = features[:, feature_index] <= threshold
    low, high = (
        _grow_tree(features[mask], labels[mask], max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return (
        low
        if low is high
        else Split(list(FEATURES)[feature_index], float(threshold), low, high)
    )


def _tree_to_sql(tree: Split | bool) -> str:
    if isinstance(tree, bool):
        return str(tree)
    return f"IF({FEATURES[tree.feature]} <= {tree.threshold!r}D, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
