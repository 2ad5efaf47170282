"""Extract the main text of web pages with a tree-structured graphical model.

The model has a few thousand weights and is trained on a bounded sample of labelled pages. Extraction needs no
shuffle: each task runs message passing over the trees of many pages at once, level by level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, xxhash64

from tapeloom.llm.batches import text_slices
from tapeloom.llm.corpus import hash_sample
from tapeloom.llm.dom import Kind, parse_pages
from tapeloom.llm.page_layouts import generate_labelled_layouts
from tapeloom.llm.tree_model import content_marginals, train

SAMPLE_PAGES = 5000
SAMPLE_BYTES = 32 * 2**20

BLOCK_SEPARATOR = "\n\n"


def generate_training_pages(spark: SparkSession) -> DataFrame:
    """Generate labelled pages in common layouts, for training on their own or alongside hand-labelled pages."""
    return spark.createDataFrame(
        generate_labelled_layouts(), "html string, text string"
    )


def fit_extractor(
    labelled_pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
) -> np.ndarray:
    """Fit the model weights on pairs of ``html`` and the main ``text`` that ``extract_main_text`` should return.

    Trains on a hash-based sample capped at ``sample_pages`` pages and ``sample_bytes`` bytes. Rows with a null
    in either column are ignored. Raises ``ValueError`` if the sample is empty.
    """
    pages = labelled_pages.select("html", "text").dropna()
    sampled_pages = hash_sample(pages, pages.count(), sample_pages, "html")
    running_bytes = F.sum(octet_length("html") + octet_length("text")).over(
        Window.orderBy(xxhash64("html"))
    )
    sample = sorted(
        sampled_pages.withColumn("bytes", running_bytes)
        .where(col("bytes") <= sample_bytes)
        .collect()
    )
    if not sample:
        raise ValueError("The extractor needs at least one labelled page.")
    forest = parse_pages(row["html"] for row in sample)
    content_blocks = [set(row["text"].split(BLOCK_SEPARATOR)) - {""} for row in sample]
    return train(
        forest,
        np.array(
            [
                text in content_blocks[page]
                for text, page in zip(forest.texts, forest.page)
            ]
        ),
    )


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace the ``text`` column with the main text of ``html``, preserving all rows and other columns.

    The text consists of the blocks with a content probability above 0.5, in page order and joined by a blank line.
    Character references are decoded, and whitespace within a block, including a single line break, becomes one space.
    Null pages, empty pages and pages without an article yield an empty string. Malformed or truncated markup is parsed
    best-effort, with no length or depth limit. Duplicate rows get the same text, and empty input returns no rows.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for rows in text_slices(html)
                for text in predict_main_texts(html[rows].to_pylist(), weights)
            ]
        )

    return pages.withColumn("text", arrow_udf(extract, "string")("html"))


def predict_main_texts(pages: list[str | None], weights: np.ndarray) -> list[str]:
    forest = parse_pages(pages)
    content_nodes = np.flatnonzero(
        (forest.kind == Kind.TEXT) & (content_marginals(forest, weights) > 0.5)
    )
    blocks: list[list[str]] = [[] for _ in pages]
    for node, page in zip(content_nodes.tolist(), forest.page[content_nodes].tolist()):
        blocks[page].append(forest.texts[node])
    return [BLOCK_SEPARATOR.join(texts) for texts in blocks]
