"""Main text extraction: score DOM nodes with boosted trees, then decode a consistent selection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.arrays import split_by_size
from feedtally.llm.boosting import BoostedTrees
from feedtally.llm.html.features import Forest, extract_node_features
from feedtally.llm.workers import BATCH_BYTES, annotate, ship_library


@dataclass(frozen=True)
class MainTextExtractor:
    """Picklable model that predicts whether a DOM node contains main text."""

    trees: BoostedTrees

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_nodes: int = 120_000) -> MainTextExtractor:
        """Train on pages with `html` and main `text` (one block per line) columns.

        Parsing and feature extraction run on the executors. The model is fitted on a hash-based
        sample of at most `max_nodes` nodes. Rows with a null in either column are ignored. With no
        training examples, the model keeps all text.
        """
        ship_library(labelled_df.sparkSession)
        pages_df = labelled_df.select(F.col("html").cast("binary"), "text").dropna()
        hashed_df = pages_df.withColumn("page", F.xxhash64("html"))
        nodes_df = hashed_df.mapInArrow(
            _build_training_examples,
            "page LONG, node LONG, label BOOLEAN, features BINARY",
        )
        sample = (
            nodes_df.orderBy(F.xxhash64("page", "node"), "label")
            .limit(max_nodes)
            .toArrow()
        )
        values = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
        n_features = len(extract_node_features(Forest([b""])))
        features = np.ascontiguousarray(values.reshape(-1, n_features).T)
        return cls(BoostedTrees.fit(features, sample["label"].to_numpy().astype(float)))

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Add a `text` column with the main blocks of the full `html`, one per line in page order.

        Character references are decoded and whitespace within a block is collapsed. A line break
        ends a block. Null, empty and textless pages produce an empty string, and malformed HTML is
        parsed on a best-effort basis. Identical pages get identical results. An existing `text`
        column is replaced; all other columns are preserved.
        """
        return annotate(
            pages_df,
            lambda batch: [self.main_texts(batch)],
            "text STRING",
            F.col("html"),
        )

    def main_texts(self, pages: list[bytes]) -> list[str]:
        """Return the main text of each page in a batch."""
        forest = Forest(pages)
        log_odds = self.trees.log_odds(extract_node_features(forest))
        keep_mask = (decode(forest, log_odds) & (forest.chars > 0)).tolist()
        spans = zip(
            forest.roots.tolist(), forest.end[forest.roots].tolist(), strict=True
        )
        return [
            "\n".join(compress(forest.texts[start:end], keep_mask[start:end]))
            for start, end in spans
        ]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node selection that satisfies the tree constraints.

    A selected node's parent must be selected, as must at least one child of a selected element.
    A bottom-up pass computes each subtree's best score given that its root is selected; the
    selection is then recovered top-down.
    """
    parents = forest.parent.tolist()
    scores = log_odds.tolist()
    best_child = [-1] * len(scores)
    for node in reversed(range(len(scores))):
        if best_child[node] >= 0:
            scores[node] += min(scores[best_child[node]], 0.0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0.0)
            if best_child[parent] < 0 or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    is_candidate = (np.array(scores) >= 0) | (
        np.array(best_child)[forest.parent] == forest.index
    )
    return is_candidate[forest.nearest(~is_candidate)]


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node, labelled true if a block in its subtree matches a main text line."""
    for batch in batches:
        for batch_slice in split_by_size(
            pc.binary_length(batch["html"]).to_numpy(), BATCH_BYTES
        ):
            pages = batch[batch_slice]
            forest = Forest(pages["html"].to_pylist())
            main_lines = [
                set(text.split("\n")) - {""} for text in pages["text"].to_pylist()
            ]
            blocks = zip(forest.texts, forest.page, strict=True)
            is_main = np.array([text in main_lines[page] for text, page in blocks])
            yield pa.record_batch(
                {
                    "page": pages["page"].take(forest.page),
                    "node": forest.index - forest.root,
                    "label": forest.below(is_main) > 0,
                    "features": [
                        node.tobytes()
                        for node in extract_node_features(forest).T.copy()
                    ],
                }
            )
