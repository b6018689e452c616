"""Main text extraction from web pages, using a linear-chain CRF over the DOM's leaf blocks."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm import crf
from tallystar.llm.corpus import bounded_sample, sanitized_text
from tallystar.llm.web.blocks import Page
from tallystar.llm.web.features import block_features
from tallystar.llm.web.layouts import generate_synthetic_page, self_labelled
from tallystar.llm.workers import Batches, sizes_to_offsets, map_batches, map_column
from tallystar.sources.scratch import materialize, release

MAX_PAGES = 2_400
TRAINING_STEPS = 120

_LEARNING_RATE = 0.25
_L2 = 0.5
_LAYOUTS_PER_PAGE = 5

# Feature names, indexed by page and then by block.
PageFeatures = Sequence[Sequence[Sequence[str]]]


class _SequenceBatch:
    """The flattened blocks of multiple pages, with each block's in-vocabulary feature IDs."""

    def __init__(self, pages: PageFeatures, feature_index: dict[str, int]) -> None:
        self._sizes = np.array([len(page) for page in pages], np.int64)
        self.n_blocks = int(self._sizes.sum())
        feature_ids = [
            sorted(feature_index[name] for name in block if name in feature_index)
            for page in pages
            for block in page
        ]
        self.owners = np.repeat(
            np.arange(self.n_blocks), [len(block) for block in feature_ids]
        )
        self.features = np.array(
            [idx for block in feature_ids for idx in block], np.intp
        )

    def batches(
        self, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Bucket pages by length and yield each bucket's block indices, mask and emissions."""
        margins = np.bincount(self.owners, weights[self.features], self.n_blocks)
        offsets = sizes_to_offsets(self._sizes)
        pages_by_size = [page for page in np.argsort(self._sizes) if self._sizes[page]]
        for _, bucket in groupby(
            pages_by_size, lambda page: int(self._sizes[page]).bit_length()
        ):
            pages = list(bucket)
            steps = np.arange(self._sizes[pages].max())[:, None]
            mask = steps < self._sizes[pages]
            blocks = (offsets[pages] + steps) * mask
            yield blocks, mask, np.stack(
                [np.zeros(blocks.shape), margins[blocks]], axis=1
            )


@dataclass(frozen=True)
class BlockModel:
    """A CRF's feature index, feature weights (positive favours main text) and transitions."""

    numbers: dict[str, int]
    weights: crf.Weights

    @classmethod
    def train(
        cls, pages: PageFeatures, is_main: np.ndarray, steps: int
    ) -> "BlockModel":
        """Fit the model by maximizing the L2-regularized likelihood of the per-block labels."""
        names = sorted({name for page in pages for block in page for name in block})
        feature_index = {name: idx for idx, name in enumerate(names)}
        sequences = _SequenceBatch(pages, feature_index)

        def compute_gradients(weights: crf.Weights) -> crf.Weights:
            margin_grad = np.zeros(sequences.n_blocks)
            transitions = weights["transitions"]
            grads = {name: _L2 * value for name, value in weights.items()}
            for blocks, mask, emissions in sequences.batches(weights["features"]):
                emission_grad, transition_grad = crf.gradients(
                    emissions, transitions, is_main[blocks], mask
                )
                margin_grad[blocks[mask]] = emission_grad[:, 1][mask]
                grads["transitions"] += transition_grad
            grads["features"] += np.bincount(
                sequences.features, margin_grad[sequences.owners], len(names)
            )
            # Normalize the gradient: it shrinks about 1000x during training, so Adam's moment
            # estimates from the early steps would otherwise stall convergence.
            norm = np.linalg.norm(grads["features"]) or 1
            return {name: value / norm for name, value in grads.items()}

        weights = {"features": np.zeros(len(names)), "transitions": np.zeros((2, 2))}
        crf.minimize(weights, compute_gradients, steps, _LEARNING_RATE)
        return cls(feature_index, weights)

    def main_texts(self, html_docs: Sequence[str]) -> list[str]:
        """For each page, concatenate the blocks that Viterbi decoding labels as main text."""
        pages = [Page(html) for html in html_docs]
        sequences = _SequenceBatch(
            [block_features(page) for page in pages], self.numbers
        )
        is_main = np.zeros(sequences.n_blocks, bool)
        for blocks, mask, emissions in sequences.batches(self.weights["features"]):
            tags = crf.viterbi(emissions, self.weights["transitions"], mask)
            is_main[blocks[mask]] = tags[mask]
        predictions = iter(is_main.tolist())
        return [
            " ".join(block.text for block in page.blocks if next(predictions))
            for page in pages
        ]


def fit(
    labelled: DataFrame, max_pages: int = MAX_PAGES, steps: int = TRAINING_STEPS
) -> BlockModel:
    """Train on at most ``max_pages`` rows of ``html``, labelled by the texts in ``main_blocks``.

    Feature extraction runs on the executors; only features and labels are collected to the driver.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            features, labels = [], []
            for row in batch.to_pylist():
                page, main_blocks = Page(row["html"]), set(row["main_blocks"] or ())
                features.append(["\n".join(block) for block in block_features(page)])
                labels.append([block.text in main_blocks for block in page.blocks])
            feature_type = pa.list_(pa.string())
            label_type = pa.list_(pa.bool_())
            yield pa.record_batch(
                [pa.array(features, feature_type), pa.array(labels, label_type)],
                ["f", "l"],
            )

    pages = labelled.select(sanitized_text("html"), "main_blocks")
    sample = bounded_sample(pages, max_pages, F.xxhash64("html"))
    schema = "features array<string>, labels array<boolean>"
    rows = map_batches(sample, extract_features, schema).collect()
    is_main = np.array([label for row in rows for label in row.labels], np.uint8)
    page_features = [
        [[*map(sys.intern, block.split("\n"))] for block in row.features]
        for row in rows
    ]
    return BlockModel.train(page_features, is_main, steps)


def fit_without_annotations(pages: DataFrame, max_pages: int = MAX_PAGES) -> BlockModel:
    """Train on sampled pages labelled from their markup, plus synthetic pages using their text.

    At most ``max_pages`` pages are used. The number of synthetic pages is independent of crawl size.
    """
    sample_size = max_pages // (1 + _LAYOUTS_PER_PAGE)

    def build_training_set(batches: Batches) -> Batches:
        html_docs = [html for batch in batches for html in batch["html"].to_pylist()]
        real_pages = [example for example in map(self_labelled, html_docs) if example]
        texts = [main_blocks for _, main_blocks in real_pages] or [[]]
        synthetic_pages = [
            generate_synthetic_page(texts[n % len(texts)], n)
            for n in range(sample_size * _LAYOUTS_PER_PAGE)
        ]
        html, main_blocks = zip(*real_pages, *synthetic_pages, strict=True)
        yield pa.record_batch(
            {"html": html, "main_blocks": pa.array(main_blocks, pa.list_(pa.string()))}
        )

    sample = bounded_sample(
        pages.select(sanitized_text("html")), sample_size, F.xxhash64("html")
    )
    schema = "html string, main_blocks array<string>"
    labelled = materialize(map_batches(sample.coalesce(1), build_training_set, schema))
    model = fit(labelled, max_pages)
    release(labelled)
    return model


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. The text is empty for null HTML and for pages without an article. Null and duplicate
    IDs and URLs pass through, and other columns are dropped. No shuffle is required.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract_batch(html_docs: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                broadcast_model.value.main_texts(html_docs.to_pylist()), pa.string()
            )
        ]

    sanitized_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitized_text("html"),
    )
    return map_column(sanitized_pages, "html", extract_batch, "text string")
