"""Language identification using unigram models over a fixed public subword vocabulary.

Each language has its own distribution over subword pieces. A text's likelihood under a language is
summed over all segmentations of its words, so no single tokenization biases the result towards a language.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import packed, unpack_rows
from tillhouse.llm.lattice import (
    Lattice,
    Trie,
    read_pieces,
    split_words,
    build_trie_edges,
    filter_usable_pieces,
)
from tillhouse.llm.scratch import ScratchSpace
from tillhouse.llm.tasks import Batches, batch_udf, configure_llm_session
from tillhouse.operators.ordering import top_per_group

UNDETERMINED = "und"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Limits the size of the broadcast model, which stores one probability per language and piece.
MAX_LANGUAGES = 500

_PREDICTION_SCHEMA = "struct<lang: string, score: double, coverage: double>"
# Fraction of each language's probability mass distributed uniformly over all pieces.
_SMOOTHING = 0.01
# Maximum number of cells (nodes times languages) per lattice.
_LATTICE_CELLS = 1 << 18
# Expectation maximisation iterations, which let the rest of the text disambiguate short words.
_COVERAGE_STEPS = 3


@dataclass(frozen=True)
class LanguageModel:
    """A unigram language classifier. ``log_probs`` has one row per piece and one column per language."""

    pieces: list[bytes]
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        vocab_path: str | None = None,
        docs_per_language: int = 1000,
        iterations: int = 3,
    ) -> LanguageModel:
        """Learn piece probabilities from ``text`` and ``lang`` by expectation maximisation.

        ``vocab_path`` points to a ``.tiktoken`` file and defaults to ``DEFAULT_VOCABULARY`` in
        ``TOKENIZER_DIR``. Each language is trained on the ``docs_per_language`` distinct texts with the
        smallest hashes, and its prior is proportional to its total distinct text count. Rows with a null
        ``lang`` or no letters are dropped. If no rows remain, the model has no languages.
        """
        spark = configure_llm_session(labelled_df.sparkSession)
        pieces = filter_usable_pieces(
            read_pieces(
                vocab_path
                or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            )
        )
        valid_df = labelled_df.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        examples_df = valid_df.select("lang", "text", F.xxhash64("text").alias("draw"))
        with ScratchSpace(spark) as scratch:
            stats = _collect_language_stats(
                scratch.table(examples_df.select("lang", "draw").distinct()),
                docs_per_language,
            )
            # Start with all segmentations of a word equally likely.
            log_probs = np.zeros((len(pieces), len(stats)))
            if stats:
                language_index = (
                    F.array_position(F.lit([row.lang for row in stats]), F.col("lang"))
                    - 1
                ).cast("int")
                hash_cutoff = F.get(
                    F.array(*(F.lit(row.last_draw).cast("long") for row in stats)),
                    language_index,
                )
                sampled_df = examples_df.filter(
                    F.col("draw") <= hash_cutoff
                ).dropDuplicates(["lang", "draw"])
                training_df = sampled_df.select(
                    language_index.alias("language"), "text"
                )
                words_df = training_df.mapInArrow(
                    _count_words, "language int, word binary, count long"
                )
                words_df = scratch.table(
                    words_df.groupBy("language", "word").agg(
                        F.sum("count").alias("count")
                    )
                )
                edges = build_trie_edges(pieces)
                for _ in range(iterations):
                    log_probs = _reestimate(words_df, edges, log_probs)
        text_counts = np.array([row.texts for row in stats], float)
        return cls(
            pieces,
            [row.lang for row in stats],
            np.log(text_counts / text_counts.sum()),
            log_probs,
        )

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, with its ``score`` and ``coverage``.

        ``score`` is the posterior probability among known languages, which is near 1 for any long text.
        ``coverage`` is the fraction of the text attributed to any known language rather than to random
        letters. It is low for unknown scripts and encoded data, and stays high for a mix of known languages.

        Returns ``und`` with both metrics at 0 if the text is null or has no letters, or if the model has
        no languages. Ties are broken alphabetically. Each prediction depends only on the row's text.
        Existing columns with the output names are overwritten; other columns are preserved.
        """
        sc = configure_llm_session(docs_df.sparkSession).sparkContext
        log_probs_with_background = np.column_stack(
            [self.log_probs, _background_log_probs(self.pieces)]
        )
        broadcast_model = sc.broadcast(
            (build_trie_edges(self.pieces), log_probs_with_background)
        )
        languages = self.languages
        log_priors = self.log_priors

        def setup():
            edges, log_probs = broadcast_model.value
            return partial(
                _predict,
                trie=Trie(edges),
                languages=languages,
                log_priors=log_priors,
                log_probs=log_probs,
            )

        scored_df = packed(
            docs_df, best=batch_udf(setup, _PREDICTION_SCHEMA)(F.col("text"))
        )
        return unpack_rows(
            scored_df,
            lang_pred=F.col("best.lang"),
            score=F.col("best.score"),
            coverage=F.col("best.coverage"),
        )


def _collect_language_stats(hashes_df: DataFrame, sample_size: int) -> list:
    """Return each language's text count and largest sampled hash, sorted by language."""
    counts_df = hashes_df.groupBy("lang").agg(F.count("*").alias("texts"))
    if counts_df.count() > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    # Hashes are uniform, so prefilter by expected rank with a safety margin to avoid sorting every row.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("texts")
    candidates_df = hashes_df.join(F.broadcast(counts_df), "lang").filter(
        expected_rank <= 2 * sample_size + 50
    )
    sampled_df = top_per_group(candidates_df, "place", sample_size, ["draw"], ["lang"])
    return (
        sampled_df.groupBy("lang", "texts")
        .agg(F.max("draw").alias("last_draw"))
        .orderBy("lang")
        .collect()
    )


def _count_words(batches: Batches) -> Batches:
    for language, rows in _split_by_language(batches):
        words, _ = split_words(rows["text"])
        counts = np.bincount(words.indices.to_numpy())
        yield pa.record_batch(
            {
                "language": np.full(len(counts), language, np.int32),
                "word": words.dictionary,
                "count": counts,
            }
        )


def _reestimate(
    words_df: DataFrame, edges: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    broadcast_model = words_df.sparkSession.sparkContext.broadcast((edges, log_probs))
    counts_df = words_df.mapInArrow(
        partial(_compute_expected_counts, model=broadcast_model),
        "piece long, language long, uses double",
    )
    totals = counts_df.groupBy("piece", "language").sum("uses").toArrow()
    broadcast_model.destroy()
    piece_ids, language_ids, expected_counts = (
        column.to_numpy() for column in totals.columns
    )
    counts = np.zeros(log_probs.shape)
    counts[piece_ids, language_ids] = expected_counts
    return np.log(
        (1 - _SMOOTHING) * counts / counts.sum(axis=0).clip(1)
        + _SMOOTHING / len(counts)
    )


def _compute_expected_counts(batches: Batches, model: Broadcast) -> Batches:
    edges, log_probs = model.value
    trie = Trie(edges)
    for language, rows in _split_by_language(batches):
        counts = Lattice(rows["word"], trie).expected_counts(
            log_probs[:, language].copy(), rows["count"].to_numpy()
        )
        piece_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "piece": piece_ids,
                "language": np.full(len(piece_ids), language),
                "uses": counts[piece_ids],
            }
        )


def _split_by_language(batches: Batches):
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _background_log_probs(pieces: list[bytes]) -> np.ndarray:
    """Return log probabilities for unknown languages: half the mass on single ASCII characters, half uniform."""
    is_ascii_char = np.array([len(piece) == 1 and piece.isascii() for piece in pieces])
    return np.log((is_ascii_char / is_ascii_char.sum() + 1 / len(pieces)) / 2)


def _predict(
    texts: pa.Array,
    trie: Trie,
    languages: list[str],
    log_priors: np.ndarray,
    log_probs: np.ndarray,
) -> pa.StructArray:
    """Predict the language of each text. The last column of ``log_probs`` is the background model."""
    best = np.full(len(texts), len(languages))
    score = np.zeros(len(texts))
    coverage = np.zeros(len(texts))
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    if languages and has_letter.any():
        # No piece spans two words, so each distinct word is scored once.
        words, text_indices = split_words(texts)
        word_log_probs = _log_likelihoods(words.dictionary, trie, log_probs)
        word_ids = words.indices.to_numpy()
        text_log_probs = [
            np.bincount(text_indices, column.take(word_ids), len(texts))
            for column in word_log_probs.T[:-1]
        ]
        log_joint = np.column_stack(text_log_probs)[has_letter] + log_priors
        best[has_letter] = log_joint.argmax(axis=1)
        score[has_letter] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
        coverage[has_letter] = _estimate_coverage(
            words, text_indices, word_log_probs, best
        )[has_letter]
    labels = pa.array([*languages, UNDETERMINED]).take(best)
    return pa.StructArray.from_arrays(
        [labels, score, coverage], ["lang", "score", "coverage"]
    )


def _log_likelihoods(words: pa.Array, trie: Trie, log_probs: np.ndarray) -> np.ndarray:
    """Return log-likelihoods with one row per word and one column per model in ``log_probs``."""
    batch_size = max(
        1, len(words) * _LATTICE_CELLS // (words.nbytes * log_probs.shape[1])
    )
    lattices = (
        Lattice(words.slice(start, batch_size), trie)
        for start in range(0, len(words), batch_size)
    )
    return np.concatenate([lattice.log_likelihoods(log_probs) for lattice in lattices])


def _estimate_coverage(
    words: pa.DictionaryArray,
    text_indices: np.ndarray,
    word_log_probs: np.ndarray,
    best: np.ndarray,
) -> np.ndarray:
    """Estimate the fraction of each text's bytes in known languages, as a mixture weight against the background.

    Half of that weight is assigned to the text's ``best`` language, and half uniformly across all languages.
    """
    word_ids = words.indices.to_numpy()
    likelihoods = np.exp(word_log_probs - word_log_probs.max(axis=1, keepdims=True))
    known = (
        likelihoods[word_ids, best.take(text_indices)]
        + likelihoods[:, :-1].mean(axis=1).take(word_ids)
    ) / 2
    background = likelihoods[:, -1].take(word_ids)
    word_bytes = pc.binary_length(words.dictionary).to_numpy().take(word_ids)
    text_bytes = np.bincount(text_indices, word_bytes, len(best)).clip(1)
    coverage = np.full(len(best), 0.5)
    for _ in range(_COVERAGE_STEPS):
        weight = coverage.clip(1e-9, 1 - 1e-9).take(text_indices)
        joint = weight * known
        coverage = (
            np.bincount(
                text_indices,
                word_bytes * (joint / (joint + (1 - weight) * background)),
                len(best),
            )
            / text_bytes
        )
    return coverage
