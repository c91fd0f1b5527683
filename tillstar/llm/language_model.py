"""Score documents by their marginal likelihood under a unigram subword language model.

The subword pieces come from a fixed, existing vocabulary. Their scores are fitted to the training
documents by expectation-maximisation (EM). Each distinct word's lattice is evaluated once,
regardless of its frequency, and a document's score is the sum of its word scores. A smoothed
word-count model is also scored as a baseline.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.literals import literal
from tillstar.llm.arrays import lookup_indices
from tillstar.llm.expressions import TEXT_OR_EMPTY
from tillstar.llm.lattice import Lattice, PieceVocabulary
from tillstar.llm.tables import TempWorkspace, materialize
from tillstar.llm.workers import Batches, prepare_workers
from tillstar.operators.relational import aggregate
from tillstar.sources.scratch import new_scratch_path

# Deterministically holds out 10% of the documents.
DEFAULT_HOLDOUT_CONDITION = "crc32(STRING(doc_id)) % 10 = 0"

# End-of-document token. Words are never empty, so it cannot collide with one.
END = ""

_BASE_SMOOTHING = 0.1
_MAX_COMMON_WORD_LENGTH = 48


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``rounds`` EM iterations, with a vocabulary prior of ``prior_pieces`` pseudo-counts.

    With zero rounds, the vocabulary's scores are used unchanged. At most ``max_common_words`` words
    are broadcast to the executors and the rest are joined; this limit does not affect the scores.
    """

    rounds: int = 1
    prior_pieces: float = 10_000
    max_common_words: int = 2_000_000


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts into ASCII-lowercased words. An appended space yields the final ``END``."""
    space, empty = pa.array([" ", ""], texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in the training documents (``trained``) and in all documents (``seen``)."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            tokens = _tokens(batch["text"])
            words = tokens.flatten().dictionary_encode()
            word_ids = words.indices.to_numpy()
            n_distinct = len(words.dictionary)
            is_held_out = (
                batch["held_out"].take(tokens.value_parent_indices()).to_numpy(False)
            )
            yield pa.record_batch(
                {
                    "word": words.dictionary,
                    "trained": np.bincount(
                        word_ids[~is_held_out], minlength=n_distinct
                    ),
                    "seen": np.bincount(word_ids, minlength=n_distinct),
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word STRING, trained BIGINT, seen BIGINT"
    )
    return aggregate(
        partial_counts, ["word"], "sum(trained) AS trained", "sum(seen) AS seen"
    )


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: PieceVocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the training words (E-step). Collects one row per piece."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (vocabulary, log_probs)
    )

    def count_pieces(batches: Batches) -> Batches:
        vocabulary, log_probs = broadcast_model.value
        counts = np.zeros(len(log_probs))
        for batch in batches:
            lattice = Lattice(batch["word"], vocabulary)
            counts += lattice.expected_uses(log_probs, batch["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    train_words = word_counts.filter(f"trained > 0 AND word != {literal(END)}")
    partial_counts = train_words.mapInArrow(count_pieces, "piece BIGINT, uses DOUBLE")
    totals = aggregate(partial_counts, ["piece"], "sum(uses) AS uses").toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )


def _score_words(
    word_counts: DataFrame, vocabulary: PieceVocabulary, training: TrainingConfig
) -> DataFrame:
    """Train the model and return each ``word`` with its scores and an ``is_common`` flag."""
    totals = word_counts.selectExpr(
        "sum(trained)",
        "sum(seen)",
        "count_if(trained > 0)",
        f"sum(IF(word = {literal(END)}, trained, 0))",
    ).first()
    n_train_tokens, n_tokens, n_distinct, n_documents = (total or 0 for total in totals)

    probabilities = vocabulary.probabilities
    n_pieces = n_train_tokens - n_documents
    for _ in range(training.rounds):
        piece_counts = _expected_piece_counts(
            word_counts, vocabulary, np.log(probabilities)
        )
        smoothed = piece_counts + training.prior_pieces * vocabulary.probabilities
        probabilities = smoothed / smoothed.sum()
        n_pieces = piece_counts.sum()
    # At each step the model either ends the document or samples another piece.
    end_prob = (n_documents + 1) / (n_documents + n_pieces + 2)
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (vocabulary, np.log(probabilities * (1 - end_prob)))
    )

    @F.arrow_udf("DOUBLE")
    def log10_marginal(words: pa.Array) -> pa.Array:
        vocabulary, log_probs = broadcast_model.value
        return pa.array(Lattice(words, vocabulary).log_marginals(log_probs) / log(10))

    normalizer = n_train_tokens + _BASE_SMOOTHING * (n_distinct + 1)
    # At most ``max_common_words`` words can reach this count, which bounds the broadcast size.
    min_common_count = ceil(n_tokens / training.max_common_words)
    return word_counts.withColumn("marginal", log10_marginal("word")).selectExpr(
        "word",
        f"seen >= {min_common_count} AND octet_length(word) <= {_MAX_COMMON_WORD_LENGTH} AS is_common",
        "trained",
        "BIGINT(trained > 0) AS n_known",
        f"log10((trained + {literal(_BASE_SMOOTHING)}) / {literal(normalizer)}) AS base_score",
        f"IF(word = {literal(END)}, {literal(log10(end_prob))}, marginal) AS score",
    )


_SUM_COLUMNS = ("n_known", "base_score", "score")


def _sum_common_word_scores(texts: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Return each row's ``sums`` over common words and the ``rare_words`` left to be joined."""
    common_scores = (
        word_scores.filter("is_common").select("word", *_SUM_COLUMNS).toArrow()
    )
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        (
            common_scores["word"].combine_chunks(),
            [np.append(common_scores[name], 0) for name in _SUM_COLUMNS],
        )
    )

    def sum_scores(batches: Batches) -> Batches:
        common_words, columns = broadcast_scores.value
        for batch in batches:
            tokens = _tokens(batch["text"])
            row_indices = tokens.value_parent_indices().to_numpy()
            word_indices = lookup_indices(tokens.flatten(), common_words)
            rare_indices = np.flatnonzero(word_indices < 0)
            sums = [
                np.bincount(row_indices, column[word_indices]).astype(column.dtype)
                for column in columns
            ]
            sums = pa.StructArray.from_arrays(
                [np.bincount(row_indices), *sums], ["n_tokens", *_SUM_COLUMNS]
            )
            offsets = pa.array(
                np.searchsorted(rare_indices, tokens.offsets), pa.int32()
            )
            rare_words = pa.ListArray.from_arrays(
                offsets, tokens.flatten().take(rare_indices)
            )
            batch = batch.drop_columns("text").append_column("sums", sums)
            yield batch.append_column("rare_words", rare_words)

    return texts.selectExpr(
        "doc_id", "held_out", "xxhash64(text) AS text_hash", "text"
    ).mapInArrow(
        sum_scores,
        "doc_id BIGINT, held_out BOOLEAN, text_hash BIGINT,"
        " sums STRUCT<n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE>,"
        " rare_words ARRAY<STRING>",
    )


def score_documents(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    holdout_condition: str = DEFAULT_HOLDOUT_CONDITION,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows where the SQL predicate ``holdout_condition`` is false, then score all rows.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and two log10 probabilities of the text: ``base_score`` from the word-count baseline and
    ``score`` from the subword lattice.

    Null or empty text is scored as just the end token, and long text is not truncated. Rows where
    the predicate is null (e.g. a null id) are held out. Duplicate rows each count towards training
    and are preserved in the output. With no training rows the vocabulary's original scores are
    used. Empty input returns an empty result. Other columns are ignored.

    Common words would be hot join keys, so they use a broadcast lookup. Only rare words are joined.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.selectExpr(
        "BIGINT(doc_id) AS doc_id",
        f"coalesce({holdout_condition}, true) AS held_out",
        f"{TEXT_OR_EMPTY} AS text",
    )
    with TempWorkspace(spark, "word-counts") as workspace:
        word_scores = _score_words(
            workspace.keep(_count_words(texts), "counts"), vocabulary, training
        )
        word_scores = materialize(word_scores, new_scratch_path(spark, "word-scores"))
    [train_tokens] = word_scores.selectExpr("coalesce(sum(trained), 0)").first()

    # Carry each row's sums through the join under a per-document key that cannot match any word.
    group_keys = ["doc_id", "held_out", "text_hash"]
    sentinel_key = "' ' || xxhash64(doc_id, text_hash)"
    exploded = _sum_common_word_scores(texts, word_scores).selectExpr(
        *group_keys,
        "sums",
        f"posexplode(array({sentinel_key}) || rare_words) AS (n, word)",
    )
    exploded = exploded.selectExpr(*group_keys, "word", "IF(n = 0, sums, NULL) AS sums")
    rare_scores = word_scores.filter("NOT is_common").select("word", *_SUM_COLUMNS)
    totals = aggregate(
        exploded.join(rare_scores, "word", "left"),
        group_keys,
        "count(sums) AS copies",
        "max(sums.n_tokens) AS n_tokens",
        *(f"sum(coalesce({name}, sums.{name})) AS {name}" for name in _SUM_COLUMNS),
    )
    return totals.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known DIV copies AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score / copies AS base_score",
        "score / copies AS score",
    )
