"""Toxicity scoring with a string-kernel support vector machine trained on sentences.

A sentence's score is the maximum over its words, and a text's is the maximum over its sentences (multiple-instance
SVM; Andrews et al., 2002). Words are compared with the subsequence kernel, approximated using landmark words (the
Nyström method; Williams and Seeger, 2001). Scoring therefore needs no shuffle, and a task evaluates each distinct
word once.

Labels are given per text, which may contain one or more sentences. All sentences in a clean text are labelled clean.
Sentences in a toxic text are labelled toxic if they contain a *cue*: a word or stem significantly associated with
toxic texts.

Some insults also have harmless meanings and will appear in any sufficiently long clean text. Words similar to cues
found in clean examples are therefore *ambiguous*: they count only when they occur at a rate typical of toxic texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from fitloom.llm.bag_minhash import ShingleBags, compute_minhash_signatures
from fitloom.llm.frames import map_text_chunks, sample_texts
from fitloom.llm.sentences import TokenizedSentences
from fitloom.llm.string_kernel import SubsequenceKernel
from fitloom.llm.texts import (
    WordCache,
    chunks,
    mix64,
    offsets_to_parent_indices,
    run_start_mask,
)

N_PASSES = 3
EXAMPLES_PER_PASS = 2000
LOGISTIC_STEEPNESS = 3.0
STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_CUE_SURPRISE = 11.0  # Log-likelihood ratio threshold, reached by about one in 100,000 harmless words.
MIN_CUE_RATIO = 12.0
MIN_CUE_TEXTS = 3
MAX_FORMS_PER_TEXT = (
    3  # Maximum number of words per stem counted as separate evidence within a text.
)
INSERTION_WEIGHT = 0.08
CLEAN_WEIGHT = 5.0  # One false-positive word drops a clean text, whereas toxic texts usually contain several cues.
MIN_AMBIGUOUS_SIMILARITY = (
    0.2  # Kernel similarity between two forms of the same stem is rarely lower.
)


@dataclass(frozen=True)
class AmbiguityModel:
    """Offensive ``words`` that also occur in clean texts, and the rate of such words in clean and toxic texts."""

    words: tuple[str, ...] = ()
    clean_rate: float = 1.0
    toxic_rate: float = 1.0

    def log_odds(self, n_ambiguous: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the toxic-to-clean log-likelihood ratio of the counts under a Poisson model."""
        return n_ambiguous * math.log(self.toxic_rate / self.clean_rate) - n_words * (
            self.toxic_rate - self.clean_rate
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM in which a word's margin is ``bias`` plus the weighted sum of its similarities to the landmarks."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    ambiguity: AmbiguityModel = AmbiguityModel()


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_bytes: int = 4 << 20,
    n_landmarks: int = 384,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a toxicity model on a random sample of labelled documents, using at most ``sample_bytes`` per class.

    ``labels_df`` has columns ``(doc_id, toxic)``. ``cost`` trades off squared hinge loss against margin width. Rows
    with a null id, text or label, or a label other than 0 or 1, are ignored. Exact and near duplicates count once,
    and a document with both labels is toxic. If either class has no words, the model classifies everything as clean.
    """
    valid_labels_df = (
        labels_df.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("label"))
    )
    sample = sample_texts(docs_df, valid_labels_df, sample_bytes, max_labels=2)
    sample = sample.filter(
        _near_dedup_mask(sample["text"].combine_chunks(), sample["label"].to_numpy())
    )
    sentences = TokenizedSentences.split(sample["text"].combine_chunks())
    pa.default_memory_pool().release_unused()
    return _fit(sentences, sample["label"].to_numpy().astype(bool), n_landmarks, cost)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score each text from 0 to 1 as the logistic of its maximum sentence margin. Scores of 0.5 or more are toxic.

    Ambiguous words have a negative margin if they occur no more often than expected by chance. One unambiguous insult
    makes a text of any length toxic. Null texts and texts without words get a margin of -1, like a clean example.
    Texts are never truncated, and very long words are scored in segments.
    """
    kernel = SubsequenceKernel(model.landmarks)
    coefficients = np.array(model.coefficients)
    margin_cache = WordCache(
        lambda words: (kernel.combine(words, coefficients) + model.bias).tolist()
    )
    ambiguity_kernel = SubsequenceKernel(model.ambiguity.words)

    def score_batch(texts: pa.Array) -> pa.Array:
        sentences = TokenizedSentences.split(texts)
        word_margins = np.array(margin_cache(sentences.vocabulary))
        is_ambiguous = _is_near_landmark(
            sentences.vocabulary, word_margins >= 0, ambiguity_kernel
        )
        margins = _text_margins(
            sentences, len(texts), word_margins, is_ambiguous, model.ambiguity
        )
        return pa.array(1 / (1 + np.exp(-LOGISTIC_STEEPNESS * margins)))

    return map_text_chunks(make_valid_utf8(text), score_batch, "double")


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows whose ``text`` has a toxicity score below ``threshold``."""
    return docs_df.filter(toxicity_score(col("text"), model) < threshold)


def _is_near_landmark(
    vocabulary: pa.Array, word_mask: np.ndarray, kernel: SubsequenceKernel
) -> np.ndarray:
    """Return a mask of the words selected by ``word_mask`` that are similar to a landmark of ``kernel``."""
    similarities = [
        block.max(axis=1, initial=0)
        for block in kernel.blocks(vocabulary.filter(word_mask).to_pylist())
    ]
    is_similar = word_mask.copy()
    is_similar[word_mask] = (
        np.concatenate([np.zeros(0), *similarities]) >= MIN_AMBIGUOUS_SIMILARITY
    )
    return is_similar


def _text_margins(
    sentences: TokenizedSentences,
    n_texts: int,
    word_margins: np.ndarray,
    is_ambiguous: np.ndarray,
    ambiguity: AmbiguityModel,
) -> np.ndarray:
    """Return each text's maximum sentence margin, capping the margins of ambiguous words based on their log odds."""
    unambiguous_margins, ambiguous_margins = np.full((2, n_texts), -1.0)
    np.maximum.at(
        unambiguous_margins,
        sentences.rows,
        sentences.largest(np.where(is_ambiguous, -1, word_margins)),
    )
    np.maximum.at(
        ambiguous_margins,
        sentences.rows,
        sentences.largest(np.where(is_ambiguous, word_margins, -1)),
    )
    log_odds = ambiguity.log_odds(*sentences.count(is_ambiguous, n_texts))
    return np.maximum(
        unambiguous_margins,
        np.minimum(ambiguous_margins, np.tanh(log_odds / LOGISTIC_STEEPNESS)),
    )


def _near_dedup_mask(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a mask that keeps one text from each set of near duplicates with the same label.

    Without deduplication, every rare word in a repeated text would look like a cue.
    """
    signatures = [
        compute_minhash_signatures(ShingleBags.of(texts[rows], 3), 18)
        for rows in chunks(texts)
    ]
    bands = (
        mix64(np.concatenate([np.zeros((0, 18), np.uint64), *signatures]))
        .reshape(-1, 6, 3)
        .sum(axis=2)
    )
    first_rows = np.concatenate(
        [
            np.unique(band + labels.astype(np.uint64), return_index=True)[1]
            for band in bands.T
        ]
    )
    return np.bincount(first_rows, minlength=len(texts)) == bands.shape[1]


def _fit(
    sentences: TokenizedSentences,
    is_toxic_text: np.ndarray,
    n_landmarks: int,
    cost: float,
) -> ToxicityModel:
    is_toxic = is_toxic_text[sentences.rows]
    words = sentences.vocabulary.to_numpy(zero_copy_only=False)
    if (
        is_toxic.all()
        or not is_toxic.any()
        or not (is_cue := _find_cues(sentences, is_toxic_text)).any()
    ):
        return ToxicityModel()

    toxic_ids, n_toxic = _find_most_toxic_words(
        sentences, is_toxic & sentences.largest(is_cue), is_cue * 1.0
    )
    most_frequent = np.argsort(-n_toxic, kind="stable")[:EXAMPLES_PER_PASS]
    cues = words[toxic_ids[most_frequent]]
    cue_similarity = SubsequenceKernel(cues[:n_landmarks]).combine(
        words, np.ones(len(cues[:n_landmarks]))
    )
    clean_ids, n_clean = (
        values[: 10 * EXAMPLES_PER_PASS]
        for values in _find_most_toxic_words(sentences, ~is_toxic, cue_similarity)
    )

    # Use the most frequent cues and the clean words most similar to them as landmarks.
    landmarks = list(
        dict.fromkeys([*cues[: n_landmarks * 3 // 4 + 1], *words[clean_ids]])
    )[:n_landmarks]
    kernel = SubsequenceKernel(landmarks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    examples, sample_weights = _augment_with_insertions(cues, n_toxic[most_frequent])
    labels = np.ones(len(examples))
    margins = cue_similarity[clean_ids]
    for _ in range(N_PASSES):
        hard_negatives, remaining = np.split(
            np.argsort(-margins, kind="stable"), [EXAMPLES_PER_PASS]
        )
        examples = [*examples, *words[clean_ids[hard_negatives]]]
        sample_weights = np.append(
            sample_weights, CLEAN_WEIGHT * n_clean[hard_negatives]
        )
        labels = np.append(labels, -np.ones(len(hard_negatives)))
        clean_ids = clean_ids[remaining]
        n_clean = n_clean[remaining]
        weights, bias = _fit_svm(
            kernel.matrix(examples) @ whitening, labels, cost * sample_weights
        )
        margins = kernel.combine(words[clean_ids], whitening @ weights)
    ambiguity = _fit_ambiguity(sentences, is_toxic_text, is_cue, n_landmarks)
    return ToxicityModel(
        tuple(landmarks), tuple((whitening @ weights).tolist()), bias, ambiguity
    )


def _fit_ambiguity(
    sentences: TokenizedSentences,
    is_toxic_text: np.ndarray,
    is_cue: np.ndarray,
    n_landmarks: int,
) -> AmbiguityModel:
    """Fit the ambiguity model on the cues that occur most often in clean texts.

    The toxic rate is estimated only from toxic texts that contain at least one ambiguous word.
    """
    is_cue_in_clean = (
        ~is_toxic_text[sentences.rows][offsets_to_parent_indices(sentences.edges)]
        & is_cue[sentences.codes]
    )
    word_ids, counts = np.unique(sentences.codes[is_cue_in_clean], return_counts=True)
    words = sentences.vocabulary.take(
        word_ids[np.argsort(-counts, kind="stable")[:n_landmarks]]
    ).to_pylist()
    is_ambiguous = _is_near_landmark(
        sentences.vocabulary, is_cue, SubsequenceKernel(words)
    )
    n_ambiguous, n_words = sentences.count(is_ambiguous, len(is_toxic_text))
    class_masks = (~is_toxic_text, is_toxic_text & (n_ambiguous > 0))
    clean_rate, toxic_rate = (
        float(n_ambiguous[mask].sum() / max(1, n_words[mask].sum()))
        for mask in class_masks
    )
    return (
        AmbiguityModel(tuple(words), clean_rate, toxic_rate)
        if toxic_rate > clean_rate > 0
        else AmbiguityModel()
    )


def _find_most_toxic_words(
    sentences: TokenizedSentences, sentence_mask: np.ndarray, word_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and counts of the top-scoring words in each selected sentence, sorted by descending score."""
    sentence_ids = offsets_to_parent_indices(sentences.edges)
    is_max = sentence_mask[sentence_ids] & (
        word_scores[sentences.codes] == sentences.largest(word_scores)[sentence_ids]
    )
    word_ids, counts = np.unique(sentences.codes[is_max], return_counts=True)
    order = np.argsort(-word_scores[word_ids], kind="stable")
    return word_ids[order], counts[order]


def _find_cues(sentences: TokenizedSentences, is_toxic_text: np.ndarray) -> np.ndarray:
    """Return a mask of the cues in the vocabulary.

    Each pass searches only the toxic texts not yet matched by a cue, which makes rarer cues easier to detect.
    """
    text_ids, word_ids, _ = _count_pairs(
        sentences.rows[offsets_to_parent_indices(sentences.edges)], sentences.codes
    )
    vocab_size = len(sentences.vocabulary)
    n_clean_pairs = (~is_toxic_text[text_ids]).sum()
    prior_odds = is_toxic_text[text_ids].sum() / n_clean_pairs
    toxic_doc_freq = np.bincount(word_ids, is_toxic_text[text_ids])
    levels = [(np.arange(vocab_size), text_ids, word_ids, 1)]
    for length in STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        # Exclude each stem's most frequent word in toxic texts, so one insult does not flag all words with its prefix.
        stem_order = np.lexsort((-toxic_doc_freq, stem_ids))
        is_top_word = np.zeros(vocab_size, bool)
        is_top_word[stem_order[run_start_mask(stem_ids[stem_order])]] = True
        levels.append(
            (
                stem_ids,
                *_count_pairs(
                    text_ids[~is_top_word[word_ids]],
                    stem_ids[word_ids[~is_top_word[word_ids]]],
                ),
            )
        )

    def score_cues(
        is_unmatched: np.ndarray,
        stem_ids: np.ndarray,
        pair_texts: np.ndarray,
        pair_stems: np.ndarray,
        n_forms,
    ) -> np.ndarray:
        n_toxic, n_clean = (
            np.bincount(pair_stems, mask[pair_texts] * n_forms, vocab_size) + 1e-9
            for mask in (is_unmatched, ~is_toxic_text)
        )
        prior = 1 / (1 + n_clean_pairs / is_unmatched[text_ids].sum())
        n_total = n_toxic + n_clean
        log_ratio = n_toxic * np.log(n_toxic / n_total / prior) + n_clean * np.log(
            n_clean / n_total / (1 - prior)
        )
        has_min_support = np.bincount(
            pair_stems, is_unmatched[pair_texts], vocab_size
        ) >= min(MIN_CUE_TEXTS, is_toxic_text.sum() // 4 + 1)
        return (
            log_ratio
            * (n_toxic >= MIN_CUE_RATIO * prior_odds * n_clean)
            * has_min_support
        )[stem_ids]

    is_cue = np.zeros(vocab_size, bool)
    is_unmatched = is_toxic_text.copy()
    for _ in range(N_PASSES):
        if is_unmatched[text_ids].any():
            scores = np.max(
                [score_cues(is_unmatched, *level) for level in levels], axis=0
            )
            # Fall back to the top-scoring words if there are too few labels for any word to reach significance.
            is_cue |= scores > (
                MIN_CUE_SURPRISE
                if is_cue.any()
                else min(MIN_CUE_SURPRISE, 0.8 * scores.max())
            )
            is_unmatched[text_ids[is_cue[word_ids]]] = False
    return is_cue


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(left, right)`` pairs and their counts, capped at ``MAX_FORMS_PER_TEXT``."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return (
        (pairs >> 32).astype(np.int32),
        pairs.astype(np.int32),
        counts.clip(max=MAX_FORMS_PER_TEXT).astype(np.int8),
    )


def _augment_with_insertions(
    words: Sequence[str], counts: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return toxic examples and sample weights, adding low-weight variants with an underscore inserted mid-word."""
    variants = [
        f"{word[:pos]}_{word[pos:]}" for word in words for pos in range(1, len(word))
    ][:EXAMPLES_PER_PASS]
    return [*words, *variants], np.append(
        counts, np.full(len(variants), INSERTION_WEIGHT)
    )


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimising the squared hinge loss with Newton's method (Keerthi and DeCoste, 2005)."""
    signed_features = np.column_stack([features, np.ones(len(labels))])
    signed_features *= labels[:, None]
    weights = np.zeros(signed_features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return candidate @ candidate + costs @ np.square(
            np.maximum(1 - signed_features @ candidate, 0)
        )

    while True:
        is_support = signed_features @ weights < 1
        weighted_support = signed_features[is_support].T * costs[is_support]
        newton_weights = np.linalg.solve(
            weighted_support @ signed_features[is_support] + np.eye(len(weights)),
            weighted_support.sum(axis=1),
        )
        next_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(12)
            ),
            key=loss,
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-5):
            return weights[:-1], float(weights[-1])
        weights = next_weights
