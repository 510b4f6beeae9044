"""Toxicity classification based on compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary (non-toxic) text. Each
window of a text is compressed with both, and its gain is the number of bytes the toxic dictionary
saves over the ordinary one. Windows whose gain reaches a calibrated threshold are flagged, and a
logistic regression maps the count and density of flagged windows to a score.

Abuse typically consists of a few words in otherwise ordinary text. Each window is therefore a
single word, which excludes noise from neighbouring words, and the toxic dictionary is trained on
discriminative words and stems. A zstandard match costs about three bytes, so compression alone
cannot distinguish a short word from similar ones. To compensate, each window also includes hash
digests of the stem and the word.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.llm.batches import (
    MemoCache,
    flatten_to_bytes,
    select_id_and_text,
    slice_by_text_bytes,
)
from litsieve.llm.minhash import shingle_hashes
from litsieve.primitives.joins import broadcast_if_small
from litsieve.session import settled

# Number of cross-validation folds. Dictionaries are calibrated on each held-out fold in turn.
FOLDS = 3
# Candidate gain thresholds for calibration, in bytes.
THRESHOLDS = (4, 6, 8, 10, 13, 16, 20, 24)
# Number of consecutive windows used to measure flag density.
SPAN = 128

# A word or stem is discriminative if it passes these lift and log-likelihood ratio thresholds and
# ranks among the top words of at least one toxic text. The last condition prevents a cluster of
# near-duplicates from filling the dictionary with its harmless words.
MIN_LIFT = 4
MIN_EVIDENCE = 6
TOP_WORDS_PER_TEXT = 12

_COMPRESSION_LEVEL = 5
_N_FEATURES = 5
_STEM_BYTES, _STEM_MARK = 6, b"-"
# Non-alphanumeric ASCII characters are word separators.
_SEPARATORS_AS_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class ClassDictionaries:
    """The zstandard dictionaries for the toxic and ordinary classes."""

    toxic: bytes
    ordinary: bytes

    def gains(self) -> MemoCache:
        """Return a memoised mapping from a word to its window's gain, clipped to 0..255."""
        toxic_compressor = _create_compressor(self.toxic)
        ordinary_compressor = _create_compressor(self.ordinary)

        def compute_gain(word: bytes) -> int:
            window = _build_word_window(word)
            bytes_saved = len(ordinary_compressor.compress(window)) - len(
                toxic_compressor.compress(window)
            )
            return min(bytes_saved, 255) if bytes_saved > 0 else 0

        return MemoCache(compute_gain)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: dictionaries, gain threshold and logistic regression parameters."""

    dictionaries: ClassDictionaries
    threshold: int
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that the text as a whole is toxic.

        All texts with no flagged window, including null and empty ones, get the same score.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            gain_cache = self.dictionaries.gains()
            for texts in batches:
                features = [
                    _extract_features(text.as_py() or "", gain_cache, [self.threshold])
                    for text in texts
                ]
                logits = np.reshape(features, (-1, _N_FEATURES)) * self.weights
                yield pa.array(_sigmoid(logits.sum(axis=1) + self.bias))

        # Mark the UDF as nondeterministic so a filter on the score does not evaluate it twice.
        return toxicity.asNondeterministic()(text)


def score_documents(
    docs_df: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return (doc_id, score, predicted) for every row, including duplicate and null ids.

    `predicted` is 1 when the score is at least 0.5.
    """
    scored_df = select_id_and_text(docs_df, id_col, text_col).select(
        "doc_id", model.score(F.col("text")).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, preserving all columns."""
    return docs_df.filter(model.score(F.col(text_col)) < 0.5)


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rows_per_class: int = 8000,
    dictionary_windows: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on at most `rows_per_class` labelled documents per class, sampled by hash.

    Each dictionary is trained on at most `dictionary_windows` distinct windows. Null labels and ids
    are ignored, conflicting labels resolve to toxic, and near-duplicates are counted once. If
    either class has no examples, the model scores every text as the smoothed toxic label rate.
    """
    doc_labels_df = (
        labels_df.select(F.col(id_col).cast("long"), F.col(label_col).cast("boolean"))
        .toDF("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .transform(settled)
    )
    n_labelled = _class_sizes(doc_labels_df)
    sample_df = _sample_training_docs(
        select_id_and_text(docs_df, id_col, text_col), doc_labels_df, rows_per_class
    )
    n_sampled = _class_sizes(sample_df)
    if not all(n_sampled):
        bias = math.log((n_labelled[1] + 0.5) / (n_labelled[0] + 1))
        return ToxicityModel(
            ClassDictionaries(b"", b""), THRESHOLDS[-1], (0.0,) * _N_FEATURES, bias
        )

    *fold_dictionaries, final_dictionaries = _train_dictionaries(
        sample_df, n_sampled, dictionary_windows
    )
    features, labels = _out_of_fold_features(sample_df, fold_dictionaries)
    fits = [
        _fit_logistic(features[:, index], labels) for index in range(len(THRESHOLDS))
    ]
    # Among thresholds with similar loss, pick the highest to minimise false matches on similar words.
    losses = np.array([loss for loss, _ in fits])
    best_index = np.flatnonzero(losses <= losses.min() + 0.5)[-1]
    *weights, bias = np.round(fits[best_index][1], 6).tolist()
    # Correct the bias for the classes' different sampling rates, which scale the odds by a known factor.
    sampling_rates = [min(1, rows_per_class / size) for size in n_labelled]
    bias += math.log(sampling_rates[0] / sampling_rates[1])
    return ToxicityModel(
        final_dictionaries, THRESHOLDS[best_index], tuple(weights), bias
    )


def _class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the (ordinary, toxic) row counts."""
    return tuple(df.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first())


def _sample_training_docs(
    texts: DataFrame, labels_df: DataFrame, rows_per_class: int
) -> DataFrame:
    """Return a (toxic, text, fold) sample, deduplicated per class by minimum shingle hash."""

    def add_min_hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            hashes, counts = shingle_hashes(*flatten_to_bytes(batch["text"]), 5)
            hashes_by_doc = np.split(hashes.view(np.int64), counts.cumsum()[:-1])
            yield batch.append_column(
                "family",
                pa.array([doc_hashes.min(initial=0) for doc_hashes in hashes_by_doc]),
            )

    ordinary_df, toxic_df = (
        labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (False, True)
    )
    return settled(
        texts.join(
            broadcast_if_small(ordinary_df.union(toxic_df), 2 * rows_per_class),
            "doc_id",
        )
        .select("toxic", "text")
        .mapInArrow(add_min_hash, "toxic boolean, text string, family long")
        .groupBy("toxic", "family")
        .agg(F.min("text").alias("text"))
        .select(
            "toxic", "text", F.pmod(F.xxhash64("family"), F.lit(FOLDS)).alias("fold")
        )
    )


def _train_dictionaries(
    sample_df: DataFrame, class_sizes: tuple[int, int], max_windows: int
) -> list[ClassDictionaries]:
    """Train dictionaries with each fold held out in turn, then on the full sample."""
    counts_df = settled(_count_words_by_class(sample_df))
    toxic_prior = class_sizes[1] / sum(class_sizes)
    llr = F.zip_with(
        "toxic", "ordinary", lambda t, o: _log_likelihood_ratio(t, o, toxic_prior)
    )
    scored_df = counts_df.withColumn("evidence", llr)
    candidates_df = (
        scored_df.filter(F.array_max("evidence") >= MIN_EVIDENCE)
        .orderBy(F.array_max("evidence").desc(), "word")
        .limit(4 * max_windows)
    )
    llr_by_word = {bytes(row.word): row.evidence for row in candidates_df.collect()}
    discriminative_words = _select_discriminative_words(
        sample_df.filter("toxic"), llr_by_word
    )
    common_words_df = (
        scored_df.filter(F.array_max("evidence") == 0)
        .orderBy(F.array_max("ordinary").desc(), "word")
        .limit(max_windows)
    )
    ordinary_dictionary = _train_dictionary(
        [bytes(row.word) for row in common_words_df.collect()]
    )
    top_words_by_fold = (
        nlargest(
            max_windows,
            words,
            key=lambda word: (llr_by_word[word][held_out_fold], word),
        )
        for held_out_fold, words in enumerate(discriminative_words)
    )
    return [
        ClassDictionaries(_train_dictionary(words), ordinary_dictionary)
        for words in top_words_by_fold
    ]


def _count_words_by_class(sample_df: DataFrame) -> DataFrame:
    """Return (word, toxic, ordinary) with the per-class counts of each word or stem.

    Each array holds one count per held-out fold, excluding that fold, then the full-sample count.
    """

    def extract_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_text_bytes(batches):
            words = [_words_and_stems(text) for text in batch["text"].to_pylist()]
            words_array = pa.array(words, pa.list_(pa.binary()))
            yield batch.select(["toxic", "fold"]).append_column("words", words_array)

    def count_excluding_each_fold(in_class: Column) -> Column:
        return F.array(
            [F.count_if(in_class & (F.col("fold") != f)) for f in range(FOLDS + 1)]
        )

    return (
        sample_df.mapInArrow(
            extract_words, "toxic boolean, fold long, words array<binary>"
        )
        .select("toxic", "fold", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_excluding_each_fold(F.col("toxic")),
            count_excluding_each_fold(~F.col("toxic")),
        )
        .toDF("word", "toxic", "ordinary")
        .filter(F.array_max("toxic") + F.array_max("ordinary") > 1)
    )


def _log_likelihood_ratio(
    n_toxic: Column, n_ordinary: Column, toxic_prior: float
) -> Column:
    """Return a word's toxic-class log-likelihood ratio (LLR), or 0 unless lift exceeds `MIN_LIFT`."""

    def compute_term(observed: Column, class_prior: float) -> Column:
        expected = (n_toxic + n_ordinary) * class_prior
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    exceeds_min_lift = n_toxic / toxic_prior > MIN_LIFT * n_ordinary / (1 - toxic_prior)
    return F.when(
        exceeds_min_lift,
        compute_term(n_toxic, toxic_prior) + compute_term(n_ordinary, 1 - toxic_prior),
    ).otherwise(0.0)


def _select_discriminative_words(
    toxic_df: DataFrame, llr_by_word: dict[bytes, list[float]]
) -> list[list[bytes]]:
    """For each held-out fold, return the candidates among the top words by LLR in any training text."""

    def select_top_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selected = set()
        for batch in slice_by_text_bytes(batches):
            for text, fold in zip(batch["text"].to_pylist(), batch["fold"].to_pylist()):
                candidates = llr_by_word.keys() & _words_and_stems(text)
                for held_out_fold in set(range(FOLDS + 1)) - {fold}:
                    scored_words = (
                        (llr_by_word[word][held_out_fold], word) for word in candidates
                    )
                    top_words = nlargest(TOP_WORDS_PER_TEXT, scored_words)
                    selected.update(
                        (held_out_fold, word)
                        for llr, word in top_words
                        if llr >= MIN_EVIDENCE
                    )
        if selected:
            yield pa.record_batch(list(zip(*selected)), ["left_out", "word"])

    selected_rows = (
        toxic_df.mapInArrow(select_top_words, "left_out long, word binary")
        .distinct()
        .collect()
    )
    return [
        [bytes(word) for fold, word in selected_rows if fold == f]
        for f in range(FOLDS + 1)
    ]


def _train_dictionary(words: Sequence[bytes]) -> bytes:
    """Train a dictionary on the words' windows, or concatenate them if too few to train on."""
    windows = [_build_word_window(word) for word in words]
    n_bytes = sum(map(len, windows))
    try:
        return zstandard.train_dictionary(
            2 * n_bytes + 1024,
            windows * 2,
            k=min(n_bytes, 4096),
            d=8,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(windows)


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        window_log=20,
        hash_log=18,
        search_log=5,
        min_match=5,
        write_dict_id=False,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_SEPARATORS_AS_SPACES).split()


def _words_and_stems(text: str) -> list[bytes]:
    """Return the distinct words, plus each stem once per distinct word that has it.

    Several forms of a stem in one text therefore carry the same weight as several words, which
    allows an inflected language to be learned from a few texts.
    """
    words = set(_tokenize(text))
    stems = [
        word[:_STEM_BYTES] + _STEM_MARK for word in words if len(word) > _STEM_BYTES
    ]
    return [*words, *stems]


def _build_word_window(word: bytes) -> bytes:
    """Prefix a word with its stem digest and, unless it is a stem, append a longer word digest."""
    stem_digest = xxhash.xxh3_64_digest(word[:_STEM_BYTES])
    if word.endswith(_STEM_MARK):
        return stem_digest + word
    return stem_digest + word + xxhash.xxh3_128_digest(word) + xxhash.xxh64_digest(word)


def _extract_features(
    text: str, gain_cache: MemoCache, thresholds: Sequence[int]
) -> np.ndarray:
    """Return one feature row per threshold. A row is all zeros if no window is flagged."""
    words = _tokenize(text)
    gains = np.frombuffer(bytes(map(gain_cache.__getitem__, words)), np.uint8)
    features = np.zeros((len(thresholds), _N_FEATURES))
    for row, threshold in zip(features, thresholds):
        flagged = (gains >= threshold).nonzero()[0]
        if len(flagged):
            n_distinct = len({words[index] for index in flagged.tolist()})
            max_per_span = (
                flagged.searchsorted(flagged + SPAN) - np.arange(len(flagged))
            ).max()
            row[:] = np.log(
                [math.e, len(flagged), n_distinct, max_per_span, len(words) / SPAN]
            )
    return features


def _out_of_fold_features(
    sample_df: DataFrame, fold_dictionaries: Sequence[ClassDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return out-of-fold features, indexed by text and threshold, and the matching labels."""

    def compute_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_fold, gain_cache = None, None
        for batch in slice_by_text_bytes(batches):
            rows = []
            for text, fold in zip(batch["text"].to_pylist(), batch["fold"].to_pylist()):
                if fold != current_fold:
                    current_fold = fold
                    gain_cache = fold_dictionaries[fold].gains()
                rows.append(_extract_features(text, gain_cache, THRESHOLDS).ravel())
            yield pa.record_batch({"toxic": batch["toxic"], "features": rows})

    schema = "toxic boolean, features array<double>"
    feature_table = (
        sample_df.sortWithinPartitions("fold")
        .mapInArrow(compute_features, schema)
        .toArrow()
    )
    features = feature_table["features"].combine_chunks().flatten().to_numpy()
    return (
        features.reshape(-1, len(THRESHOLDS), _N_FEATURES),
        feature_table["toxic"].to_numpy(),
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with light L2 regularisation using Newton's method.

    Return the log loss and an array of the weights followed by the bias.
    """
    inputs = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([0.3] * _N_FEATURES + [0.001])
    weights = np.zeros(_N_FEATURES + 1)
    for _ in range(25):
        scores = _sigmoid(inputs @ weights)
        hessian = inputs.T * (scores * (1 - scores)) @ inputs + penalty
        weights -= np.linalg.solve(
            hessian, inputs.T @ (scores - labels) + penalty @ weights
        )
    loss = np.logaddexp(0, np.where(labels, -1, 1) * (inputs @ weights)).sum()
    return round(float(loss), 6), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
