"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed byte n-grams. A within-family classifier is
trained on only its two languages, so its weights focus on the features that distinguish them.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.llm.batches import batch_rows, iter_texts, set_default_arrow_batch_size
from riskloom.llm.sampling import bounded_sample_by

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

# Each classifier has 64 KB of weights, so this caps the model shipped to every task at 128 MB.
MAX_CLASSIFIERS = 2048

_FEATURE_BITS = 14
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_PATTERN = r"\p{L}"
_LETTERS_ONLY_TABLE = bytes(
    c if c > 0x7F or chr(c).isalpha() else 0x20 for c in range(256)
)
_EXCERPT_WORD_COUNTS = (3, 10)
_COST, _EPOCHS = 1.0, 12

SparseFeatures = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One binary SVM per pair of ``labels``. A positive margin favours the pair's first label."""

    labels: Sequence[str]
    pairs: np.ndarray
    weights: np.ndarray

    def decide(self, features: SparseFeatures) -> tuple[str, float]:
        """Return the label with the largest minimum margin, and that margin scaled to [0, 1]."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        indices, values = features
        margins = values @ self.weights[indices]
        margin_matrix = np.full((len(self.labels),) * 2, np.inf)
        first, second = self.pairs.T
        margin_matrix[first, second], margin_matrix[second, first] = margins, -margins
        min_margins = margin_matrix.min(axis=1)
        return self.labels[min_margins.argmax()], float(
            np.tanh(2 * max(min_margins.max(), 0))
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, plus a language classifier for each family."""

    families: _OneVsOneClassifier
    languages: Mapping[str, _OneVsOneClassifier]

    def classify(self, text: str) -> tuple[str, float]:
        """Return the language of the full text and a confidence score from 0 (ambiguous) to 1."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_score = self.families.decide(features)
        language, language_score = self.languages[family].decide(features)
        return language, family_score * language_score

    def prediction(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` that depends only on ``text``.

        The result is ``und`` and 0 for a text that is null or has no letters, and for every text if
        the model had no training data. Ties go to the label that sorts first.
        """

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [self.classify(doc_text) for doc_text in iter_texts(texts)]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return predict(text)

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the :meth:`prediction` for each row's full, untruncated text.

        Null and duplicate ids pass through, other columns are ignored, and empty input returns no
        rows.
        """
        predictions_df = docs_df.select(
            "doc_id", self.prediction(col("text")).alias("found")
        )
        return predictions_df.select("doc_id", "found.*")

    def accepted(self, docs_df: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose text contains a letter and scores at least ``min_score``.

        All columns are kept. A model with no training data cannot score texts, so it applies only
        the letter check.
        """
        text = col("text")
        with_letters_df = docs_df.filter(text.rlike(_LETTER_PATTERN))
        if not self.languages:
            return with_letters_df
        return with_letters_df.filter(self.prediction(text)["score"] >= min_score)


def fit_language_model(
    docs_df: DataFrame,
    max_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_per_language`` documents per language.

    Rows with no label or no letters are skipped, and duplicate rows count once. The sample is
    augmented with short excerpts so that short texts are recognised too. Each binary classifier is
    fitted in its own task.
    """
    set_default_arrow_batch_size(docs_df.sparkSession)
    labelled_df = docs_df.select("doc_id", "text", "lang").filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(labelled_df.groupBy("lang").count().take(MAX_CLASSIFIERS + 2))
    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    languages_by_family = defaultdict(list)
    for language in sorted(doc_counts):
        languages_by_family[
            family_by_language.get(language, f"only {language}")
        ].append(language)

    # Each node of the hierarchy maps its class labels to their languages. The root node, keyed by
    # None, classifies families.
    hierarchy = {None: dict(sorted(languages_by_family.items()))}
    hierarchy |= {
        family: {code: [code] for code in codes}
        for family, codes in languages_by_family.items()
    }
    classifier_specs = [
        (node, pair)
        for node, classes in hierarchy.items()
        for pair in combinations(classes, 2)
    ]
    if len(classifier_specs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"The labels need over {MAX_CLASSIFIERS} machines; group them in families"
        )

    assignments = defaultdict(list)
    for classifier_id, (node, pair) in enumerate(classifier_specs):
        for label, sign in zip(pair, (1, -1)):
            for language in hierarchy[node][label]:
                assignments[language].append((classifier_id, sign))
    weights = np.zeros((_N_FEATURES, len(classifier_specs)), np.float32)
    if classifier_specs:
        sample_df = bounded_sample_by(labelled_df, "lang", doc_counts, max_per_language)
        for classifier_id, weight_bytes in _fit_pairwise_classifiers(
            sample_df, dict(assignments)
        ).collect():
            weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)

    def build_classifier(node: str | None) -> _OneVsOneClassifier:
        labels = list(hierarchy[node])
        classifier_ids = [
            classifier_id
            for classifier_id, spec in enumerate(classifier_specs)
            if spec[0] == node
        ]
        pairs = np.array(list(combinations(range(len(labels)), 2)))
        return _OneVsOneClassifier(
            labels, pairs, np.ascontiguousarray(weights[:, classifier_ids])
        )

    return LanguageModel(
        build_classifier(None),
        {family: build_classifier(family) for family in languages_by_family},
    )


def _extract_features(text: str) -> SparseFeatures:
    """Hash byte 1- to 4-grams into a sparse unit vector of square-rooted relative frequencies."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    byte_values = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    counts = np.zeros(_N_FEATURES, np.int64)
    ngrams = byte_values
    for ngram_size in range(1, _MAX_NGRAM_SIZE + 1):
        counts += np.bincount(
            (ngrams * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS), minlength=_N_FEATURES
        )
        ngrams = ngrams[:-1] << 8 | byte_values[ngram_size:]
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts.sum()).astype(np.float32)


def _augment_with_excerpts(text: str) -> list[str]:
    words = text.split()
    middle = len(words) // 2
    return [
        text,
        *(" ".join(words[middle : middle + count]) for count in _EXCERPT_WORD_COUNTS),
    ]


def _fit_pairwise_classifiers(
    sample_df: DataFrame, assignments: Mapping[str, Sequence[tuple[int, int]]]
) -> DataFrame:
    """Fit each binary classifier and return its id (``machine``) and ``weights``.

    ``assignments`` maps each language to the (classifier id, label sign) pairs it is used to train.
    """
    schema = pa.schema(
        {
            "machine": pa.int32(),
            "sign": pa.int32(),
            "slots": pa.binary(),
            "values": pa.binary(),
        }
    )

    def generate_examples(batch: pa.RecordBatch) -> Iterator[dict]:
        for text, language in zip(iter_texts(batch["text"]), iter_texts(batch["lang"])):
            for indices, values in map(_extract_features, _augment_with_excerpts(text)):
                vector = {
                    "slots": indices.astype(np.uint16).tobytes(),
                    "values": values.tobytes(),
                }
                yield from (
                    {"machine": classifier_id, "sign": sign} | vector
                    for classifier_id, sign in assignments[language]
                )

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batch_rows(
                generate_examples(batch), schema, lambda row: len(row["slots"])
            )

    def fit_classifier(group: pa.Table) -> pa.Table:
        sorted_examples = sorted(
            zip(*(group[name].to_pylist() for name in ("slots", "values", "sign")))
        )
        signed_examples = [
            (
                np.frombuffer(indices, np.uint16),
                sign * np.frombuffer(values, np.float32),
            )
            for indices, values, sign in sorted_examples
        ]
        return pa.table(
            {
                "machine": group["machine"][:1],
                "weights": [_fit_linear_svm(signed_examples).tobytes()],
            }
        )

    examples_df = sample_df.mapInArrow(
        featurise_batches, "machine int, sign int, slots binary, values binary"
    )
    return examples_df.groupBy("machine").applyInArrow(
        fit_classifier, "machine int, weights binary"
    )


def _fit_linear_svm(examples: Sequence[SparseFeatures]) -> np.ndarray:
    """Return linear SVM weights for feature vectors already multiplied by their labels (+1 or -1).

    Uses dual coordinate descent on the squared hinge loss (Hsieh et al., ICML 2008).
    """
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    diagonal_term = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = float(weights[indices] @ values) - 1 + diagonal_term * duals[i]
            step = max(-duals[i], -gradient / (1 + diagonal_term))
            if step:
                duals[i] += step
                weights[indices] += step * values
    return weights
