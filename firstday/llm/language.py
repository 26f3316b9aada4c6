"""Hierarchical language identification: predict the family, then the language within it.

Both levels use one-vs-one linear SVMs over hashed byte n-grams. The SVM for a pair of related languages is
trained on only those two, so its weights focus on the features that distinguish them. The models are fitted
on a bounded sample; all texts are then classified without truncation or a shuffle.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from firstday.llm.arrays import map_arrow_batches, packed_rows, raw_bytes, unpack_rows
from firstday.llm.corpus import select_texts
from firstday.llm.learning import stratified_sample, fit_svm, sigmoid

UNDETERMINED = "und"

# Language families, by ISO 639-1 code. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "austronesian": ("id", "jv", "ms", "su", "tl"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

MAX_TRAINING_ROWS = 6_000

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_BATCH_OPTIONS = {"run_bytes": 1 << 18, "row_bytes": _N_FEATURES // 4}

# Translation table that maps non-letter ASCII characters to spaces.
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else 32
    for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class Tournament:
    """One-vs-one classifier. Each column of `weights` is a class pair's SVM; a positive margin votes for the first."""

    entrants: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, cost: float) -> "Tournament":
        classes, weights = tuple(sorted(set(labels))), []
        for first, second in combinations(classes, 2):
            mask = (labels == first) | (labels == second)
            weights.append(
                fit_svm(
                    features[mask].astype(np.float32),
                    np.where(labels[mask] == first, 1, -1),
                    cost,
                )
            )
        return cls(classes, np.array(weights, np.float64).reshape(-1, _N_FEATURES).T)

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class index and its lowest pairwise confidence, which also breaks ties."""
        n_classes = len(self.entrants)
        first, second = np.triu_indices(n_classes, 1)
        pairwise_probs = np.ones((len(features), n_classes, n_classes))
        pairwise_probs[:, first, second] = sigmoid(4 * features @ self.weights)
        pairwise_probs[:, second, first] = 1 - pairwise_probs[:, first, second]
        min_probs = pairwise_probs.min(axis=2)
        predictions = ((pairwise_probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return predictions, min_probs[np.arange(len(features)), predictions]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Two-level model with a family classifier and one language classifier per family."""

    families: Tournament
    languages: tuple[Tournament, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
        max_training_rows: int = MAX_TRAINING_ROWS,
        cost: float = 2.0,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, using at most `max_training_rows` distinct texts balanced across languages.

        Rows with a null `lang` or no letters are ignored. `cost` is the SVM penalty (C) for margin violations.
        """
        labelled = select_texts(docs, "CAST(lang AS STRING) AS lang").filter(
            r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
        )

        def featurize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features = packed_rows(ngram_features(batch["text"]).astype(np.float16))
                yield batch.select(["lang", "text_hash"]).append_column(
                    "features", features
                )

        sample = stratified_sample(
            labelled.drop("doc_id"), "lang", "text_hash", max_training_rows
        )
        sample = map_arrow_batches(
            sample,
            featurize_partition,
            "lang string, text_hash bigint, features binary",
            **_BATCH_OPTIONS,
        )
        sample = sample.toArrow().sort_by(
            [("text_hash", "ascending"), ("lang", "ascending")]
        )
        features = unpack_rows(sample["features"], np.float16, _N_FEATURES)
        langs = sample["lang"].to_numpy()
        family_by_lang = {
            lang: family for family, members in families.items() for lang in members
        }
        family_labels = np.array(
            [family_by_lang.get(lang, lang) for lang in langs], object
        )
        family_model = Tournament.fit(features, family_labels, cost)
        return cls(
            family_model,
            tuple(
                Tournament.fit(
                    features[family_labels == name], langs[family_labels == name], cost
                )
                for name in family_model.entrants
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `family`, `lang_pred` and `score` (combined confidence of both levels, 0 to 1) per row.

        Texts that are null or have no letters get UNDETERMINED and score 0, as do all texts if the training set
        was empty. Exact ties are broken alphabetically. Rows are classified independently, including those with
        null or duplicate ids. Empty input returns an empty DataFrame.
        """

        def identify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **self._classify(batch["text"])}
                )

        schema = "doc_id bigint, family string, lang_pred string, score double"
        return map_arrow_batches(
            select_texts(docs).select("doc_id", "text"),
            identify_partition,
            schema,
            **_BATCH_OPTIONS,
        )

    def _classify(self, texts: pa.Array) -> dict[str, pa.Array]:
        labels = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            features = ngram_features(texts).astype(np.float64)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            family_ids, family_scores = self.families.play(features)
            for family_id in np.unique(family_ids[has_letter]):
                mask = has_letter & (family_ids == family_id)
                classifier = self.languages[family_id]
                lang_ids, lang_scores = classifier.play(features[mask])
                labels[0, mask], labels[1, mask] = (
                    self.families.entrants[family_id],
                    np.array(classifier.entrants)[lang_ids],
                )
                scores[mask] = family_scores[mask] * lang_scores
        family, lang = (pa.array(column, pa.string()) for column in labels)
        return {"family": family, "lang_pred": lang, "score": pa.array(scores.round(9))}


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of the relative frequencies of each text's hashed 1- to 4-byte n-grams (unit L2 norm)."""
    padding = _MAX_NGRAM_LENGTH - 1
    data, offsets = raw_bytes(
        pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), " " * padding, ""
        )
    )
    letters = (
        np.frombuffer(
            (b" " * padding + data.tobytes()).translate(_NON_LETTERS_TO_SPACE), np.uint8
        ).astype(np.uint32)
        ^ 32
    )
    row_offsets = np.repeat(np.arange(len(texts)) << _FEATURE_BITS, np.diff(offsets))
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.int64)
    hashes = np.zeros(len(data), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + letters[padding - shift : len(letters) - shift]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            row_offsets + (hashes >> 32 - _FEATURE_BITS), minlength=len(counts)
        )
    counts = counts.reshape(len(texts), _N_FEATURES).astype(np.float32)
    # Spaces are encoded as 0, so all-space n-grams hash to bucket 0.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
