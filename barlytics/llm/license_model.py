"""Logistic regression over word n-grams that predicts the licence family of a paragraph.

There are two classes in addition to the families: ``none`` for ordinary text, and ``unknown`` for a
licence outside the known families. Calibration uses licence names held out from training, so the
probability of ``unknown`` generalises to unseen licences.

A paragraph may name several licences. Each family whose *marker* (its name or standard wording)
appears in the paragraph is therefore classified separately, with other families' markers masked.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from barlytics.llm import arrays
from barlytics.llm import license_templates as templates
from barlytics.llm.learning import Adam

NONE, UNKNOWN = "none", "unknown"
CLASSES = (NONE, UNKNOWN, *templates.NAMES)

# Stop words, common to all English text. An n-gram must contain at least one other word.
_FUNCTION_WORDS = (
    "a an and are as at be by for from has in is it of on or that the this to was with"
)
_FILLER_TOKEN = "zzz"
_EXAMPLES_PER_CLASS = 600
_STEPS = 400
_BATCH_SIZE = 192
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-5
# A paragraph matches a marker if it contains at least this fraction of the marker's n-grams.
_MIN_MARKER_SHARE = 0.9


@dataclass(frozen=True)
class NGramVocabulary:
    """The unigrams, bigrams and trigrams that occur in the templates, stored as sorted hashes."""

    words: np.ndarray
    is_content: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> NGramVocabulary:
        """Build a vocabulary from the n-grams of ``texts``, excluding the filler token."""
        words = np.setdiff1d(_word_hashes(texts), _word_hashes([_FILLER_TOKEN]))
        word_vocab = cls(words, ~np.isin(words, _word_hashes([_FUNCTION_WORDS])), words)
        ngram_hashes = [hashes for _, hashes in word_vocab._candidates(pa.array(texts))]
        return cls(
            words, word_vocab.is_content, arrays.distinct(np.concatenate(ngram_hashes))
        )

    def find(
        self, paragraphs: pa.Array, orders: slice = slice(3)
    ) -> tuple[np.ndarray, ...]:
        """Return the sparse paragraph-by-n-gram matrix as sorted row and column indices."""
        rows, hashes = map(np.concatenate, zip(*self._candidates(paragraphs)[orders]))
        columns, in_vocab = _positions(self.hashes, hashes)
        flat_indices = arrays.distinct((rows * len(self.hashes) + columns)[in_vocab])
        return np.divmod(flat_indices, len(self.hashes))

    def matrix(self, paragraphs: pa.Array, orders: slice = slice(3)) -> np.ndarray:
        """Return the result of :meth:`find` as a dense matrix. Intended for small batches."""
        dense = np.zeros((len(paragraphs), len(self.hashes)), bool)
        dense[self.find(paragraphs, orders)] = True
        return dense

    def _candidates(self, paragraphs: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, per n-gram order, the paragraph indices and hashes of n-grams of known words."""
        words = arrays.TokenizedTexts.of(paragraphs, arrays.ALPHANUMERIC)
        hashes = words.hashes()
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.words.astype(np.uint16)] = True
        indices = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        word_ids, in_vocab = _positions(self.words, hashes[indices])
        indices = indices[in_vocab]
        is_content = self.is_content[word_ids[in_vocab]]
        rows = words.offsets.searchsorted(indices, "right") - 1
        hashes = hashes[indices]

        candidates = [(rows[is_content], hashes[is_content])]
        ngrams = hashes
        has_content = is_content
        for lag in (1, 2):
            ngrams = arrays.extend_hash(ngrams[:-1], hashes[lag:])
            has_content = has_content[:-1] | is_content[lag:]
            valid = (
                has_content
                & (indices[lag:] - indices[:-lag] == lag)
                & (rows[lag:] == rows[:-lag])
            )
            candidates.append((rows[lag:][valid], ngrams[valid]))
        return candidates


@dataclass(frozen=True)
class ReferenceTexts:
    """Reference texts with their ``classes`` and per-text normalised n-gram weights, ``shares``."""

    texts: np.ndarray
    classes: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(
        cls, by_family: dict[str, list[str]], ngrams: NGramVocabulary, orders: slice
    ) -> ReferenceTexts:
        """Vectorise each family's texts using the n-gram orders selected by ``orders``."""
        labelled = [
            (text, CLASSES.index(name))
            for name, family_texts in by_family.items()
            for text in family_texts
        ]
        texts, classes = map(np.array, zip(*labelled))
        features = ngrams.matrix(pa.array(texts), orders).T
        return cls(texts, classes, (features / features.sum(axis=0)).astype(np.float32))


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by n-gram and class, and the reference texts that confirm a prediction."""

    ngrams: NGramVocabulary
    weights: np.ndarray
    bias: np.ndarray
    templates: ReferenceTexts
    marks: ReferenceTexts

    def screen(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the indices of the paragraphs that are more likely than not a licence notice."""
        rows, columns = self.ngrams.find(paragraphs)
        rows, starts = np.unique(rows, return_index=True)
        probs = _softmax(np.add.reduceat(self.weights[columns], starts) + self.bias)
        return rows[probs[:, CLASSES.index(NONE)] < 0.5]

    def classify(self, notices: pa.Array) -> dict[str, np.ndarray]:
        """Return a prediction for each notice's top class and each other family with a marker in it.

        A prediction has the notice's ``row``, a ``family`` index, its ``probability``, and a
        ``likeliest`` flag for the top class. ``resemblance`` is the largest fraction of a
        template's bigrams found in the notice. ``reservation`` is true if the family's only
        matching marker is "all rights reserved".
        """
        features = self.ngrams.matrix(notices)
        logits = features @ self.weights + self.bias
        logits[:, CLASSES.index(NONE)] = -np.inf
        one_hot = np.eye(len(CLASSES), dtype=bool)
        is_top_class = one_hot[logits.argmax(axis=1)]
        has_marker = features @ self.marks.shares >= _MIN_MARKER_SHARE
        rows, families = np.nonzero(
            is_top_class | has_marker @ one_hot[self.marks.classes]
        )

        features = features[rows]
        has_marker = has_marker[rows]
        marker_ngrams = self.marks.shares.T
        family_markers = has_marker & (self.marks.classes == families[:, None])
        other_family_ngrams = (has_marker @ marker_ngrams > 0) & (
            family_markers @ marker_ngrams == 0
        )
        probs = _softmax((features & ~other_family_ngrams) @ self.weights + self.bias)
        overlap = (
            features
            @ self.templates.shares
            * (self.templates.classes == families[:, None])
        )
        is_reservation = np.isin(self.marks.texts, templates.RIGHTS_RESERVED_NOTICES)
        return {
            "row": rows,
            "family": families,
            "probability": probs[np.arange(len(rows)), families].astype(float),
            "likeliest": is_top_class[rows, families],
            "resemblance": overlap.max(axis=1).astype(float),
            "reservation": family_markers[:, is_reservation].any(axis=1)
            & ~family_markers[:, ~is_reservation].any(axis=1),
        }


def train_license_model(seed: int = 0) -> LicenseModel:
    """Train and calibrate on the templates, augmented with noise words and word dropout."""
    rng = random.Random(seed)
    family_templates = templates.templates_by_family()
    texts = [
        text for family_texts in family_templates.values() for text in family_texts
    ]
    ngrams = NGramVocabulary.of(
        [
            *texts,
            *templates.expand_phrases(templates.UNKNOWN_LICENSE_NAMES),
            *templates.HARD_NEGATIVES,
        ]
    )

    def build_dataset(
        unknown_names: tuple[str, ...], n_per_class: int
    ) -> tuple[np.ndarray, np.ndarray]:
        paragraphs, labels = _generate_examples(unknown_names, n_per_class, rng)
        return ngrams.matrix(pa.array(paragraphs)), np.array(labels)

    weights, bias = _fit(
        *build_dataset(templates.UNKNOWN_LICENSE_NAMES[:-2], _EXAMPLES_PER_CLASS), seed
    )
    features, labels = build_dataset(
        templates.UNKNOWN_LICENSE_NAMES[-2:], _EXAMPLES_PER_CLASS // 10
    )
    scale, shift = _calibrate(features @ weights + bias, labels)

    template_bigrams = ReferenceTexts.of(family_templates, ngrams, slice(1, 2))
    markers = ReferenceTexts.of(templates.markers_by_family(), ngrams, slice(3))
    return LicenseModel(
        ngrams, weights * scale, bias * scale + shift, template_bigrams, markers
    )


def _generate_examples(
    unknown_names: tuple[str, ...], n_per_class: int, rng: random.Random
) -> tuple[list[str], list[int]]:
    sources = {
        NONE: [templates.HARD_NEGATIVES, [""]],
        UNKNOWN: [templates.expand_phrases(unknown_names)],
    }
    for family, names in templates.NAMES.items():
        phrases = templates.expand_phrases(names)
        sources[family] = [phrases, templates.NOTICES.get(family, phrases)]
    all_texts = (text for pools in sources.values() for pool in pools for text in pool)
    noise_words = sorted(
        {word for text in all_texts for word in text.replace("-", " ").split()}
    )

    def augment(text: str) -> str:
        words = text.split()
        retained = [word for word in words if len(words) < 8 or rng.random() > 0.03]
        noise = rng.choices(noise_words, k=rng.choice((0, 3, 20)))
        return f" {_FILLER_TOKEN} ".join([" ".join(retained), *noise])

    names = [*CLASSES, NONE, NONE] * n_per_class
    paragraphs = [augment(rng.choice(rng.choice(sources[name]))) for name in names]
    return paragraphs, list(map(CLASSES.index, names))


def _fit(
    features: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((features.shape[1], len(CLASSES)), np.float32)
    bias = np.zeros(len(CLASSES), np.float32)
    bias[CLASSES.index(NONE)] = 5
    optimiser = Adam([weights, bias], _LEARNING_RATE)
    rng = np.random.default_rng(seed)
    for lr_scale in np.linspace(1, 0, _STEPS, endpoint=False).tolist():
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        inputs = features[batch].astype(np.float32)
        errors = _softmax(inputs @ weights + bias)
        errors[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        optimiser.step(
            [
                inputs.T @ errors / _BATCH_SIZE + _WEIGHT_DECAY * weights,
                errors.mean(axis=0),
            ],
            lr_scale,
        )
    return weights, bias


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and the unknown-class shift that minimise log loss."""
    is_unknown = np.array(CLASSES) == UNKNOWN

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        probs = _softmax(logits * params[0] + params[1])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    scales = np.geomspace(0.5, 2, 9).tolist()
    shifts = np.linspace(-2, 2, 9)
    return min(
        ((scale, shift * is_unknown) for scale in scales for shift in shifts),
        key=log_loss,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _word_hashes(texts: list[str]) -> np.ndarray:
    return arrays.TokenizedTexts.of(pa.array(texts), arrays.ALPHANUMERIC).hashes()


def _positions(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in a sorted array, and a mask of the queries that were found."""
    indices = sorted_values.searchsorted(queries).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == queries
