"""Toxicity classification with weak supervision.

Labeling functions (LFs) based on lexicons and patterns vote on every text. Some are handwritten;
others are mined from the available labels to cover unlisted languages and slang. A generative label
model estimates LF accuracies and correlations and assigns each text a probabilistic label. Those
labels are used to mine a larger vocabulary and train the linear classifier for final scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tunemill.llm.batches import matrix_to_list_array, apply_text_udf
from tunemill.llm.fitting import (
    LinearModel,
    to_matrix,
    bounded_sample,
    fit_logistic,
    sigmoid,
)
from tunemill.llm.label_model import LabelModel, fit_label_model
from tunemill.llm.lexicons import count_lexicon_matches, mine_terms
from tunemill.llm.words import ALPHANUMERIC, Words
from tunemill.sources.scratch import materialize


@dataclass(frozen=True)
class LabelingFunction:
    """Fires on a text that matches an RE2 ``pattern``, or has enough words from its ``terms``."""

    name: str
    terms: frozenset[str] = frozenset()
    pattern: str | None = None
    min_hits: int = 1
    min_density: float = 0.0


def _make_keyword_lf(name: str, keywords: str) -> LabelingFunction:
    return LabelingFunction(name, frozenset(keywords.split()))


# Common abusive words in English, German, French and Spanish, plus patterns for abusive phrases.
MANUAL_LABELING_FUNCTIONS = (
    _make_keyword_lf(
        "name_calling",
        """idiot idiots moron morons imbecile cretin loser losers jerk clown scum scumbag dumbass
        dummkopf trottel vollidiot abschaum crétin imbécile abruti idiota imbécil cretino""",
    ),
    _make_keyword_lf(
        "contempt",
        """stupid dumb pathetic worthless disgusting trash brainless vile despicable
        dumm erbärmlich widerlich stupide minable dégoûtant estúpido patético asqueroso""",
    ),
    _make_keyword_lf(
        "profanity",
        """fuck* shit bullshit bitch bastard asshole wanker scheiße arschloch wichser
        merde putain connard salope mierda puta cabrón gilipollas""",
    ),
    LabelingFunction(
        "personal_attack",
        pattern=r"(?i)\b(you(['’]re| are) (such |so |just )?(an? )?(idiot|stupid|dumb|ugly|useless)"
        r"|you suck|shut up|go to hell|nobody likes you)\b",
    ),
    LabelingFunction(
        "threat",
        pattern=r"(?i)\b((kill|hurt|beat|shoot|stab) (you|yourself)|hope you die)\b",
    ),
    LabelingFunction(
        "masked_profanity",
        pattern=r"(?i)\b(f[*@#]+c?k|sh[*@#!1]t|b[*@#!1]tch|a[$*]{2}hole)",
    ),
)

# Minimum lift per tier. The classifier uses two lexicons per tier, one without stems and one with.
LIFT_TIERS = (0.0, 40.0, 150.0)

# The lexicons overlap, so L2 regularization keeps their weights from cancelling each other out.
RIDGE_PER_EXAMPLE = 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions (``voters``), their label model and the classifier over ``lexicons``."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    lexicons: tuple[frozenset[str], ...]
    classifier: LinearModel


def _build_mined_lfs(terms: Sequence[Row]) -> list[LabelingFunction]:
    """Build LFs on disjoint subsets of the mined words and stems, and stricter LFs on the full sets."""
    lfs = []
    for term_type, is_stem in (("words", False), ("stems", True)):
        selected_terms = [
            row.term for row in terms if row.term.endswith("*") == is_stem
        ]
        lfs += [
            LabelingFunction(
                f"mined_{term_type}_{i}",
                frozenset(selected_terms[i::3]),
                min_density=0.001,
            )
            for i in range(3)
        ]
        lfs.append(
            LabelingFunction(
                f"many_mined_{term_type}",
                frozenset(selected_terms),
                min_hits=2,
                min_density=0.005,
            )
        )
    return [lf for lf in lfs if lf.terms]


def _build_lexicon_tiers(
    gold_terms: Sequence[Row], candidate_terms: Iterable[str]
) -> tuple[frozenset[str], ...]:
    """Build the classifier's lexicons. Only gold labels can promote a term above the lowest tier.

    Under the label model, the LFs' own terms would always have the highest lift, and the
    classifier would only learn to reproduce the LFs.
    """
    lifts = dict.fromkeys(candidate_terms, 0.0) | dict(gold_terms)
    return tuple(
        frozenset(
            term
            for term in lifts
            if lifts[term] >= min_lift and (include_stems or term[-1] != "*")
        )
        for include_stems in (False, True)
        for min_lift in LIFT_TIERS
    )


def compute_vote_bitmask(lfs: Sequence[LabelingFunction]) -> Column:
    """Return a bitmask in which bit n is set if labeling function n fires on the ``text`` column."""

    def apply_lfs(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        hits = count_lexicon_matches(words, [lf.terms for lf in lfs])
        votes = np.zeros(len(texts), np.int64)
        for bit, lf in enumerate(lfs):
            is_match = hits[:, bit] >= np.maximum(
                lf.min_hits, lf.min_density * words.counts
            )
            if lf.pattern:
                is_match |= np.asarray(pc.match_substring_regex(texts, lf.pattern))
            votes[is_match] |= 1 << bit
        return pa.array(votes)

    return apply_text_udf(apply_lfs, "long")


def _build_features(lexicons: Sequence[frozenset[str]]) -> Column:
    """Build the feature vector: tanh-scaled hit counts and densities per lexicon, then log length."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC)
        hits = count_lexicon_matches(words, lexicons)
        density = np.tanh(100 * hits / (words.counts[:, None] + 100))
        log_length = np.log(words.counts + 100)
        return matrix_to_list_array(
            np.column_stack([np.tanh(hits / 3), density, log_length])
        )

    return apply_text_udf(extract_features, "array<double>")


def _sample_texts(docs: DataFrame, targets: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` (``text``, ``target``) rows for ``targets`` (``doc_id``, ``target``)."""
    mean_targets = targets.groupBy("doc_id").agg(F.avg("target").alias("target"))
    sampled_targets = bounded_sample(mean_targets, limit, ["doc_id"])
    examples = docs.join(F.broadcast(sampled_targets), "doc_id").groupBy(
        "doc_id", "target"
    )
    return materialize(examples.agg(F.max("text").alias("text")).drop("doc_id"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = MANUAL_LABELING_FUNCTIONS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and possibly empty ``labels`` (``doc_id``, ``label``).

    The label model is fitted on the votes for all documents. The lexicons and classifier are each
    fitted on at most ``max_examples`` documents. Labels other than 0 and 1 are ignored, and
    duplicate labels for a document resolve to the maximum.
    """
    docs = docs.select("doc_id", "text")
    gold_labels = materialize(
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    gold_examples = _sample_texts(
        docs, gold_labels.withColumnRenamed("label", "target"), max_examples
    )
    gold_terms = mine_terms(gold_examples)
    all_lfs = (*lfs, *_build_mined_lfs(gold_terms))

    votes = docs.select("doc_id", compute_vote_bitmask(all_lfs).alias("votes"))
    votes = materialize(votes.join(gold_labels, "doc_id", "left"))
    label_model = fit_label_model(votes, len(all_lfs))
    target = F.coalesce(
        F.col("label").cast("double"), label_model.posterior(F.col("votes"))
    )
    examples = _sample_texts(
        docs, votes.select("doc_id", target.alias("target")), max_examples
    )

    seed_terms = [term for lf in lfs for term in lf.terms]
    lexicons = _build_lexicon_tiers(
        gold_terms, seed_terms + [row.term for row in mine_terms(examples)]
    )
    train_table = examples.select(
        _build_features(lexicons).alias("features"), "target"
    ).toArrow()
    features = to_matrix(train_table["features"], 2 * len(lexicons) + 1)
    ridge = RIDGE_PER_EXAMPLE * max(len(train_table), 1)
    classifier = fit_logistic(
        features, train_table["target"].to_numpy(), ridge, with_bias=True
    )
    return ToxicityModel(all_lfs, label_model, lexicons, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the document-level toxicity probability, for each row.

    Null ``text`` is treated as empty. Rows with null or duplicate ids are preserved, and identical
    texts get the same score. A model trained on an empty dataset scores every row 0.5.
    """
    featurized_docs = docs.select(
        "doc_id", _build_features(model.lexicons).alias("features")
    )
    score = sigmoid(model.classifier.apply(F.col("features")))
    return featurized_docs.select("doc_id", score.alias("score"))
