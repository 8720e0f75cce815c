"""License notice detection using a paragraph classifier and template matching.

A sparse multinomial logistic regression over unigrams and bigrams labels each paragraph with a
license family or ``unknown``. The weights are embedded in a column expression, so inference is a
single pass of built-in Spark functions with no shuffle.
"""

from __future__ import annotations

import dataclasses
import itertools
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmill.llm.frames import take_bounded_sample, text_or_empty, with_struct_fields
from oddsmill.llm.license_notices import HARD_NEGATIVES, LICENSE_FAMILIES, LicenseFamily
from oddsmill.session import write_out

UNKNOWN = "unknown"

PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
"""Matches a blank line or a line break after a sentence, so hard-wrapped lines are not split."""

_TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_HOLDOUT_MODULUS = 5
_WORD_DROPOUT_MODULUS = 25
_MAX_CONTEXT_LENGTH = 2000


def _build_typed_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that references it multiple times."""
    return F.transform(F.array(value), lambda bound: expression(bound))[0]


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(
        next_words, lambda word, i: F.concat(F.get(words, i), F.lit(" "), word)
    )


def _extract_ngrams(text: Column, vocabulary: Sequence[str] | None = None) -> Column:
    ngrams = _bind_once(
        _tokenize(text), lambda words: F.concat(words, _build_bigrams(words))
    )
    if vocabulary is not None:
        ngrams = F.filter(ngrams, lambda ngram: ngram.isin(*vocabulary))
    return F.array_distinct(ngrams)


def _extract_ngrams_per_text(texts: Column) -> Column:
    return F.transform(texts, lambda text: _extract_ngrams(text))


def _compute_template_similarity(text: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's unigrams and bigrams found in ``text``."""

    def max_containment(ngrams: Column) -> Column:
        scores = F.transform(
            templates, lambda t: F.size(F.array_intersect(ngrams, t)) / F.size(t)
        )
        return F.array_max(scores)

    return _bind_once(_extract_ngrams(text), max_containment)


def _log_sum_exp(logits: Column) -> Column:
    def compute_shifted(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
        )

    return _bind_once(F.array_max(logits), compute_shifted)


@dataclasses.dataclass(frozen=True)
class LicenseModel:
    """A license classifier: class names (``unknown`` first), per-class weights and template n-grams."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]

    def logits(self, paragraph: Column) -> Column:
        """Return the per-class logits for a paragraph."""
        weights = _build_typed_literal(self.weights, "map<string, array<double>>")
        return F.aggregate(
            _extract_ngrams(paragraph, list(self.weights)),
            _build_typed_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: F.zip_with(acc, weights[ngram], lambda x, y: x + y),
        )

    def calibrated(self, examples: DataFrame) -> LicenseModel:
        """Return a copy with the temperature and ``unknown`` bias that minimize held-out log loss."""
        grid = list(itertools.product(_TEMPERATURES, _UNKNOWN_SHIFTS))
        trial = F.col("trial")
        adjusted_logits = F.transform(
            "logits",
            lambda logit, i: (logit + F.when(i == 0, trial[1]).otherwise(0)) / trial[0],
        )
        loss = _bind_once(
            adjusted_logits,
            lambda logits: _log_sum_exp(logits) - F.get(logits, "label"),
        )
        losses = (
            examples.select(
                "label", F.explode(F.array(self.logits(F.col("text")))).alias("logits")
            )
            .withColumn(
                "trial", F.explode(_build_typed_literal(grid, "array<array<double>>"))
            )
            .groupBy("trial")
            .agg(F.round(F.avg(loss), 9).alias("loss"))
        )
        temperature, shift = min(
            losses.collect(), key=lambda row: (row.loss, row.trial)
        ).trial
        intercepts = [self.intercepts[0] + shift, *self.intercepts[1:]]
        return dataclasses.replace(
            self,
            intercepts=[value / temperature for value in intercepts],
            weights={
                ngram: [value / temperature for value in coefs]
                for ngram, coefs in self.weights.items()
            },
        )

    def scan(
        self, docs: DataFrame, min_probability: float = 0.5, min_similarity: float = 0.8
    ) -> DataFrame:
        """Classify each paragraph of ``text`` and add the license detection columns.

        ``notices`` lists the paragraphs (0-indexed) whose predicted ``family`` reaches
        ``min_probability``, with their similarity to its closest template (``resemblance``) and
        whether that reaches ``min_similarity`` (``confirmed``). ``families`` holds the sorted
        confirmed families, and ``license`` the most probable one, or ``unknown``. For ``unknown``,
        ``probability`` is the minimum over all paragraphs. Each paragraph gets a single family, and
        ties between notices go to the last one.

        Null or empty text counts as one paragraph and is labeled unknown. Long texts are not
        truncated. Rows are scored independently, so duplicates get identical results, other columns
        may be null and empty input yields empty output. Output columns overwrite input columns of
        the same name.
        """
        class_names = F.lit(self.classes)
        templates = _build_typed_literal(self.templates, "array<array<array<string>>>")

        def classify(text: Column, index: Column) -> Column:
            def build_prediction(logits: Column, log_norm: Column) -> Column:
                return F.struct(
                    index.alias("paragraph"),
                    text.alias("text"),
                    (F.array_position(logits, F.array_max(logits)) - 1)
                    .cast("int")
                    .alias("label"),
                    F.exp(F.array_max(logits) - log_norm).alias("probability"),
                    F.exp(logits[0] - log_norm).alias("unknown"),
                )

            return _bind_once(
                self.logits(text),
                lambda logits: _bind_once(
                    _log_sum_exp(logits),
                    lambda log_norm: build_prediction(logits, log_norm),
                ),
            )

        def match_templates(prediction: Column) -> Column:
            return _bind_once(
                _compute_template_similarity(
                    prediction.text, F.get(templates, prediction.label)
                ),
                lambda similarity: F.struct(
                    prediction.probability.alias("probability"),
                    prediction.paragraph.alias("paragraph"),
                    F.get(class_names, prediction.label).alias("family"),
                    similarity.alias("resemblance"),
                    (similarity >= min_similarity).alias("confirmed"),
                ),
            )

        def summarize(predictions: Column, notices: Column) -> Column:
            confirmed = F.filter(notices, lambda notice: notice.confirmed)
            top_notice = F.array_max(confirmed)
            return F.struct(
                F.size(predictions).cast("long"),
                F.coalesce(top_notice.family, F.lit(UNKNOWN)),
                F.coalesce(top_notice.probability, F.array_min(predictions.unknown)),
                F.sort_array(F.array_distinct(confirmed.family)),
                notices,
            )

        def build_result(predictions: Column) -> Column:
            candidates = F.filter(
                predictions,
                lambda p: (p.label > 0) & (p.probability >= min_probability),
            )
            return _bind_once(
                F.transform(candidates, match_templates),
                lambda notices: summarize(predictions, notices),
            )

        result = _bind_once(
            F.transform(F.split(text_or_empty(), PARAGRAPH_BREAK), classify),
            build_result,
        )
        fields = ["n_paragraphs", "license", "probability", "families", "notices"]
        return with_struct_fields(docs, result, fields)


def _sample_contexts(
    docs: DataFrame, templates: list[list[str]], sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` paragraphs, indexed by ``slot``, excluding likely notices."""
    draw_hash = F.hash("draw")
    paragraph = _bind_once(
        F.split(text_or_empty(), PARAGRAPH_BREAK),
        lambda paragraphs: F.get(paragraphs, F.pmod(draw_hash, F.size(paragraphs))),
    )
    sample = (
        take_bounded_sample(docs.select("text"), sample_size, seed)
        .select("draw", F.explode(F.array(paragraph)).alias("context"))
        .filter(F.length("context") <= _MAX_CONTEXT_LENGTH)
        .agg(
            F.sort_array(F.collect_set(F.struct("draw", "context")))["context"].alias(
                "contexts"
            )
        )
        .selectExpr("posexplode(contexts) AS (slot, context)")
    )
    similarity = _compute_template_similarity(
        F.col("context"), _build_typed_literal(templates, "array<array<string>>")
    )
    return sample.filter(similarity < 0.7)


def _build_training_examples(
    contexts: DataFrame, families: Sequence[LicenseFamily], sample_size: int, seed: int
) -> DataFrame:
    """Build two examples per context: a positive (a notice with word dropout) and a negative."""
    slot = F.col("slot")

    def random_int(salt: str, upper_bound: Column | int, *extra_cols: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{salt} {seed}"), slot, *extra_cols), F.lit(upper_bound)
        ).cast("int")

    family_index = (slot % len(families)).cast("int")
    notices = F.get(
        _build_typed_literal(
            [family.notices() for family in families], "array<array<string>>"
        ),
        family_index,
    )
    words = _tokenize(F.get(notices, random_int("notice", F.size(notices))))
    notice = F.array_join(
        F.filter(words, lambda _, i: random_int("drop", _WORD_DROPOUT_MODULUS, i) > 0),
        " ",
    )
    hard_negative = F.get(
        F.lit(list(HARD_NEGATIVES)), random_int("decoy", 2 * len(HARD_NEGATIVES))
    )
    context = F.when(random_int("context", 3) > 0, F.col("context"))

    def build_example(label: Column, suffix: Column) -> Column:
        return F.struct(
            label.alias("label"), F.concat_ws(" ", context, suffix).alias("text")
        )

    slots = contexts.sparkSession.range(sample_size, numPartitions=1).toDF("slot")
    return slots.join(F.broadcast(contexts), "slot", "left").select(
        (random_int("fold", _HOLDOUT_MODULUS) == 0).alias("held_out"),
        F.inline(
            F.array(
                build_example(family_index + 1, notice),
                build_example(F.lit(0), hard_negative),
            )
        ),
    )


def train_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    sample_size: int = 3000,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier to distinguish ``families`` from each other and from regular ``docs`` text.

    Generates ``2 * sample_size`` labeled examples regardless of corpus size: sampled paragraphs
    with a notice appended, and the same paragraphs without one. 20% are held out for calibration.
    If ``docs`` is empty, training uses only the notices and hard negatives.
    """
    family_list = list(families.values())
    vocabulary_texts = [
        text for family in family_list for text in family.notices()
    ] + list(HARD_NEGATIVES)
    templates = _build_typed_literal(
        [[], *(family.templates() for family in family_list)], "array<array<string>>"
    )
    candidate_ngrams = F.array_distinct(
        F.flatten(
            _extract_ngrams_per_text(
                _build_typed_literal(vocabulary_texts, "array<string>")
            )
        )
    )
    one_row = docs.sparkSession.sql("SELECT 1")
    candidate_ngrams, templates = one_row.select(
        candidate_ngrams, F.transform(templates, _extract_ngrams_per_text)
    ).first()
    contexts = _sample_contexts(
        docs, list(itertools.chain(*templates)), sample_size, seed
    )
    examples = _build_training_examples(contexts, family_list, sample_size, seed)
    examples = write_out(
        examples.withColumn("ngrams", _extract_ngrams(F.col("text"), candidate_ngrams))
    )

    # Spark map lookups are linear scans, so put the n-grams most frequent in regular text first.
    ngram_counts = examples.selectExpr(
        "explode(ngrams) AS ngram", "int(label = 0) AS ordinary"
    )
    ngram_counts = ngram_counts.groupBy("ngram").agg(-F.sum("ordinary")).collect()
    vocabulary = [ngram for ngram, _ in sorted(ngram_counts, key=lambda row: row[::-1])]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
    weights = zip(
        vocabulary,
        lr_model.coefficientMatrix.toArray().T.round(6).tolist(),
        strict=True,
    )
    model = LicenseModel(
        [UNKNOWN, *families],
        lr_model.interceptVector.toArray().round(6).tolist(),
        {ngram: coefs for ngram, coefs in weights if any(coefs)},
        templates,
    )
    return model.calibrated(examples.filter("held_out"))
