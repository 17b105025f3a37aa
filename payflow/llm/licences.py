"""Detect licence notices in documents using only Spark SQL.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a
licence family or ``unknown``. It is trained on augmented copies of known templates. The negative
examples are other licences, hard negatives and template fragments that name no licence. A holdout
set calibrates the temperature and the bias of the unknown class. A prediction is confirmed only if
the paragraph also contains most of the n-grams in one of the family's templates.

The sparse matrix product is implemented by joining n-grams to the vocabulary, whose size is fixed
by the templates. Only the IDs of matching n-grams are shuffled, never the text.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.functions.columns import prevent_pushdown
from payflow.llm import frames, licence_notices
from payflow.llm.frames import KEY
from payflow.llm.licence_notices import UNKNOWN

# Common, uninformative words. They are removed before bigrams are built.
_STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
_COPIES_PER_TEMPLATE = 16
_HOLDOUT_FRACTION = 0.25
_WORD_DROPOUT_RATE = 0.1
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
_NOTICE_SCHEMA = "paragraph int, family string, probability double, similarity double, confirmed boolean"


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier parameters and the n-gram IDs of each family's templates.

    ``families`` begins with ``UNKNOWN``. ``weights`` has one row per n-gram in ``vocabulary``.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]

    @classmethod
    def fit(
        cls, spark: SparkSession, templates: Sequence[tuple[str, str]] | None = None
    ) -> LicenceModel:
        """Train on 16 variants of each (family, text) pair, defaulting to the built-in templates."""
        templates = list(templates or licence_notices.templates())
        families = [UNKNOWN, *sorted({family for family, _ in templates} - {UNKNOWN})]
        records = [
            {"label": families.index(family), "text": text}
            for family, text in templates
        ]
        records = _nested_literal(records, "array<struct<label:int,text:string>>")
        templates_df = (
            spark.range(1)
            .select(F.inline(records))
            .withColumn("words", _tokenize(F.col("text")))
        )

        positive_rows = (
            templates_df.filter("label > 0")
            .select("label", _build_ngrams(F.col("words")))
            .collect()
        )
        vocabulary = sorted({ngram for _, ngrams in positive_rows for ngram in ngrams})
        ngram_to_id = {ngram: ngram_id for ngram_id, ngram in enumerate(vocabulary)}
        encoded_templates = [[] for _ in families]
        for label, ngrams in positive_rows:
            encoded_templates[label].append(
                sorted({ngram_to_id[ngram] for ngram in ngrams})
            )

        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        with storage.materialized(
            _generate_training_examples(templates_df, _get_unigrams(vocabulary)),
            "examples",
        ) as examples_df:
            estimator = LogisticRegression(
                family="multinomial", regParam=1e-4, maxIter=40
            )
            train_df = vectorizer.transform(examples_df.filter("NOT held_out"))
            lr_model = estimator.setStandardization(False).fit(train_df)
            weights = lr_model.coefficientMatrix.toArray().T.tolist()
            model = cls(
                families,
                vocabulary,
                weights,
                list(lr_model.interceptVector),
                encoded_templates,
            )
            return model._calibrated(examples_df.filter("held_out"))

    def with_licences(
        self,
        documents: DataFrame,
        min_probability: float = 0.5,
        min_similarity: float = 0.75,
        paragraph_break: str = r"\n",
    ) -> DataFrame:
        """Add ``licences`` (the sorted, confirmed families) and the detected ``notices``.

        A notice is a paragraph, indexed from 0, whose predicted class is a licence family with a
        probability of at least ``min_probability``. Its ``similarity`` is the highest fraction of
        n-grams it matches in any of that family's templates, and it is ``confirmed`` if that is at
        least ``min_similarity``. Ties between classes are broken by their order in ``families``.
        Both columns are empty arrays for null or empty text.
        """
        paragraphs = F.posexplode(F.split(frames.valid_text(), paragraph_break))
        df = frames.select_with_key(documents, frames.valid_text().alias("text"))
        df = df.select(*KEY, paragraphs.alias("paragraph", "text"))
        df = df.withColumn("words", prevent_pushdown(_tokenize(F.col("text"))))
        # A paragraph with no vocabulary words has no features, so it cannot be a notice.
        df = df.filter(
            F.exists("words", lambda word: word.isin(_get_unigrams(self.vocabulary)))
        )
        df = df.withColumn("grams", _build_ngrams(F.col("words")))
        df = self._with_logits(df, *KEY, "paragraph")

        predicted_label = (
            F.array_position("logits", F.array_max("logits")).cast("int") - 1
        )
        df = df.withColumn("label", prevent_pushdown(predicted_label)).filter(
            "label > 0"
        )
        probability = F.exp(_log_probability(F.col("logits"), F.col("label")))
        templates = F.get(
            _nested_literal(self.templates, "array<array<array<int>>>"), "label"
        )
        coverages = F.transform(templates, _template_coverage)
        df = df.withColumns(
            {"probability": probability, "similarity": F.array_max(coverages)}
        )
        notice = F.struct(
            "paragraph",
            F.get(F.lit(self.families), "label").alias("family"),
            "probability",
            "similarity",
            (F.col("similarity") >= min_similarity).alias("confirmed"),
        )
        notices_df = df.filter(F.col("probability") >= min_probability).groupBy(*KEY)
        notices_df = notices_df.agg(
            F.sort_array(F.collect_list(notice)).alias("notices")
        )

        notices = F.coalesce(
            "notices", F.array().cast(f"array<struct<{_NOTICE_SCHEMA}>>")
        )
        confirmed_families = F.filter(notices, lambda x: x["confirmed"])["family"]
        return frames.left_join_by_key(documents, notices_df).withColumns(
            {
                "notices": notices,
                "licences": F.sort_array(F.array_distinct(confirmed_families)),
            }
        )

    def _with_logits(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Return the matched n-gram IDs (``found``) and the ``logits`` for each key.

        Keys with no ``grams`` in the vocabulary are dropped.
        """
        vocabulary = F.posexplode(_nested_literal(self.vocabulary, "array<string>"))
        vocabulary = df.sparkSession.range(1).select(vocabulary.alias("number", "gram"))
        ngrams_df = df.select(*key_columns, F.explode("grams").alias("gram"))
        matched_df = ngrams_df.join(F.broadcast(vocabulary), "gram").groupBy(
            *key_columns
        )
        matched_df = matched_df.agg(
            F.sort_array(F.collect_set("number")).alias("found")
        )

        weights = _nested_literal(self.weights, "array<array<double>>")

        def add_weights(acc: Column, ngram_id: Column) -> Column:
            return F.zip_with(acc, F.get(weights, ngram_id), lambda x, y: x + y)

        logits = F.aggregate(
            "found", _nested_literal(self.intercepts, "array<double>"), add_weights
        )
        return matched_df.withColumn("logits", prevent_pushdown(logits))

    def _calibrated(self, holdout_df: DataFrame) -> LicenceModel:
        """Return a copy of the model calibrated on the holdout set.

        A grid search picks the temperature and ``UNKNOWN`` logit shift that maximize log-likelihood.
        """
        df = self._with_logits(holdout_df, "example", "label")
        df = df.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        df = df.withColumn("shift", F.explode(F.lit(_UNKNOWN_SHIFTS)))

        def calibrate_logit(logit: Column, label: Column) -> Column:
            return logit / F.col("temperature") + F.when(
                label == 0, F.col("shift")
            ).otherwise(0)

        df = df.withColumn("logits", F.transform("logits", calibrate_logit))
        log_likelihood = F.sum(_log_probability(F.col("logits"), F.col("label")))
        grid_scores = df.groupBy("temperature", "shift").agg(log_likelihood).collect()
        temperature, shift, _ = max(
            grid_scores, key=lambda row: row[2], default=(1.0, 0.0, None)
        )
        intercepts = [float(value) / temperature for value in self.intercepts]
        intercepts[0] += shift
        weights = [[value / temperature for value in row] for row in self.weights]
        return replace(self, weights=weights, intercepts=intercepts)


def _generate_training_examples(
    templates_df: DataFrame, unigrams: list[str]
) -> DataFrame:
    """Augment each template with word dropout, and sample one or two words as ``UNKNOWN`` examples.

    Random vocabulary words are added to both as noise, since any long prose paragraph contains some.
    """
    copy_index = F.explode(F.sequence(F.lit(0), F.lit(_COPIES_PER_TEMPLATE - 1)))
    df = templates_df.withColumn("copy", copy_index).withColumn(
        "example", F.xxhash64("label", "text", "copy")
    )
    is_original = F.col("copy") == 0
    is_fragment = F.col("copy") % 4 == 3

    def should_keep_word(_: Column, index: Column) -> Column:
        return is_original | ~frames.in_sample(_WORD_DROPOUT_RATE, "example", index)

    def sample_words(words: Column, count: Column) -> Column:
        def pick_word(_: Column, index: Column) -> Column:
            return F.get(
                words, F.pmod(F.xxhash64(index, "example"), F.size(words)).cast("int")
            )

        return F.transform(F.array_repeat(F.lit(0), count.cast("int")), pick_word)

    noise_words = sample_words(
        _nested_literal(unigrams, "array<string>"), F.pmod("example", F.lit(6)) ** 2
    )
    fragment = sample_words(F.col("words"), F.lit(2))
    augmented_ngrams = frames.let(F.filter("words", should_keep_word), _build_ngrams)
    return df.select(
        "example",
        F.when(is_fragment, 0).otherwise(F.col("label")).alias("label"),
        F.concat(
            F.when(is_fragment, fragment).otherwise(augmented_ngrams), noise_words
        ).alias("grams"),
        (~is_original & frames.in_sample(_HOLDOUT_FRACTION, "example")).alias(
            "held_out"
        ),
    )


def _tokenize(text: Column) -> Column:
    # Lowercase ASCII only: the first call to ``lower`` spends many seconds initializing ICU per JVM.
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.replace(lowercased, F.lit("licenc"), F.lit("licens"))
    words = F.split(normalized, r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda word: ~word.isin("", *_STOP_WORDS))


def _build_ngrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    bigrams = F.transform(
        leading_words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    return F.concat(words, bigrams)


def _get_unigrams(vocabulary: list[str]) -> list[str]:
    return [ngram for ngram in vocabulary if " " not in ngram]


def _template_coverage(template: Column) -> Column:
    return F.size(F.array_intersect(template, "found")) / F.size(template)


def _log_probability(logits: Column, label: Column) -> Column:
    def log_sum_exp(max_logit: Column) -> Column:
        return max_logit + F.log(
            F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - max_logit))
        )

    return F.get(logits, label) - frames.let(F.array_max(logits), log_sum_exp)


def _nested_literal(value: list, data_type: str) -> Column:
    """Encode a nested value as a single JSON literal, which Catalyst parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
