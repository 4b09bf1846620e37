"""Flag documents whose text statistics are outliers for their language and source.

No labels are needed. The baseline is a robust estimate, so low-quality documents cannot mask
themselves as inliers as long as they make up less than half of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.robust_covariance import RobustCovariance, chi_square_quantile
from feedtally.llm.rows import KEY, join_results, document_key, select_keyed_texts
from feedtally.llm.text_stats import with_text_stats
from feedtally.operators.joins import lookup_join
from feedtally.sources.scratch import Scratch, materialize

# Statistics used for outlier detection, with variance-stabilizing transforms. Each maps to a
# tolerance: a difference too small to indicate a change in quality.
STATISTICS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(1 - n_letters / word_chars)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.14,
    "sqrt(n_repeat_words / n_words)": 0.14,
}

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Group size at which a source's own estimate and its language's estimate are weighted equally.
_SHRINKAGE_PRIOR_WEIGHT = 50

_ESTIMATOR = RobustCovariance(tuple(STATISTICS.values()))


def mark_outliers(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-5,
) -> DataFrame:
    """Check each document against two fixed rules, then test whether it is an outlier in its group.

    Adds the `COUNT_COLUMNS` (see `TextStats`) and:

    * `base_failed`: it has no words, fewer than `min_words`, or over `max_repeat_percent` of them
      in repeated runs. Such documents, including null and empty ones, are excluded from fitting;
    * `distance`: for the others, the Mahalanobis distance of its `STATISTICS` from the
      minimum-covariance-determinant estimate of its `lang` and `source`;
    * `kept`: it passed the rules and is within the chi-square threshold for `false_positive_rate`.

    Estimates from small samples are unreliable, so each is shrunk toward its language's estimate,
    with less shrinkage for larger groups. A null language or source forms its own group.
    Duplicate rows are all counted and get the same result. Other columns pass through, unless their
    names collide with an added column.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    fails_rules = (F.col("n_words") < max(min_words, 1)) | too_repetitive
    max_distance = chi_square_quantile(1 - false_positive_rate, len(STATISTICS)) ** 0.5
    key_columns = (*KEY, "lang", "source")
    with Scratch(docs.sparkSession) as scratch:
        doc_stats = scratch.table(
            with_text_stats(select_keyed_texts(docs, "lang", "source")).select(
                *key_columns,
                *COUNT_COLUMNS,
                fails_rules.alias("base_failed"),
                F.when(~fails_rules, F.array(*map(F.expr, STATISTICS))).alias("vector"),
                _null_safe_group_key("lang", "source").alias("scope"),
            )
        )
        exploded_scopes = F.explode(
            F.array("scope", _null_safe_group_key("lang"))
        ).alias("scope")
        training_data = doc_stats.where(~F.col("base_failed")).select(
            *KEY, exploded_scopes, "vector"
        )
        models = scratch.table(
            _shrink_toward_language(_ESTIMATOR.fit(scratch, training_data))
        )
        distance = F.when(~F.col("base_failed"), F.sqrt(_ESTIMATOR.squared_distance()))
        results = materialize(
            lookup_join(doc_stats, models, ["scope"], "left")
            .select(
                *key_columns, *COUNT_COLUMNS, "base_failed", distance.alias("distance")
            )
            .withColumn(
                "kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False))
            )
            .distinct()
        )
    group_keys = {"lang": F.col("lang"), "source": F.col("source")}
    return join_results(docs, results, document_key() | group_keys)


def _null_safe_group_key(*names: Column | str) -> Column:
    """Build a null-safe join key: arrays compare equal even if some elements are null."""
    return F.array(*names).cast("array<string>")


def _shrink_toward_language(estimates: DataFrame) -> DataFrame:
    """Shrink each source's estimate toward its language's, returning `center` and `precision`."""
    languages = estimates.where(F.size("scope") == 1).select(
        F.col("scope").alias("language"), F.struct("center", "scatter").alias("pooled")
    )
    sources = estimates.where(F.size("scope") == 2).withColumn(
        "language", F.slice("scope", 1, 1)
    )
    weight = F.col("size") ** 2 / (F.col("size") ** 2 + _SHRINKAGE_PRIOR_WEIGHT**2)

    def shrink(name: str) -> Column:
        weighted_avg = F.zip_with(
            name,
            f"pooled.{name}",
            lambda value, prior: weight * value + (1 - weight) * prior,
        )
        return weighted_avg.alias(name)

    joined = lookup_join(sources, languages, ["language"])
    shrunk_estimates = joined.select("scope", shrink("center"), shrink("scatter"))
    return _ESTIMATOR.inverted(shrunk_estimates).select("scope", "center", "precision")
