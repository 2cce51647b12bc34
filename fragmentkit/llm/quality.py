"""Quality scoring that combines a text classifier's output with host-level and path-level priors.

Uses a hierarchical empirical Bayes model: host rates vary around the corpus rate, path rates around their host's
rate, and documents around their path's rate. The three variances are estimated from aggregates over all documents.
Sites with few documents are shrunk towards their parent level. If sites do not differ, they do not affect the score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fragmentkit.functions.literals import create_literal_df
from fragmentkit.llm.classifier import Classifier, predict_log_odds
from fragmentkit.llm.documents import doc_id
from fragmentkit.llm.staging import stage
from fragmentkit.operators.joins import balanced_join
from fragmentkit.plans.sizing import repartition_if_small

# Bounds on prior strength (a pseudo-count of documents), and the minimum distance of a prior rate from 0 and 1.
PRIOR_STRENGTH_BOUNDS = (2.0, 1e12)
MIN_RATE = 1e-3


@dataclass(frozen=True)
class Prior:
    """A label's corpus-wide `rate` and its host-level and path-level prior strengths, as pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host without `www.` and the first path directory, or nulls for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, classifier: Classifier, host: Column, path: Column
) -> DataFrame:
    """Score each input row, returning `doc_id`, `host`, `path` and one struct per classifier label.

    Each struct holds the text-only probability (`evidence`), the posterior `host_rate` and `path_rate`, and the
    document's `posterior`. The prior is leave-one-out, so a document's own evidence is not counted twice.

    Null and empty texts are scored as having no words, and long texts are not truncated. A null host or path forms
    its own group. Duplicate rows are counted separately and get identical scores; `doc_id` does not affect scoring.
    """
    site = F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    ).alias("site")
    texts = repartition_if_small(docs.select(doc_id(), site, "text"))
    scored = stage(
        texts.select("doc_id", "site", predict_log_odds(classifier).alias("odds"))
    )
    evidence = scored.select("site", F.posexplode("odds").alias("label", "odds"))
    prob = _sigmoid(F.col("odds"))
    aggs = (
        F.count("*").cast("double").alias("n"),
        F.sum(prob).alias("total"),
        F.sum(prob**2).alias("squares"),
    )
    path_stats = stage(
        evidence.groupBy("label", "site")
        .agg(*aggs)
        .withColumn("host", F.struct("label", "site.host"))
    )

    pooled = _pool_path_estimates(path_stats, estimate_priors(path_stats)).groupBy(
        "site"
    )
    site_estimates = stage(
        pooled.agg(F.sort_array(F.collect_list("belief")).alias("beliefs"))
    )
    score_columns = [
        _adjust_for_prior(F.col("odds")[index], F.col("beliefs")[index]).alias(name)
        for index, name in enumerate(classifier.labels)
    ]
    return balanced_join(scored, site_estimates, ["site"]).select(
        "doc_id", "site.*", *score_columns
    )


def estimate_priors(path_stats: DataFrame) -> dict[int, Prior]:
    """Estimate each label's prior by the method of moments, from per-path `n`, `total` and sum of `squares`."""
    host_stats = path_stats.groupBy("label", "host").agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.expr("count(*) AS paths"),
        F.expr("sum(total * total / n) AS path_fit"),
        F.expr("sum(n * n) AS path_mass"),
    )
    corpus_stats = host_stats.groupBy("label").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n", "total", "squares", "paths", "path_fit", "path_mass")
        ),
        F.expr("count(*) AS hosts"),
        F.expr("sum(total * total / n) AS host_fit"),
        F.expr("sum(n * n) AS host_mass"),
        F.expr("sum(path_mass / n) AS nested_mass"),
    )
    return {
        stats.label: _nested_variance_prior(stats) for stats in corpus_stats.collect()
    }


def _nested_variance_prior(stats: Row) -> Prior:
    """Estimate a prior by unbalanced nested ANOVA, equating the sums of squares with their expected values."""

    def estimate_variance(excess_ss: float, dof: float) -> float:
        return max(excess_ss, 0.0) / dof if dof > 0.5 else 0.0

    doc_var = estimate_variance(stats.squares - stats.path_fit, stats.n - stats.paths)
    excess_ss = stats.path_fit - stats.host_fit - (stats.paths - stats.hosts) * doc_var
    path_var = estimate_variance(excess_ss, stats.n - stats.nested_mass)
    excess_ss = stats.host_fit - stats.total**2 / stats.n - (stats.hosts - 1) * doc_var
    excess_ss -= (stats.nested_mass - stats.path_mass / stats.n) * path_var
    host_var = estimate_variance(excess_ss, stats.n - stats.host_mass / stats.n)

    lower, upper = PRIOR_STRENGTH_BOUNDS
    strengths = (
        min(max(doc_var / var, lower), upper) if var else upper
        for var in (host_var, path_var)
    )
    return Prior(stats.total / stats.n, *strengths)


def _pool_path_estimates(path_stats: DataFrame, priors: dict[int, Prior]) -> DataFrame:
    """Aggregate path means by host, then shrink each path towards the estimate from the host's other paths."""
    prior_rows = [
        (label, prior.rate, prior.host_strength, prior.path_strength)
        for label, prior in priors.items()
    ]
    schema = "label int, rate double, host_strength double, path_strength double"
    weighted = path_stats.join(
        F.broadcast(create_literal_df(path_stats.sparkSession, prior_rows, schema)),
        "label",
    )
    # A path's weight in the host estimate never exceeds `path_strength`, regardless of its document count.
    weighted = weighted.withColumn(
        "vote", F.expr("n * path_strength / (n + path_strength)")
    )
    host_stats = weighted.groupBy("host").agg(
        F.expr("max(host_strength) + sum(vote) AS host_votes"),
        F.expr("max(host_strength * rate) + sum(vote * total / n) AS host_total"),
    )
    path_priors = balanced_join(weighted, stage(host_stats), ["host"]).withColumns(
        {
            "expected": F.expr("(host_total - vote * total / n) / (host_votes - vote)"),
            "trust": F.expr("1 / (1 / path_strength + 1 / (host_votes - vote))"),
        }
    )
    estimate_expr = """struct(label, rate, host_total / host_votes AS host_rate,
        trust * expected + total AS total, trust + n AS n) AS belief"""
    return path_priors.selectExpr("site", estimate_expr)


def _adjust_for_prior(log_odds: Column, estimate: Column) -> Column:
    """Use Bayes' rule to replace the corpus prior in the classifier's log-odds with the path's leave-one-out prior."""
    prior = (estimate["total"] - _sigmoid(log_odds)) / (estimate["n"] - 1)
    return F.struct(
        _sigmoid(log_odds).alias("evidence"),
        estimate["host_rate"].alias("host_rate"),
        (estimate["total"] / estimate["n"]).alias("path_rate"),
        _sigmoid(log_odds - _logit(estimate["rate"]) + _logit(prior)).alias(
            "posterior"
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(prob: Column) -> Column:
    clipped = F.least(F.greatest(prob, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))
    return F.log(clipped / (1 - clipped))
