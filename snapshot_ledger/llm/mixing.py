"""Mixing documents to target weights of domains that are only known for some of them.

A naive Bayes classifier, fitted on one half of the labelled documents and calibrated on the
other, gives every document a probability for each domain. Accelerated projected gradient
steps then find nonnegative rates, one per document, at which the expected tokens of each
domain have the wanted shares. The steps start from a rate of 1 for all, so they change no more than the
targets ask for, and the rates stay within bounds, so no document is repeated without end.

Every step is an aggregation over the documents' probabilities. What a step leaves behind is
one number per domain, and a document's rate follows from these numbers and its own
probabilities, so rates are neither stored between steps nor gathered.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.llm.text_arrays import free_name, stored, without

log = logging.getLogger(__name__)

# The classifier reads about this many labelled documents and keeps this many marks.
TRAINING_DOCUMENTS = 10_000
MARKS = 200
# Words count by this many letters at their beginning, which inflected words share.
STEM = 6
# Calibration trusts the classifier as much as this many labelled documents.
TRUST = 2.0
# Largest error of a domain's share of the tokens, and most steps towards it.
TOLERANCE = 0.002
STEPS = 60
# No document is taken more often than this.
MOST_COPIES = 2.0
TARGETS = {"good": 0.95, "poor": 0.03, "toxic": 0.02}


def tokens(text: str) -> Column:
    """Runs of letters, cut to their beginning, and runs of other signs; a null text has none."""
    pattern = rf"(?<!\p{{L}})\p{{L}}{{1,{STEM}}}|[^\p{{L}}\s]+"
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def chances(logs: list[Column]) -> Column:
    """Probabilities, to one decimal, from the domains' log-likelihoods."""
    best = F.greatest(*logs, F.lit(-1e300))
    odds = [F.exp(x - best) for x in logs]
    return F.array(*[F.round(o / sum(odds), 1) for o in odds])


class DomainModel:
    """Naive Bayes over the most telling marks, calibrated on labelled documents it hasn't seen."""

    def __init__(self, labelled: DataFrame, domains: list[str]):
        """``labelled`` has text and domain; rows with null or another domain are left out."""
        self.domains = domains
        rows = labelled.filter(F.col("domain").isin(domains) & F.col("text").isNotNull())
        seen = stored(rows.select("domain", (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("held_out"), F.array_distinct(tokens("text")).alias("marks")), "labelled-marks")
        self._learn(seen.filter("NOT held_out"))
        tested = seen.filter("held_out").groupBy(self._guess(F.col("marks")).alias("guess"))
        counts = tested.agg(*[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]).collect()
        # One entry per combination of rounded probabilities, of which the sample bounds the number.
        self.calibrated = {tuple(r[0]): [(n + TRUST * p) / (sum(r[1:]) + TRUST) for n, p in zip(r[1:], r[0])] for r in counts}

    def _learn(self, rows: DataFrame) -> None:
        sizes = {r.domain: r["count"] for r in rows.groupBy("domain").count().collect()}
        sizes = [sizes.get(d, 0) for d in self.domains]
        counts = rows.select("domain", F.explode("marks").alias("mark")).groupBy("mark").agg(
            *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(self.domains)], F.count(F.lit(1)).alias("n")
        )
        rates = [F.log((F.col(f"n{i}") + 0.5) / (n + 1.0)) for i, n in enumerate(sizes)]
        spread = F.greatest(*rates, F.lit(-1e300)) - F.least(*rates, F.lit(1e300))
        top = counts.select("mark", F.array(*rates).alias("logs"), (spread * F.sqrt("n")).alias("weight")).orderBy(F.desc("weight"), "mark").limit(MARKS).collect()
        self.known = {r.mark: list(r.logs) for r in top}
        self.prior = [math.log((n + 0.5) / (sum(sizes) + 0.5 * len(sizes))) for n in sizes]

    def _guess(self, found: Column) -> Column:
        if not self.known:
            return chances([F.lit(x) for x in self.prior])
        table = F.map_from_arrays(F.lit(list(self.known)), F.array(*[F.lit(x) for x in self.known.values()]))
        telling = F.transform(F.array_intersect(found, F.lit(list(self.known))), lambda m: F.element_at(table, m))
        start = F.array(*[F.lit(x) for x in self.prior])
        total = F.aggregate(telling, start, lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
        return F.aggregate(F.array(total), F.array().cast("array<double>"), lambda _, t: chances([t[i] for i in range(len(self.domains))]))

    def probabilities(self, found: Column) -> Column:
        """Calibrated probability of each domain, in the order of ``domains``, from a text's tokens."""
        guess = self._guess(found)
        if not self.calibrated:
            return guess
        table = F.map_from_arrays(F.array(*[F.lit(list(k)) for k in self.calibrated]), F.array(*[F.lit(v) for v in self.calibrated.values()]))
        return F.aggregate(F.array(guess), F.array().cast("array<double>"), lambda _, g: F.coalesce(F.try_element_at(table, g), g))


def scored(docs: DataFrame, model: DomainModel, out: str) -> DataFrame:
    """Add to every document the struct ``out``: its number of tokens and domain probabilities."""
    found = F.col(out)
    return docs.withColumn(out, tokens("text")).withColumn(out, F.struct(F.size(found).cast("double").alias("tokens"), model.probabilities(found).alias("chances")))


def fit_rates(docs: DataFrame, score: str, targets: list[float], keep: int | None = None, most: float = MOST_COPIES) -> tuple[Column, list[float]]:
    """Rate of every document, as an expression over its probabilities, and the shares reached.

    ``score`` names the struct that :func:`scored` adds. Documents whose likeliest domain has
    the number ``keep`` get a rate of 1 or more. Targets that no rates within the bounds can
    meet are met as closely as possible, and a warning tells the shares reached.
    """
    size = range(len(targets))
    cells = stored(docs.groupBy(F.col(f"{score}.chances").alias("chances")).agg(F.sum(f"{score}.tokens").alias("tokens")).coalesce(1), "domain-tokens")
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return F.lit(1.0), list(targets)

    def walked(chance: Column, steps: list[list[float]]) -> Column:
        """Rate after the steps (now), and where the next step's gradient is taken (ahead)."""
        likeliest = F.lit(False) if keep is None else chance[keep] >= F.array_max(chance)
        floor = F.when(likeliest, 1.0).otherwise(0.0)

        def move(at: Column, step: Column) -> Column:
            rate = F.least(F.lit(most), F.greatest(floor, at["ahead"] - sum(step[i] * (chance[i] - targets[i]) for i in size)))
            return F.struct(rate.alias("now"), (rate + step[len(targets)] * (rate - at["now"])).alias("ahead"))

        start = F.struct(F.lit(1.0).alias("now"), F.lit(1.0).alias("ahead"))
        return F.aggregate(F.array(*[F.lit(s) for s in steps]), start, move) if steps else start

    def measure(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """How far each domain's words are from those wanted, ahead, and the shares now."""
        at = cells.select("chances", (F.col("tokens") / total).alias("part"), walked(F.col("chances"), steps).alias("at"))
        sums = at.agg(*[F.sum(F.col("part") * F.col(f"at.{x}") * F.col("chances")[i]) for x in ("ahead", "now") for i in size]).first()
        ahead, now = np.array(sums, float).reshape(2, -1)
        return ahead - np.array(targets) * ahead.sum(), now / max(now.sum(), 1e-300)

    off = [F.col("chances")[i] - targets[i] for i in size]
    curve = np.array(cells.agg(*[F.sum(F.col("tokens") / total * a * b) for a in off for b in off]).first(), float).reshape(len(targets), -1)
    pace = 1 / max(np.linalg.eigvalsh(curve).max(), 1e-12)
    steps: list[list[float]] = []
    slope, shares = measure(steps)
    while np.abs(shares - targets).max() > TOLERANCE and len(steps) < STEPS:
        steps.append([*(pace * slope).tolist(), len(steps) / (len(steps) + 3)])
        slope, shares = measure(steps)
    if np.abs(shares - targets).max() > TOLERANCE:
        log.warning("targets %s are not reached; the closest mix has %s", np.round(targets, 4).tolist(), shares.round(4).tolist())
    return walked(F.col(f"{score}.chances"), steps)["now"], shares.tolist()


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], keep: str | None = None, most: float = MOST_COPIES, chances: str | None = None) -> DataFrame:
    """Add to every document the rate at which a mix with the target weights takes it.

    ``docs`` has text; ``labelled`` has text and domain; ``targets`` gives each domain's
    share of the tokens (normalised to sum 1). Rates lie between 0 and ``most``; documents
    whose likeliest domain is ``keep`` get a rate of 1 or more. The column rate replaces one
    of that name; so does ``chances``, if named, which holds the number of tokens and the
    probabilities of the domains in alphabetical order. Equal texts have equal rates. A row
    without tokens (null, empty or blank text) has the rate of its probabilities and no weight
    in the fit. Without labelled rows, all probabilities are even and all rates 1 or as
    close to the targets as they can be.
    """
    if not targets or min(targets.values()) < 0 or not math.fsum(targets.values()):
        raise ValueError("targets must be nonnegative weights of at least one domain")
    docs = without(docs, ["rate", *([chances] if chances else [])])
    score = chances or free_name(docs, "score")
    domains = sorted(targets)
    known = stored(scored(docs, DomainModel(labelled, domains), score), "scored-documents")
    rate, _ = fit_rates(known, score, [targets[d] / math.fsum(targets.values()) for d in domains], None if keep is None else domains.index(keep), most)
    # Rounding and the labelled sample bound the number of distinct probabilities.
    found = F.col(f"{score}.chances")
    key = free_name(known, "found")
    rates = stored(known.select(found.alias(score)).distinct().select(F.struct(F.col(score).alias("chances")).alias(score), F.col(score).alias(key)).select(key, rate.alias("rate")), "domain-rates")
    mixed = known.join(F.broadcast(rates), found == F.col(key)).drop(key)
    return mixed if chances else mixed.drop(score)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a label as training rows of the domains good, poor and toxic.

    Takes about TRAINING_DOCUMENTS labels, chosen by a hash of the document's id, so that
    finding their texts shuffles no documents.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labels = labels.select("doc_id", domain.alias("domain")).filter("doc_id IS NOT NULL AND domain IS NOT NULL").distinct()
    share = min(1.0, TRAINING_DOCUMENTS / max(labels.count(), 1))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")


def mixing_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Rate of every document in a mix of mostly good, clean words.

    Documents that are most likely good are never thinned out. Tokens and probabilities (good,
    poor, toxic) stay in the result, so that the shares of the mix can be added up.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labelled = labelled_domains(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return mix_to_targets(docs, labelled, TARGETS, keep="good", chances="score").select("doc_id", "rate", "score.tokens", "score.chances")
