"""Document rates that bring a corpus to target weights of domains, with soft membership."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, StringIndexer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

logger = logging.getLogger(__name__)


def domain_posteriors(docs: DataFrame, labelled: DataFrame, most_rows: int = 20_000, chance: float = 0.05) -> tuple[DataFrame, list[str]]:
    """Each document's probability of belonging to each domain, and the domains in that order.

    ``labelled`` has ``doc_id`` and ``domain``; of several domains of one id, the first in sort order counts. A
    logistic regression learns from at most about ``most_rows`` labelled documents, chosen by a hash of their id, and
    predicts all documents. It only looks at words whose presence depends on the domain by a chi-square test, which
    lets any other word pass with probability ``chance`` at most; the rest would add noise. With a single domain every
    document belongs to it; without any labelled document, to the domain "unlabelled". Returns ``doc_id``, ``tokens``
    (words) and ``posteriors``.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    docs = docs.select(F.col("doc_id").cast("bigint"), words.alias("words")).withColumn("tokens", F.size("words").cast("bigint"))
    labelled = labelled.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    share = min(1.0, most_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # The number of chosen ids is bounded, so they go to the texts and no text is shuffled.
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").repartition(8), "labelled")
    sizes = {row["domain"]: row["count"] for row in sample.groupBy("domain").count().collect()}
    if len(sizes) < 2:
        return docs.select("doc_id", "tokens", F.array(F.lit(1.0)).alias("posteriors")), list(sizes) or ["unlabelled"]
    domain = StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc").fit(sample)
    # Every document has the empty word, so that there is always a vocabulary.
    marked = lambda rows: rows.withColumn("words", F.array_append("words", ""))
    sample = marked(domain.transform(sample))
    counter = CountVectorizer(inputCol="words", outputCol="features", binary=True, minDF=float(min(5, sum(sizes.values())))).fit(sample)
    telling = UnivariateFeatureSelector(featuresCol="features", labelCol="label", selectionMode="fwe")
    telling = telling.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(chance)
    vocabulary = counter.vocabulary
    chosen = [vocabulary[i] for i in telling.fit(counter.transform(sample)).selectedFeatures] or [""]
    words = CountVectorizerModel.from_vocabulary(chosen, "words", "features").setBinary(True)
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(words.transform(sample))
    scored = model.transform(words.transform(marked(docs)))
    return scored.select("doc_id", "tokens", vector_to_array("probability").alias("posteriors")), list(domain.labels)


def fitted_rates(posteriors: DataFrame, domains: list[str], targets: dict[str, float | None], tolerance: float = 1e-3, steps: int = 30) -> DataFrame:
    """Adds ``rate``, how often each document should appear for the expected tokens by domain to meet their targets.

    Minimises the squared distance between expected and target totals, each relative to the domain's present total,
    by projected gradient steps from a rate of 1: each step moves rates along the residuals and sets negative ones to
    0. Each step is one aggregation over all documents; only totals by domain reach the driver. Targets are weights of
    the tokens that there are; None keeps a domain's present weight, and domains without a target get 0.

    Steps end when every total is within ``tolerance`` of all tokens from its target, or after ``steps`` of them. What
    is left then is logged: soft posteriors may not allow the targets, and the last percent takes hundreds of steps.
    """
    total = lambda rate: [F.sum(rate * F.col("tokens") * F.get("posteriors", F.lit(k))) for k in range(len(domains))]
    start = [x or 0.0 for x in posteriors.agg(*total(F.lit(1.0))).first()]
    wanted = [targets.get(d, 0.0) for d in domains]
    wanted = [s / max(sum(start), 1e-9) if w is None else w for s, w in zip(start, wanted, strict=True)]
    goal = [w / (sum(wanted) or 1) * sum(start) for w in wanted]
    totals, moves = start, []

    def rate() -> F.Column:
        if not moves:
            return F.lit(1.0)
        dot = lambda step: sum((F.get("posteriors", F.lit(k)) * step[k] for k in range(len(domains))), F.lit(0.0))
        return F.aggregate(F.array(*(F.array(*map(F.lit, m)) for m in moves)), F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - dot(step)))

    apart = lambda: max(abs(t - g) for t, g in zip(totals, goal, strict=True))
    while len(moves) < steps and apart() > tolerance * sum(start):
        moves.append([(t - g) / s if s else 0.0 for t, g, s in zip(totals, goal, start, strict=True)])
        totals = [x or 0.0 for x in posteriors.agg(*total(rate())).first()]
    if apart() > tolerance * sum(start):
        logger.warning("Targets not met after %d steps: tokens by domain %s, wanted %s", steps, dict(zip(domains, totals)), dict(zip(domains, goal)))
    return posteriors.withColumn("rate", rate())


def mixed_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float | None], nearest: bool = False, seed: int = 0) -> DataFrame:
    """How often each document should appear for the corpus to meet target weights of domains.

    Returns for each row ``doc_id``, ``tokens``, ``domain`` (most probable), ``posterior`` (its probability),
    ``rate`` and ``copies``: the rate rounded up or down at random, by a hash of the doc_id, so that totals are met on
    average; with ``nearest``, to the nearest number, so that clear cases are kept or dropped whole. A null text has
    no tokens and a rate like others. Repeated rows each count.
    """
    posteriors, domains = domain_posteriors(docs, labelled)
    rated = fitted_rates(stored(posteriors, "posteriors"), domains, targets)
    chance = F.lit(0.5) if nearest else F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    best = F.array_max("posteriors")
    names = F.array(*map(F.lit, domains))
    return rated.select(
        "doc_id", "tokens", F.get(names, F.array_position("posteriors", best).cast("int") - 1).alias("domain"), best.alias("posterior"),
        "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))
