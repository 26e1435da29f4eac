"""Language of web pages by Bayesian fusion of several kinds of evidence.

The letters of a page's text give the likelihood of each language.  The language
declared in its markup counts as far as declarations prove right over all pages.
Where a page comes from gives the prior: language shares are counted by host, by
domain and by address suffix with grouped aggregation, and each level is smoothed
towards the one above, so that a host with few pages leans on its domain.
"""

from __future__ import annotations

import html as markup
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.columns import Compute, with_text_columns
from starmart.llm.words import text_bytes
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

# Bounds of the labelled sample that the letter model is fitted on.
SAMPLE_PER_LANGUAGE = 400
LONGEST_SAMPLE = 20_000  # characters of a text

_CELLS = 1 << 16
# Neighbouring letter triples overlap and depend on each other: only so many of
# them count as independent evidence.
_INDEPENDENT = 60
# Pages that the level above is worth when shares are smoothed.
STRENGTH = 5.0

_DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"
_UNSEEN = re.compile(r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


@dataclass
class LetterModel:
    """Log-probability of each hashed letter triple (column) in each language (row)."""
    languages: list[str]
    log_share: np.ndarray


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and cell of every three neighbouring bytes."""
    bounds, raw = text_bytes(texts)
    wide = raw.astype(np.uint32)
    cells = ((wide[:-2] * np.uint32(961748941) + wide[1:-1] * np.uint32(2654435761) + wide[2:] * np.uint32(40503 * 65537))
             >> np.uint32(16)) if len(raw) > 2 else np.zeros(0, dtype=np.uint32)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(cells)]
    inside = np.arange(len(cells)) + 2 < bounds[1:][row] if len(cells) else np.zeros(0, dtype=bool)
    return row[inside], cells[inside]


def fit_letters(texts: dict[str, list[str]]) -> LetterModel:
    languages = sorted(texts)
    if not languages:
        raise ValueError("no text with a known language to learn from")
    counts = np.array([np.bincount(_triples(pa.array(texts[x], pa.string()))[1], minlength=_CELLS)
                       for x in languages]) + 0.5
    return LetterModel(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def fit_on_documents(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LetterModel | None:
    """Fit on at most ``per_language`` documents of each value of ``lang``, taken in the order of a
    hash of their ids.  None where no document has a known language."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") <= LONGEST_SAMPLE)).select(
        "lang", F.xxhash64("doc_id").alias("order"), "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    texts: dict[str, list[str]] = {}
    for language, text in known.select("lang", "text", place.alias("place")).where(
            F.col("place") <= per_language).select("lang", "text").collect():
        texts.setdefault(language, []).append(text)
    return fit_letters(texts) if texts else None


def without_letters(pages: DataFrame) -> LetterModel:
    """A model for when no text has a known language: it knows the languages that pages declare (``und``
    where none does) and holds every text for equally likely in each, so markup and host decide."""
    declared = F.lower(F.regexp_extract("html", _DECLARED, 1)).alias("lang")
    found = pages.select(declared).where("lang != ''").distinct().collect()
    return fit_letters({language: [] for (language,) in found} or {"und": []})


def visible_text(html: str | None) -> str:
    return markup.unescape(_UNSEEN.sub(" ", html or ""))


def with_likelihoods(pages: DataFrame, model: LetterModel, text: str = "html", visible=visible_text,
                     keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``letters``: the log-likelihood of the text in each language, 0 where there is none."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def prepare() -> Compute:
        log_share = shared.value.log_share

        def compute(texts: pa.Array) -> list[pa.Array]:
            row, cells = _triples(pa.array([visible(t) for t in texts.to_pylist()], pa.string()))
            total = np.array([np.bincount(row, weights=share[cells], minlength=len(texts)) for share in log_share])
            n = np.bincount(row, minlength=len(texts))
            return [pa.array((total * (np.minimum(n, _INDEPENDENT) / np.maximum(n, 1))).T.tolist(),
                             pa.list_(pa.float64()))]

        return compute

    return with_text_columns(pages, text, "letters array<double>", prepare, keep, 1 << 20)


def _shares(scores: str | Column) -> Column:
    """Probabilities from an array of logarithms."""
    column = F.col(scores) if isinstance(scores, str) else scores
    raised = F.transform(column, lambda x: F.exp(x - F.array_max(column)))
    total = F.aggregate(raised, F.lit(0.0), lambda a, x: a + x)
    return F.transform(raised, lambda x: x / total)


def _counts(n: int) -> Column:
    return F.array(*[F.sum(F.col("share")[i]) for i in range(n)])


def _smoothed(counts: Column, above: Column) -> Column:
    """Shares from counts, with the level above worth ``STRENGTH`` pages."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(counts, above, lambda n, p: (n + p * STRENGTH) / (total + STRENGTH))


def page_languages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``lang`` and ``probability`` for every row of ``pages``.

    Without text the declaration and the host decide; without those the shares of all pages do.  A
    page's own evidence is taken out of its host's counts, so it can't confirm itself."""
    n, languages = len(model.languages), F.array(*[F.lit(x) for x in model.languages])
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    parts = F.split("host", r"\.")
    seen = (with_likelihoods(pages.withColumn("declared", F.lower(F.regexp_extract("html", _DECLARED, 1))), model,
                             keep=["page_id", "url", "declared"])
            .withColumn("host", host).withColumn("suffix", F.element_at(parts, -1))
            .withColumn("domain", F.array_join(F.slice(parts, F.greatest(F.size(parts) - 2, F.lit(1)), 3), ".")))
    seen = written(seen.select("page_id", "host", "domain", "suffix", F.coalesce("declared", F.lit("")).alias("declared"),
                               "letters"), "page-evidence")
    known = F.array_contains(languages, F.col("declared"))
    likeliest = F.element_at(languages, F.array_position("letters", F.array_max("letters")).cast("int"))
    right, told = seen.where(known).agg(F.sum((likeliest == F.col("declared")).cast("int")), F.count(F.lit(1))).first()
    trust = ((right or 0) + 1) / (told + 2)
    by_markup = F.transform(languages, lambda x: F.when(~known, 0.0).when(
        x == F.col("declared"), F.log(F.lit(trust))).otherwise(F.log(F.lit((1 - trust) / max(1, n - 1)))))
    evidence = seen.withColumn("evidence", F.zip_with("letters", by_markup, lambda a, b: a + b)) \
        .withColumn("share", _shares("evidence"))

    # Counts by host are small; the levels above are summed from them.
    hosts = evidence.groupBy("suffix", "domain", "host").agg(_counts(n).alias("share"))
    domains = hosts.groupBy("suffix", "domain").agg(_counts(n).alias("share"))
    suffixes = domains.groupBy("suffix").agg(_counts(n).alias("share"))
    overall = suffixes.agg(_counts(n)).first()[0] or [1.0] * n
    everywhere = F.array(*[F.lit((x or 0.0) + 1.0) / (sum(v or 0.0 for v in overall) + n) for x in overall])
    by_suffix = suffixes.select("suffix", _smoothed(F.col("share"), everywhere).alias("of_suffix"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "suffix", "domain", _smoothed(F.col("share"), F.col("of_suffix")).alias("of_domain"))
    by_host = hosts.join(by_domain, ["suffix", "domain"]).select(
        "suffix", "domain", "host", F.col("share").alias("of_host"), "of_domain")

    others = F.zip_with("of_host", "share", lambda all_pages, own: F.greatest(all_pages - own, F.lit(0.0)))
    prior = _smoothed(others, F.col("of_domain"))
    posterior = _shares(F.zip_with("evidence", prior, lambda e, p: e + F.log(p)))
    best = F.array_max("posterior")
    return (evidence.join(by_host, ["suffix", "domain", "host"])
            .withColumn("posterior", posterior)
            .select("page_id", "host", F.nullif("declared", F.lit("")).alias("declared"),
                    F.element_at(languages, F.array_position("posterior", best).cast("int")).alias("lang"),
                    best.alias("probability")))


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page; the letter model learns from the languages given in ``documents``."""
    pages = read_table(spark, folder, "pages")
    return page_languages(pages, fit_on_documents(read_table(spark, folder, "documents")) or without_letters(pages))
