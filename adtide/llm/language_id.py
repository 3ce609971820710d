"""Language identification that weighs a text against what its markup and address say.

By Bayes' rule, the chance of a language is in proportion to three factors:

* how likely the whole text is, from byte trigrams counted in labelled texts;
* how often texts in that language declare the language that this one declares;
* how common the language is at the text's host. Hosts with few texts lean on all hosts
  with the same address suffix, and these on the whole corpus.

The last two are counts over the whole corpus, grouped by declared language, host and
suffix, of the languages that the texts alone suggest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from adtide.llm.common import map_batches, text_bytes
from adtide.session import materialize

#: Each language's trigrams are counted in about as many of its texts, or in all if it has no more.
TRAINING_TEXTS = 5_000
TRIGRAMS = 65_521
#: Neighbouring trigrams say much the same, so a text's log-likelihood counts for this share.
TEXT_WEIGHT = 0.25
#: A host's or suffix's own texts outweigh the wider group from this number on.
PRIOR_TEXTS = 20
MIN_CONFIDENCE = 0.5

#: ASCII letters in lower case and all bytes of other characters; the rest are spaces.
LETTER_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(128)).lower() + bytes(range(128, 256))


def trigrams(text: bytes) -> np.ndarray:
    """The numbers of the text's byte trigrams that hold a letter; words have a space on either side."""
    data = np.frombuffer(b" " + b" ".join(text.translate(LETTER_BYTES).split()) + b" ", np.uint8).astype(np.int32)
    if len(data) < 3:
        return np.empty(0, np.int32)
    return (data[:-2] * 4099 + data[1:-1] * 257 + data[2:] * 31 + (data[:-2] ^ data[2:])) % TRIGRAMS


@dataclass
class TrigramModel:
    """``weights[t, l]`` is the log-probability of trigram t in language l; 262 KB for each language."""

    languages: list[str]
    weights: np.ndarray

    def score(self, text: bytes) -> np.ndarray | None:
        """The text's weighted log-likelihood in each language; null without letters."""
        grams = trigrams(text)
        if not len(grams):
            return None
        step = 1 + 4_000_000 // max(64, len(self.languages))
        total = sum(self.weights[grams[at:at + step]].sum(0, dtype=np.float64) for at in range(0, len(grams), step))
        return TEXT_WEIGHT * total


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TrigramModel:
    """Counts trigrams in about ``TRAINING_TEXTS`` texts of every language that a row has.

    A hash of the row's strings and whole numbers chooses them, so that copies under other ids are chosen apart.
    """
    hashed = [F.col(f"`{f.name}`") for f in labelled.schema if isinstance(f.dataType, (StringType, IntegralType))]
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.col(lang_col) != "")).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(*hashed).alias("key"))
    sizes = materialize(rows.groupBy("lang").count(), "language-sizes")
    languages = sorted(r.lang for r in sizes.collect())
    number = {lang: k for k, lang in enumerate(languages)}
    sample = rows.join(F.broadcast(sizes), "lang").where(F.pmod("key", "count") < TRAINING_TEXTS).select("lang", "text")

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            texts.setdefault(lang, []).append(trigrams(text))
        found = [(number[lang], *np.unique(np.concatenate(grams), return_counts=True)) for lang, grams in texts.items()]
        lang = np.repeat([k for k, _, _ in found], [len(gram) for _, gram, _ in found]).astype(np.int32)
        gram, n = (np.concatenate([np.empty(0, kind), *(f[at] for f in found)]).astype(kind) for at, kind in ((1, np.int32), (2, np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(gram), pa.array(n)], names=["lang", "gram", "n"])

    if not languages:
        return TrigramModel([], np.empty((TRIGRAMS, 0), np.float32))
    cells = map_batches(sample, count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((TRIGRAMS, len(languages)), 0.5)
    counts[cells["gram"].to_numpy(), cells["lang"].to_numpy()] += cells["n"].to_numpy()
    return TrigramModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def text_scores(model: TrigramModel, docs: DataFrame, text: Column, declared: Column,
                said: dict[str, np.ndarray] | None = None) -> Column:
    """Each text's score in every language of the model, as an array.

    ``said`` adds scores for what the text declares; those under '' are for all that it does not name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, said or {"": 0.0}))

    @F.arrow_udf("array<double>")
    def scores(column: pa.Array, declared: pa.Array) -> pa.Array:
        model, said = shared.value
        parts = (text_bytes(column[at:at + 500]) for at in range(0, len(column), 500))
        found = (model.score(t) for part in parts for t in part)
        return pa.array([None if x is None else x + said.get(d, said[""]) for x, d in zip(found, declared.to_pylist())],
                        pa.list_(pa.float64()))

    return scores(text, declared)


def host_of(url: Column) -> Column:
    """The host in a URL, in lower case and without port."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def declared_in(html: Column) -> Column:
    """The main language that the html element declares, such as ``en`` for ``lang="en-GB"``; '' without one."""
    return F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))


def identify(docs: DataFrame, model: TrigramModel, text: Column, declared: Column, host: Column,
             into: str = "identified") -> DataFrame:
    """``docs`` with a column ``into``: struct of ``language`` and ``confidence``, the language's posterior chance.

    Both are null for texts without letters, null texts included, and for all texts if the model has no language. A missing declaration or host counts as a value
    of its own. The address suffix is what follows the host's last dot. A column that is already named ``into``
    is replaced. Repeated rows each count.
    """
    languages, wide = model.languages, len(model.languages)
    if not languages:
        return docs.withColumn(into, F.lit(None).cast("struct<language string, confidence double>"))
    declared, host = F.coalesce(declared, F.lit("")), F.coalesce(host, F.lit(""))
    suffix = F.regexp_extract("host", r"\.([^.]+)$", 1)
    seen = docs.select(F.struct(text_scores(model, docs, text, declared).alias("scores"), declared.alias("declared"),
                                host.alias("host")).alias("e")).select("e.*").select(
        F.array_position("scores", F.array_max("scores")).cast("int").alias("best"),
        F.when(F.col("declared").isin(languages), F.col("declared")).otherwise("").alias("declared"), "host")
    # Texts without letters leave only here, since a filter on the scores would have Spark compute them twice.
    seen = materialize(seen.groupBy("best", "declared", "host").count(), "language-counts").where("best is not null")

    said = {d: np.zeros(wide) for d in [*languages, ""]}
    for r in seen.groupBy("best", "declared").agg(F.sum("count").alias("n")).collect():
        said[r.declared][r.best - 1] = r.n
    total = sum(said.values())
    log_said = {d: np.log((n + 1) / (total + wide + 1)) for d, n in said.items()}
    whole = F.array(*map(F.lit, ((total + 1) / (total.sum() + wide)).tolist()))

    def by(group: str) -> DataFrame:
        """The number of texts in each language, as an array ``own`` for every value of ``group``."""
        found = seen.withColumn("suffix", suffix).groupBy(group, "best").agg(F.sum("count").alias("n")).groupBy(group).agg(
            F.map_from_entries(F.collect_list(F.struct("best", "n"))).alias("n"))
        return found.select(group, F.transform(F.sequence(F.lit(1), F.lit(wide)), lambda k: F.coalesce(
            F.try_element_at("n", k), F.lit(0).cast("long"))).alias("own"))

    def leaning(own: str, wider: Column) -> Column:
        texts = F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.zip_with(own, wider, lambda n, p: (n + PRIOR_TEXTS * p) / (texts + PRIOR_TEXTS))

    by_suffix = by("suffix").select("suffix", leaning("own", whole).alias("wider"))
    priors = materialize(by("host").withColumn("suffix", suffix).join(by_suffix, "suffix").select(
        F.col("host").alias("of_host"), leaning("own", F.col("wider")).alias("prior")), "host-priors")

    evidence = F.struct(text_scores(model, docs, text, declared, log_said).alias("scores"), host.alias("host"))
    odds = F.zip_with("e.scores", F.coalesce("prior", whole), lambda a, p: a + F.log(p))
    joined = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), evidence.alias("e")).join(
        priors, F.col("e.host") == F.col("of_host"), "left").select("d", odds.alias("odds"))
    top = F.array_max("odds")
    chance = 1 / F.aggregate("odds", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("odds", top).cast("int"))
    result = F.when(F.col("odds").isNotNull(), F.struct(language.alias("language"), chance.alias("confidence")))
    return joined.select(*[F.col(f"d.`{c}`") for c in docs.columns if c != into], result.alias(into))


def is_identified(column: str = "identified") -> Column:
    """Whether a language was found with a confidence of at least ``MIN_CONFIDENCE``."""
    return F.coalesce(F.col(f"{column}.confidence") >= MIN_CONFIDENCE, F.lit(False))
