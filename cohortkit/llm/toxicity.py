"""Toxicity scores from a weighted lexicon of word beginnings.

Texts are folded first (case, look-alike letters of other scripts, digits written for
letters), then an Aho-Corasick automaton finds all lexicon entries in one pass. The
weights of the hits, without those inside exception phrases, are set against the
length of the text. The lexicon is learnt from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.held_out import held_out, sample_labelled
from cohortkit.llm.logistic import fit_logistic
from cohortkit.llm.tables import stored
from cohortkit.llm.udfs import arrow_function

#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
    "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ѵ": "v", "ԛ": "q", "ԝ": "w",
}
#: Digits and signs written for letters. l, i and 1 are one letter after folding.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "l": "i"}
#: Harmless phrases with words that are abuse elsewhere.
EXCEPTIONS = ("trash can", "clown fish", "sore loser", "trash collection")

#: Lengths of the word beginnings that the lexicon may hold.
STEM = range(3, 13)


def _fold_table() -> dict[int, str]:
    """Characters to their folded form: wide letters by their offset, punctuation and white space to a blank."""
    table = {0xFF41 + i: chr(0x61 + i) for i in range(26)} | {ord(k): v for k, v in (HOMOGLYPHS | SUBSTITUTES).items()}
    table[0xFF4C] = "i"
    signs = [*range(0x21), *range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F), 0xA0]
    return {c: " " for c in signs} | dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0xFEFF), "") | table


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Folded text: every word after a single blank, words of any script kept."""
    return " " + " ".join(text.lower().translate(_FOLD).split()) + " "


def _stems(text: Column) -> Column:
    """Distinct word beginnings of a text, each of a length in STEM."""

    @arrow_function("array<string>")
    def stems(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in column:
            yield pa.array([list({w[:n] for w in set(fold(t.as_py() or "").split()) for n in STEM if n <= len(w)})
                            for t in texts], pa.list_(pa.string()))

    return stems(text)


def lexicon_hits(text: Column, stems: list[str], exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """For each text: words (long) and hits, the positions in ``stems`` of all entries found.

    A word hits the entries that it begins with, unless it lies in an exception phrase.
    """
    schema = "struct<words:bigint,hits:array<int>>"

    @arrow_function(schema)
    def hits(column: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        machine = ahocorasick.Automaton()
        for i, stem in enumerate(stems):
            machine.add_word(f" {stem}", (i, len(stem) + 1))
        for phrase in exceptions:
            key = fold(phrase)
            machine.add_word(key, (-1, len(key)))
        machine.make_automaton()
        for texts in column:
            words, found = [], []
            for text in texts:
                folded = fold(text.as_py() or "")
                words.append(folded.count(" ") - 1 if folded.strip() else 0)
                matches = [(end - size + 1, end, i) for end, (i, size) in machine.iter(folded)] if stems else []
                spared = [(a, b) for a, b, i in matches if i < 0]
                found.append([i for a, _, i in matches if i >= 0 and not any(x <= a < y for x, y in spared)])
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                                             ["words", "hits"])

    return hits(text)


@dataclass
class Lexicon:
    """Weight by word beginning, and the coefficients that turn weight and length into a probability."""

    weights: dict[str, float]
    coefficients: tuple[float, float, float]


def choose_entries(toxic: dict[str, int], others: dict[str, int], n_toxic: int, n_others: int,
                   min_weight: float = 2.0, min_evidence: float = 12.0) -> dict[str, float]:
    """Log odds of the word beginnings that tell the classes apart best, none of them continuing another.

    ``toxic`` and ``others`` count the documents of each class with a beginning. The evidence of an
    entry is its weight times its toxic documents; the strongest go first, ties by name.
    """
    odds = {s: math.log((n + 0.5) / (n_toxic + 1) * (n_others + 1) / (others.get(s, 0) + 0.5)) for s, n in toxic.items()}
    lexicon: dict[str, float] = {}
    covered: set[str] = set()  # beginnings of the chosen entries
    for stem in sorted(odds, key=lambda s: (-odds[s] * toxic[s], s)):
        if odds[stem] < min_weight or odds[stem] * toxic[stem] < min_evidence:
            continue
        if stem not in covered and not any(stem[:n] in lexicon for n in STEM if n < len(stem)):
            lexicon[stem] = odds[stem]
            covered.update(stem[:n] for n in STEM if n <= len(stem))
    return lexicon


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, min_share: float = 0.01,
                  min_count: int = 3) -> Lexicon:
    """The lexicon for toxic texts, from labels (doc_id, toxic) of ``docs`` (doc_id, text).

    Learns from at most ``max_documents`` toxic and as many other documents. An entry stands in at least
    ``min_share`` of the toxic ones, and in ``min_count``. Without toxic or without other documents the
    lexicon is empty.
    """
    known = stored(sample_labelled(docs, labels, "toxic", max_documents))
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    n_toxic, n_others = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_others:
        return Lexicon({}, (0.0, 0.0, -10.0))
    least = max(min_count, math.ceil(min_share * n_toxic))
    counts = (known.where("label = 1").select(F.explode(_stems(F.col("text"))).alias("stem")).groupBy("stem").count()
              .where(F.col("count") >= least))  # at most (beginnings of a document) / min_share rows
    found = {r.stem: r["count"] for r in counts.collect()}
    continued: dict[str, int] = {}  # documents with the most frequent longer beginning
    for stem, n in found.items():
        continued[stem[:-1]] = max(n, continued.get(stem[:-1], 0))
    found = {s: n for s, n in found.items() if continued.get(s, 0) < 0.95 * n}
    stems = sorted(found)
    hits = lexicon_hits(F.col("text"), stems, ())["hits"]
    seen = known.where("label = 0").select(F.explode(F.array_distinct(hits)).alias("i")).groupBy("i").count()
    weights = choose_entries(found, {stems[r.i]: r["count"] for r in seen.collect()}, n_toxic, n_others)
    measured = known.select("label", *_weight_and_density(F.col("text"), weights, EXCEPTIONS)).toPandas()
    fitted = fit_logistic(measured[["weight", "density"]].to_numpy(), measured["label"].to_numpy())
    shares = labels.where("toxic is not null").agg(F.sum((F.col("toxic") > 0).cast("int")), F.count("*")).first()
    # the sample may hold more toxic documents than the labels do
    shift = math.log(shares[0] / max(1, shares[1] - shares[0]) * n_others / n_toxic)
    return Lexicon(weights, (float(fitted[0]), float(fitted[1]), float(fitted[2] + shift)))


def _weight_and_density(text: Column, weights: dict[str, float], exceptions: tuple[str, ...]) -> tuple[Column, Column]:
    """Logarithms of the total weight of a text's hits, and of that weight for 100 words."""
    stems = sorted(weights)
    found = lexicon_hits(text, stems, exceptions)
    values = F.array(*[F.lit(weights[s]) for s in stems]) if stems else F.array(F.lit(0.0))
    total = F.aggregate(found["hits"], F.lit(0.0), lambda sum_, i: sum_ + F.element_at(values, i + 1))
    return F.log1p(total).alias("weight"), F.log1p(100 * total / (found["words"] + 10)).alias("density")


def toxicity_score(text: Column, lexicon: Lexicon, exceptions: tuple[str, ...] = EXCEPTIONS) -> Column:
    """Probability that a text is toxic. Null and empty texts score as texts without hits."""
    weight, density = _weight_and_density(text, lexicon.weights, exceptions)
    a, b, c = lexicon.coefficients
    return 1 / (1 + F.exp(-(a * weight + b * density + c)))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold``) of every row of ``docs`` (doc_id, text).

    The lexicon is learnt from the ``labels`` (doc_id, toxic) of documents that are not held out.
    """
    lexicon = learn_lexicon(docs, labels.where(~held_out("doc_id", 4, 2)))
    return (docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"),
                        toxicity_score(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of a folder; a quarter of the labels is held out from learning."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/labels.parquet"))
