"""Language identification by unigram piece models, summed over every segmentation.

For each language the model holds a probability for each piece of a fixed
public vocabulary. The probability of a word is the sum over all ways to cut
it into pieces (a forward pass); that of a text is the product over its words.
Piece probabilities are learned from labelled texts by expectation
maximisation, starting from the vocabulary's own scores.

Words are runs of letters in lower case; runs of over 24 letters are scored in
stretches of 24. A null text or one without letters is ``und`` with score 0.

The most probable of the known languages may still be a poor guess. ``gain``
tells how much better it explains the text than equal chances for all pieces do,
as the mean difference of log probabilities per letter. Languages that were not
learned have little gain or none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, number_words, slices
from urlsift.llm.pieces import LONGEST_WORD, PieceTrie

LETTERS = regex.compile(r"\p{L}{1,%d}" % (LONGEST_WORD - 1))
UNKNOWN = "und"
SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    trie: PieceTrie
    languages: list[str]
    shares: np.ndarray     # of each language among the labelled texts
    chances: np.ndarray    # of each piece in each language


def _letter_words(texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of letters, and for each occurrence its text and its word."""
    tokens, places, counts = number_words((text or "").split() for text in texts)
    words, inside, per_token = number_words(LETTERS.findall(token.lower()) for token in tokens)
    rows = np.repeat(np.arange(len(texts)), counts)
    first = np.cumsum(per_token) - per_token
    times = per_token[places]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return [" " + word for word in words], np.repeat(rows, times), inside[np.repeat(first[places], times) + nth]


def fit(labelled: DataFrame, trie: PieceTrie, text: str = "text", language: str = "lang",
        sample_per_language: int = 20_000, rounds: int = 2) -> LanguageModel:
    """Learn piece probabilities from texts whose language is known.

    Of languages with more texts, about ``sample_per_language`` are used,
    drawn by a hash of the text. Rows without text or language are left out.
    The driver receives one row per piece and language.
    """
    bound_batches(labelled.sparkSession)
    known = labelled.select(F.col(language).alias("lang"), F.col(text).alias("text")).dropna()
    totals = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not totals:
        raise ValueError("no labelled texts to learn from")
    languages = sorted(totals)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / totals[k]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(draw < share[F.col("lang")])
    number = {k: i for i, k in enumerate(languages)}
    chances = np.repeat(np.exp(trie.scores)[:, None], len(languages), axis=1)
    for _ in range(rounds):
        def expect(batches, chances=chances):
            for batch in batches:
                for start, end in slices(batch["text"]):
                    part = batch.slice(start, end - start)
                    words, rows, places = _letter_words(part["text"].to_pylist())
                    langs = np.array([number[k] for k in part["lang"].to_pylist()])
                    weights = np.bincount(places * len(languages) + langs[rows], minlength=len(words) * len(languages))
                    counts = trie.expected_counts(words, weights.reshape(-1, len(languages)).astype(float), chances)
                    piece, lang = np.nonzero(counts)
                    yield pa.RecordBatch.from_pydict({"piece": piece, "lang": lang, "n": counts[piece, lang]})

        found = (sample.mapInArrow(expect, "piece long, lang long, n double")
                 .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts = np.where(np.isfinite(trie.scores), SMOOTHING, 0.0)[:, None].repeat(len(languages), axis=1)
        counts[found.piece, found.lang] += found.n
        chances = counts / counts.sum(axis=0)
    return LanguageModel(trie, languages, np.array([totals[k] for k in languages]) / sum(totals.values()), chances)


def identify_column(text: str | Column, model: LanguageModel) -> Column:
    """A struct of the most probable language, its posterior probability, and ``gain``; ties go to the first by name."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    pieces = np.isfinite(model.trie.scores)
    chances = np.column_stack([model.chances, pieces / pieces.sum()])

    @F.arrow_udf("lang string, score double, gain double")
    def identify(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, dtype)] for dtype in (int, float, float)]
        for start, end in slices(texts):
            rows = texts[start:end].to_pylist()
            words, row, place = _letter_words(rows)
            each = model.trie.log_likelihood(words, chances)
            # Counts of nothing come as integers.
            total = np.stack([np.bincount(row, each[place, k], len(rows)) for k in range(each.shape[1])], axis=1).astype(float)
            letters = np.bincount(row, np.array([len(word) - 1 for word in words], dtype=float)[place], len(rows))
            total, background = total[:, :-1] + np.log(model.shares), total[:, -1]
            best = total.max(axis=1)
            total = np.exp(total - best[:, None])
            found = (np.where(letters > 0, total.argmax(axis=1), len(names) - 1), np.where(letters > 0, 1 / total.sum(axis=1), 0.0),
                     np.where(letters > 0, (best - background) / np.maximum(letters, 1), 0.0))
            for column, part in zip(columns, found):
                column.append(part)
        lang, score, gain = map(np.concatenate, columns)
        return pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(score), pa.array(gain)], ["lang", "score", "gain"])

    return identify(text)
