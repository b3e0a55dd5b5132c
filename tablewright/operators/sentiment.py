"""Lexicon-based sentiment scoring of whole texts, based on VADER (Hutto and Gilbert, 2014).

Implements its valences, intensifiers, negation and normalisation, but not its rules for capitalisation,
punctuation and idioms. A small lexicon is applied row by row without a shuffle; a lexicon table
of any size is applied with a join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, any_of, as_column, named
from tablewright.functions.numbers import finite_or_null, or_zero, safe_divide
from tablewright.operators.joins import join_lookup

SENTIMENT_COLUMNS = ("neg", "neu", "pos", "compound")

# Constants from the published VADER method.
INTENSIFIER_INCREMENT = 0.293
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
NORMALISATION_ALPHA = 15

INTENSIFIERS = ("very", "really")
NEGATIONS = ("not", "never", "no")


@dataclass(frozen=True)
class Lexicon:
    """Sentiment words with their valences, plus intensifiers and negations. All words must be lowercase."""

    valences: Mapping[str, float]
    intensifiers: Sequence[str] = INTENSIFIERS
    negations: Sequence[str] = NEGATIONS

    def valence(self, token: Column) -> Column:
        """Return a token's valence, or null if it is not in the lexicon. Uses one set lookup per distinct valence."""
        words_by_valence = defaultdict(list)
        for word, valence in self.valences.items():
            words_by_valence[float(valence)].append(word)
        cases = [
            F.when(token.isin(words), valence)
            for valence, words in words_by_valence.items()
        ]
        return F.coalesce(*cases, F.lit(None).cast("double"))


def tokenize_letters(text: ColumnLike) -> Column:
    """Split text into lowercase tokens of consecutive letters. Null text gives an empty array."""
    tokens = F.regexp_extract_all(
        F.coalesce(as_column(text), F.lit("")), F.lit(r"\p{L}+"), 0
    )
    return F.transform(tokens, lambda token: F.lower(token))


def with_sentiment(
    df: DataFrame, text: ColumnLike, lexicon: Lexicon, prefix: str = ""
) -> DataFrame:
    """Add the ``neg``, ``neu`` and ``pos`` proportions of a text and its ``compound`` score from -1 to 1.

    All four are 0 for a text without letters.
    """
    tokens = F.col("_tokens")
    valences = F.col("_valences")

    def index_if_matched(token: Column, index: Column) -> Column:
        return F.when(
            token.isin([word for word, valence in lexicon.valences.items() if valence]),
            index,
        )

    def valence_at(index: Column) -> Column:
        return _adjust_valence(
            lexicon.valence(F.get(tokens, index)),
            _token_context(tokens, index, lexicon),
        )

    def sum_weights(sign: int) -> Column:
        return F.aggregate(
            valences,
            F.lit(0.0),
            lambda acc, v: acc + or_zero(F.when(v * sign > 0, 1 + F.abs(v))),
        )

    sums = {
        "_neg": sum_weights(-1),
        "_neu": F.size(tokens) - F.size(valences),
        "_pos": sum_weights(1),
        "_sum": F.aggregate(valences, F.lit(0.0), lambda acc, valence: acc + valence),
    }
    return (
        df.withColumn("_tokens", tokenize_letters(text))
        .withColumn(
            "_valences",
            F.transform(
                F.array_compact(F.transform(tokens, index_if_matched)), valence_at
            ),
        )
        .withColumns(sums)
        .withColumns(
            {
                prefix + name: score
                for name, score in _sentiment_scores(*map(F.col, sums)).items()
            }
        )
        .drop("_tokens", "_valences", *sums)
    )


def score_sentiment_with_join(
    df: DataFrame,
    keys: Sequence[str],
    text: ColumnLike,
    lexicon: DataFrame,
    intensifiers: Sequence[str] = INTENSIFIERS,
    negations: Sequence[str] = NEGATIONS,
) -> DataFrame:
    """Return each text's unique ``keys``, lexicon match count ``n_matched`` and :func:`with_sentiment` scores.

    ``lexicon`` is a table of ``word`` and ``valence``. Matching is case-insensitive, duplicate words get
    the mean of their valences, and words without a finite valence are ignored.
    """
    modifiers = Lexicon({}, intensifiers, negations)
    tokens = F.col("_tokens")
    valence = F.col("_valence")
    tokens_with_context = F.transform(
        tokens,
        lambda word, index: _token_context(tokens, index, modifiers).withField(
            "word", word
        ),
    )
    words = df.withColumn("_tokens", tokenize_letters(text)).select(
        *keys, F.explode_outer(tokens_with_context).alias("_token")
    )
    valence_lookup = lexicon.groupBy(F.lower("word").alias("_word")).agg(
        F.avg(finite_or_null("valence")).alias("_valence")
    )
    joined = join_lookup(
        words.withColumn("_word", F.col("_token.word")), valence_lookup, ["_word"]
    )

    def sum_weights(sign: int) -> Column:
        token_valence = F.when(F.col("_word").isNotNull(), or_zero(valence))
        return or_zero(
            F.sum(F.when(F.signum(token_valence) == sign, 1 + F.abs(token_valence)))
        )

    scores = _sentiment_scores(
        sum_weights(-1), sum_weights(0), sum_weights(1), or_zero(F.sum(valence))
    )
    adjusted = joined.withColumn("_valence", _adjust_valence(valence, F.col("_token")))
    return adjusted.groupBy(*keys).agg(
        F.count(valence).alias("n_matched"), *named(scores)
    )


def _token_context(tokens: Column, index: Column, lexicon: Lexicon) -> Column:
    """Return a struct flagging whether the token at ``index`` is ``intensified`` or ``negated`` by preceding tokens."""
    preceding = [
        F.get(tokens, index - offset) for offset in range(1, NEGATION_WINDOW + 1)
    ]
    negated = any_of(token.isin(list(lexicon.negations)) for token in preceding)
    return F.struct(
        preceding[0].isin(list(lexicon.intensifiers)).alias("intensified"),
        negated.alias("negated"),
    )


def _adjust_valence(valence: Column, context: Column) -> Column:
    boosted = valence + F.when(
        context["intensified"], F.signum(valence) * INTENSIFIER_INCREMENT
    ).otherwise(0.0)
    return boosted * F.when(context["negated"], NEGATION_FACTOR).otherwise(1.0)


def _sentiment_scores(
    negative: Column, neutral: Column, positive: Column, valence_sum: Column
) -> dict[str, Column]:
    """Compute the scores from the negative, neutral and positive token weights and the sum of valences."""
    proportions = [
        or_zero(safe_divide(weight, negative + neutral + positive))
        for weight in (negative, neutral, positive)
    ]
    return dict(
        zip(
            SENTIMENT_COLUMNS,
            [
                *proportions,
                F.round(
                    valence_sum
                    / F.sqrt(valence_sum * valence_sum + NORMALISATION_ALPHA),
                    4,
                ),
            ],
            strict=True,
        )
    )
