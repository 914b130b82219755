"""Document fingerprints from closed syncmers.

Of every run of consecutive words, a run is chosen if the smallest of its inner runs, by
hash, lies at one of its two edges. The choice depends on the run alone, not on what
surrounds it, so a passage that two documents share gives the same anchors in both, in
the same order, wherever it stands. A fingerprint is a document's list of anchors.

Every expression is a built-in Spark function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORDS = 5
INNER_WORDS = 2


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def anchors(text: Column, n_words: int = WORDS, inner_words: int = INNER_WORDS) -> Column:
    """Hashes of a text's closed syncmers in order of first appearance, each once.

    A syncmer has ``n_words`` words; its inner runs have ``inner_words``. A text with fewer
    words is one anchor, a text without words and a null have none. Words are runs of
    anything but ASCII white space.
    """
    inner = n_words - inner_words + 1
    if inner_words < 1 or inner < 2:
        raise ValueError("a syncmer needs at least two inner runs of at least one word")

    def chosen(words: Column) -> Column:
        def run(first: Column, n: int) -> Column:
            return F.hash(*[F.get(words, first + k) for k in range(n)])

        def syncmers(inner_hashes: Column) -> Column:
            def at_edge(first: Column) -> Column:
                edge = F.least(F.get(inner_hashes, first), F.get(inner_hashes, first + (inner - 1)))
                middle = [F.get(inner_hashes, first + k) for k in range(1, inner - 1)]
                return edge <= F.least(*middle, edge) if middle else F.lit(True)

            starts = F.sequence(F.lit(0), F.size(words) - n_words)
            return F.transform(F.filter(starts, at_edge), lambda first: run(first, n_words))

        inner_runs = F.transform(F.sequence(F.lit(0), F.size(words) - inner_words), lambda i: run(i, inner_words))
        return (
            F.when(F.size(words) >= n_words, _let(inner_runs, syncmers))
            .when(F.size(words) > 0, F.array(F.hash(words)))
            .otherwise(F.array().cast("array<int>"))
        )

    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    return F.array_distinct(_let(words, chosen))


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors as a part of the longer fingerprint's; 1 if both are empty."""
    longer = F.greatest(F.size(a), F.size(b))
    return F.when(longer == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / longer)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: its anchors in order, as signed 32-bit integers."""
    return F.array_join(fingerprint.cast("array<string>"), " ")


def compare_fingerprints(texts: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint texts and compare each with other texts in its row.

    ``others`` maps columns with other texts to the columns that take their likeness, from 0
    to 1. Adds ``fingerprint`` and, per other text, its likeness and its own fingerprint
    under ``<column>_fingerprint``. Columns of these names are replaced. Equal texts have
    equal fingerprints and a likeness of 1; a null text counts as empty. Repeated rows
    stay, and an empty table gives no rows.
    """
    found = texts.withColumns(
        {"fingerprint": anchors(F.col(text)), **{f"{c}_fingerprint": anchors(F.col(c)) for c in others}}
    )
    near = {name: likeness(F.col("fingerprint"), F.col(f"{c}_fingerprint")) for c, name in others.items()}
    return found.withColumns(near)
