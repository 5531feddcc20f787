"""Ticker search: symbols containing a typed text, ignoring case.

Matching is a substring test, which no hash or sort join can evaluate
directly.  Instead every symbol is expanded into the distinct substrings of
its upper-case form (a symbol of length L has at most L*(L+1)/2), and a typed
text matches a symbol exactly when its upper-case form *equals* one of those
substrings.  The search becomes an equi-join on the substring, never a
product of searches and symbols.  Results are computed once per distinct
upper-cased text and then joined back to the searches, so a text typed by
many users costs one ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.settings import RANK_LIMIT

# Parts among which the searches for one popular text are spread.
SPREAD = 16

# Text that is NULL, empty or only white space (any Unicode space) matches nothing.
_BLANK = r"^\s*$"


def symbol_substrings(symbols: DataFrame) -> DataFrame:
    """Distinct ``(needle, ticker)`` pairs: every non-empty substring of the
    upper-cased symbol."""
    up = symbols.select("ticker", F.upper("ticker").alias("_u")).where(F.length("_u") > 0)
    starts = up.select("ticker", "_u", F.explode(F.sequence(F.lit(1), F.length("_u"))).alias("_s"))
    spans = starts.select(
        "ticker",
        "_u",
        "_s",
        F.explode(F.sequence(F.lit(1), F.length("_u") - F.col("_s") + 1)).alias("_l"),
    )
    return spans.select(F.substring("_u", F.col("_s"), F.col("_l")).alias("needle"), "ticker").distinct()


def search_tickers(searches: DataFrame, symbols: DataFrame, k: int = RANK_LIMIT) -> DataFrame:
    """For each search, the first ``k`` symbols (by code point) whose upper-case
    form contains the upper-case text; one row per ``(search_id, rank)``."""
    texts = (
        searches.where(F.col("text").isNotNull() & ~F.col("text").rlike("(?U)" + _BLANK))
        .select("search_id", F.upper("text").alias("needle"))
    )
    needles = texts.select("needle").distinct()
    matches = needles.join(symbol_substrings(symbols.select("ticker").distinct()), "needle")
    w = Window.partitionBy("needle").orderBy("ticker")
    ranked = matches.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # Each part gets a copy of the text's result, which has ``k`` rows at most.
    spread = texts.withColumn("part", F.pmod(F.xxhash64("search_id"), F.lit(SPREAD)).cast("int"))
    copies = ranked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return spread.join(copies, ["needle", "part"]).select("search_id", "rank", "ticker")
