"""Text normalisation and tokenisation as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's standard English stop-word list (the default of
# pyspark.ml.feature.StopWordsRemover), stated here so results do not
# depend on the Spark version.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself "
    "she her hers herself it its itself they them their theirs themselves what which who whom "
    "this that these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about against between "
    "into through during before after above below to from up down in out on off over under again "
    "further then once here there when where why how all any both each few more most other some "
    "such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't "
    "doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's "
    "how's let's ought that's there's what's when's where's who's why's would"
).split()

NOT_WORD_OR_SPACE = r"(?U)[^\s\p{L}\p{N}_]"
WORD_RUN = r"[\p{L}\p{Nd}_]+"


def normalize_text(text: Column) -> Column:
    """Drop punctuation, lower-case ASCII, spell other characters as code points.

    Every character that is neither white space nor a Unicode letter,
    number or underscore is deleted; each remaining character above code
    point 127 becomes its decimal code point and ASCII letters are
    lower-cased ('Été, OK_1!' -> '201t233 ok_1').  Pure-ASCII text skips
    the per-character pass.
    """
    kept = F.regexp_replace(text, NOT_WORD_OR_SPACE, "")
    spelled = F.array_join(F.transform(
        F.regexp_extract_all(kept, F.lit("(?s)."), 0),
        lambda c: F.when(F.ascii(c) > 127, F.ascii(c).cast("string")).otherwise(F.lower(c))), "")
    return F.when(kept.rlike(r"[^\x00-\x7F]"), spelled).otherwise(F.lower(kept))


def split_words(text: Column) -> Column:
    """White-space-separated words, empty pieces dropped."""
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def split_chars(text: Column) -> Column:
    """Non-white-space characters, one array element each."""
    return F.regexp_extract_all(text, F.lit(r"(?s)\S"), 0)


def word_runs(text: Column, stop_words: list[str] | None = None) -> Column:
    """Lower-cased runs of Unicode letters, digits and underscore, minus stop words."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)
    stops = F.array(*[F.lit(w) for w in (ENGLISH_STOP_WORDS if stop_words is None else stop_words)])
    return F.filter(runs, lambda t: ~F.array_contains(stops, t))
