"""Text expressions for tokenising emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.parsing import WHITE_SPACE, rstrip_white_space

# Spark ML's default English stop words (StopWordsRemover.loadDefaultStopWords("english")), 181 words, in order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself it
its itself they them their theirs themselves what which who whom this that these those am is are was were be been
being have has had having do does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on off over under again further
then once here there when where why how all any both each few more most other some such no nor not only own same so
than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't weren't haven't hasn't
hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's
ought that's there's what's when's where's who's why's would
""".split())

# Two or more consecutive word characters (Unicode letters, digits, underscore): a vocabulary token.
WORD_TOKEN = "[\\p{L}\\p{N}_]{2,}"


def whitespace_tokens(text: Column) -> Column:
    """Lower-cases, drops trailing white space, then cuts at every single white-space character.

    Adjacent white space gives empty tokens and leading white space a leading empty token; empty or all-white-space
    text gives an empty array. This is the behaviour of Spark ML's ``Tokenizer``, as a plain expression.
    """
    trimmed = rstrip_white_space(F.lower(text))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE))


def remove_stop_words(tokens: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Tokens that are not stop words; order, repeats and empty tokens kept.

    Membership is an ``isin`` over the word list, which Spark turns into a hash-set lookup per token.
    """
    return F.filter(tokens, lambda t: ~t.isin(*stop_words))


def space_pieces(text: Column) -> Column:
    """Cuts at every U+0020 space; empty pieces kept (an empty text gives one empty piece)."""
    return F.split(text, " ")


def word_tokens(text: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD_TOKEN})"), 1)
