"""Token rules: how post text is split into tokens and how tokens are classed.

The tokenizer is a single regular expression whose alternatives are tried in
order at each position, scanning left to right; characters that start no
alternative (space, tab, CR, LF) separate tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token alternatives, first match wins: URL, @mention, emoticon, digit groups
# joined by . , or /, run of letters and digits, two or more dots, any other
# single non-blank character.
TOKEN_PATTERN = (
    r"https?://[^ \t\r\n]+"
    r"|@[A-Za-z0-9_]+"
    r"|[:;]['-]?[()]"
    r"|[0-9]+(?:[.,/][0-9]+)+"
    r"|[\p{L}\p{Nd}]+"
    r"|\.{2,}"
    r"|[^ \t\r\n]"
)

ALPHA = r"^\p{L}+\z"
PUNCTUATION = r"^\p{P}+\z"
# After stripping one leading sign and every '.' and ','.
NUMBER = r"^\p{Nd}+(/\p{Nd}+)?\z"
NON_ASCII = r"[^\x00-\x7F]"
# A sentence terminator: a token made only of '.', '!' and '?'.
TERMINATOR = r"^[.!?]+\z"

# Token classes, in the order they are tested.
TOKEN_CLASSES = ("alpha", "question", "exclamation", "emoticon", "punct", "number", "special", "other")


def token_array(text: Column) -> Column:
    """All tokens of a text, in order; null for a null text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_class(token: Column) -> Column:
    """The one class of a token, first rule that applies (null for a null token)."""
    is_punct = token.rlike(PUNCTUATION)
    stripped = F.regexp_replace(F.regexp_replace(token, r"^[+\-±~]", ""), r"[.,]", "")
    return (
        F.when(token.isNull(), F.lit(None).cast("string"))
        .when(token.rlike(ALPHA), F.lit("alpha"))
        .when(is_punct & (token == "?"), F.lit("question"))
        .when(is_punct & (token == "!"), F.lit("exclamation"))
        .when(is_punct & (F.length(token) > 1) & token.contains(":"), F.lit("emoticon"))
        .when(is_punct, F.lit("punct"))
        .when(stripped.rlike(NUMBER), F.lit("number"))
        .when(token.rlike(NON_ASCII), F.lit("special"))
        .otherwise(F.lit("other"))
    )


def is_terminator(token: Column) -> Column:
    return token.rlike(TERMINATOR)


def lookup_key(token: Column) -> Column:
    """Lexicon key of a token: lower-cased by full Unicode rules, no normalisation."""
    return F.lower(token)
