"""Analyzer column expressions: tokenizers, stop words and n-grams.

All analyzers lower-case first (full Unicode) and neither strip accents nor
remove HTML.  They are built-in Spark expressions, so they run inside the
JVM next to the scan; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word token: two or more Unicode letters, numbers or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"
# A pair token: one or more Unicode letters, numbers or printable ASCII
# characters from '!' to '~', so punctuation stays attached ("runs.").
PUNCT_TOKEN = r"[\p{L}\p{N}\x21-\x7E]+"
# The same runs, found faster: ASCII characters are tried first and nothing is tried twice.
PUNCT_RUN = r"(?:[\x21-\x7E]++|[\p{L}\p{N}]++)++"
# White space as Python's str.isspace() defines it (ASCII controls
# \t..\r and \x1c..\x1f, space, and the Unicode space separators).
WHITESPACE = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
              r"\u2028\u2029\u202F\u205F\u3000]")

# Default stop-word list used by every analyzer that removes stop words.
STOP_WORDS = ("the", "a", "an", "and", "of", "to", "is", "was", "not", "it",
              "in", "this", "that", "but", "for", "with", "as", "on", "at",
              "no", "so", "all", "be", "his", "her", "they", "very")

GRAM_TYPE = "array<struct<n:int,pos:int,term:string>>"
WB_GRAM_TYPE = "array<struct<word:int,n:int,pos:int,term:string>>"


def english_stop_words() -> tuple[str, ...]:
    """The usual English stop words, negations included, as Spark ships them.

    Contracted forms such as "don't" are also listed by the parts that the word tokenizer makes of them.
    """
    words = StopWordsRemover.loadDefaultStopWords("english")
    return tuple(sorted({*words, *(part for w in words for part in w.split("'") if len(part) > 1)}))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Expressions captured by a higher-order function's lambda are evaluated
    again for every element; binding them first keeps n-gram generation
    linear in the text length.
    """
    return F.element_at(F.transform(F.array(_col(value)), body), 1)


def lowered(text) -> Column:
    """Lower-cased text, with null read as the empty string."""
    return F.lower(F.coalesce(_col(text), F.lit("")))


def word_tokens(text) -> Column:
    """Runs of two or more word characters of the lower-cased text."""
    return F.regexp_extract_all(lowered(text), F.lit(WORD_TOKEN), 0)


def punct_tokens(text) -> Column:
    """Runs of word or ASCII punctuation characters of the lower-cased text."""
    return F.regexp_extract_all(lowered(text), F.lit(PUNCT_RUN), 0)


def without_stop_words(tokens, words: Sequence[str] | None = STOP_WORDS) -> Column:
    """Drop listed tokens, keeping order and repeats of the rest."""
    tokens = _col(tokens)
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(*words))


def joined(toks, n):
    """Lambda: the n tokens from start p joined by spaces."""
    return lambda p: F.struct(F.lit(n).alias("n"), p.alias("pos"),
                              F.array_join(F.slice(toks, p + 1, n), " ").alias("term"))


def substrings(t, n, word=None):
    """Lambda: the n characters of t from start p."""
    if word is None:
        return lambda p: F.struct(F.lit(n).alias("n"), p.alias("pos"),
                                  t.substr(p + 1, F.lit(n)).alias("term"))
    return lambda p: F.struct(word.alias("word"), F.lit(n).alias("n"), p.alias("pos"),
                              t.substr(p + 1, F.lit(n)).alias("term"))


def word_ngrams(tokens, min_n: int = 1, max_n: int = 1) -> Column:
    """Space-joined word n-grams as ``array<struct<n, pos, term>>``.

    Ordered by n, then start position, as the analyzer emits them; a token
    list shorter than n contributes nothing of that length.
    """
    def build(toks):
        k = F.size(toks)
        parts = []
        for n in range(min_n, max_n + 1):
            if n == 1:
                grams = F.transform(toks, lambda t, i: F.struct(
                    F.lit(1).alias("n"), i.alias("pos"), t.alias("term")))
            else:
                grams = F.when(k >= n, F.transform(F.sequence(F.lit(0), k - n), joined(toks, n)))
            parts.append(F.coalesce(grams, F.array().cast(GRAM_TYPE)))
        return F.concat(*parts) if len(parts) > 1 else parts[0]

    return let(tokens, build)


def normalized_chars(text) -> Column:
    """Lower-cased text with every run of two or more white-space characters
    replaced by one space; a lone white-space character stays as it is."""
    return F.regexp_replace(lowered(text), WHITESPACE + "{2,}", " ")


def code_points(text) -> Column:
    """The characters (Unicode code points) of a string, as an array."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def char_slices(chars, n):
    """Lambda: the n characters from start p of a character array."""
    return lambda p: F.struct(F.lit(n).alias("n"), p.alias("pos"),
                              F.array_join(F.slice(chars, p + 1, n), "").alias("term"))


def char_ngrams(text, min_n: int = 3, max_n: int = 6) -> Column:
    """Sliding character n-grams of the normalised text, by n then position.

    The text is split into code points once; each gram is a short slice of
    that array, so the cost is linear in the text length (a substring by
    character offset would rescan the string from its start every time).
    """
    def build(chars):
        length = F.size(chars)
        parts = []
        for n in range(min_n, max_n + 1):
            grams = F.when(length >= n, F.transform(F.sequence(F.lit(0), length - n),
                                                    char_slices(chars, n)))
            parts.append(F.coalesce(grams, F.array().cast(GRAM_TYPE)))
        return F.concat(*parts)

    return let(code_points(normalized_chars(text)), build)


def split_words(text) -> Column:
    """Lower-cased text split on white space, without empty words."""
    return F.filter(F.split(lowered(text), WHITESPACE + "+"), lambda w: w != F.lit(""))


def char_wb_ngrams(text, min_n: int = 3, max_n: int = 5) -> Column:
    """Character n-grams inside space-padded words.

    Each word w becomes ' ' + w + ' ' of length L.  For each n, a word
    longer than n gives its L - n + 1 grams; at the first n >= L the padded
    word is emitted whole, once, and the word stops.
    Returns ``array<struct<word, n, pos, term>>`` ordered by word, n, pos.
    """
    def grams_of(w, i):
        return let(F.concat(F.lit(" "), w, F.lit(" ")), lambda pw: padded_grams(pw, i))

    def padded_grams(pw, i):
        length = F.char_length(pw)
        whole_at = F.greatest(length, F.lit(min_n))
        parts = []
        for n in range(min_n, max_n + 1):
            sliding = F.transform(F.sequence(F.lit(0), length - n), substrings(pw, n, i))
            whole = F.array(F.struct(i.alias("word"), F.lit(n).alias("n"),
                                     F.lit(0).alias("pos"), pw.alias("term")))
            parts.append(F.when(F.lit(n) < length, sliding)
                         .when(F.lit(n) == whole_at, whole)
                         .otherwise(F.array().cast(WB_GRAM_TYPE)))
        return F.concat(*parts)

    return F.flatten(F.transform(split_words(text), grams_of))


# Start positions that one piece of a text holds when its grams become rows.
PIECE = 16


def gram_rows(df: DataFrame, text: str, min_n: int, max_n: int) -> DataFrame:
    """One row per sliding character n-gram of the column ``text``: the other
    columns of ``df``, ``n``, ``pos`` and ``gram``.  A text shorter than
    ``min_n``, but not empty, gives itself.

    Each text is cut once into short pieces, which overlap by what the last grams
    reach beyond their start.  A gram is then a substring near the start
    of its piece, and no list of all grams of a text is ever built.
    """
    keys = [c for c in df.columns if c != text]
    cut = F.lit(f"(?s)(?=(.{{1,{PIECE + max_n - 1}}})).{{1,{PIECE}}}")
    pieces = df.select(*keys, F.posexplode(F.regexp_extract_all(text, cut, 1)).alias("_at", "_piece"))
    size = F.greatest(F.char_length("_piece"), F.when(F.col("_at") == 0, min_n).otherwise(0))
    sized = pieces.select(*keys, "_at", "_piece", size.alias("_size")).filter(F.col("_size") >= min_n)
    starts = sized.select("*", F.explode(F.sequence(F.lit(0), F.least(F.lit(PIECE - 1), F.col("_size") - min_n))).alias("_p"))
    return (starts.select("*", F.explode(F.array(*[F.lit(n) for n in range(min_n, max_n + 1)])).alias("n"))
            .filter(F.col("_p") + F.col("n") <= F.col("_size"))
            .select(*keys, "n", (F.col("_at") * PIECE + F.col("_p")).alias("pos"),
                    F.col("_piece").substr(F.col("_p") + 1, F.col("n")).alias("gram")))


def grams_terms(grams) -> Column:
    """The term strings of an n-gram struct array, in analyzer order."""
    return F.transform(_col(grams), lambda g: g["term"])


def first_line(content) -> Column:
    """Text up to and including the first line feed; all of it if there is
    none; the empty string for empty or null content."""
    c = F.coalesce(_col(content), F.lit(""))
    nl = F.instr(c, "\n")
    return F.when(nl > 0, F.substring(c, F.lit(1), nl)).otherwise(c)
