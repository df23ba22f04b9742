"""Column expressions shared by the operators."""

from lexicant.functions.arrays import (clamped_length, combine, cut_length, dot, first_argmax,
                                       log_sum_exp, pad_mask, padded, vector_sum)
from lexicant.functions.text import (STOP_WORDS, char_ngrams, char_wb_ngrams, first_line,
                                     grams_terms, normalized_chars, punct_tokens, split_words,
                                     without_stop_words, word_ngrams, word_tokens)

__all__ = [
    "STOP_WORDS", "char_ngrams", "char_wb_ngrams", "clamped_length", "combine", "cut_length",
    "dot", "first_argmax", "first_line", "grams_terms", "log_sum_exp", "normalized_chars",
    "pad_mask", "padded", "punct_tokens", "split_words", "vector_sum", "without_stop_words",
    "word_ngrams", "word_tokens",
]
