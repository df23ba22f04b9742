"""Readers and writers for review files, sentence pairs, word vectors,
run logs, stored models and encoded datasets."""
