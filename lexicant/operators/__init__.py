"""DataFrame operators: splitting, vocabularies, encoding, scoring,
training, evaluation and run analytics."""
