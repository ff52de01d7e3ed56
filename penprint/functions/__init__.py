"""Column expressions: tokenizers, array helpers, time parsing, probabilities and stemming."""
