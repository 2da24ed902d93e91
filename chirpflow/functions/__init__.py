"""Column-level functions: text cleaning, tokens, sentiment, payload codecs."""
