"""Input tables, message decoding, stream sources and the labelled corpus."""
