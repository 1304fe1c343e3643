"""Encoding and decoding text with a SentencePiece model, on the tokenizers library."""
