"""PII pseudonymisation with keyed surrogates, using only built-in DataFrame functions."""
