"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and sharding.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated, regardless of length;
- IDs may be null or duplicated, and each input row produces one output row;
- empty input produces empty output;
- an operator that adds columns overwrites input columns with the same names and leaves the rest unchanged.
"""
