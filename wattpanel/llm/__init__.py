"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Operators that add columns keep every row, including duplicates, and pass other columns
  through. An input column with the same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.
- Reused results are materialized in the shared checkpoint directory, and randomness is derived
  from key hashes, so losing an executor only requires recomputation.
"""
