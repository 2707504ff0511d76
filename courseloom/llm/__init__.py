"""Operators that prepare a text corpus for language-model training.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Other columns are ignored, whatever their names, unless passed through with `carry`. If a
  passthrough column has the same name as an output column, the output column takes precedence.
- Cross-document operators drop rows with a null ID and deduplicate by ID, keeping the
  lexicographically greatest text. Row-wise operators return one output row per input row.
- Empty input produces an empty result with the usual output schema.

Nothing else in the library imports this package.
"""

from courseloom.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
