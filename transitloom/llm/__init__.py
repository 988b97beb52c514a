"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. `jobs` applies each operator to stored tables.

All operators follow these conventions:

- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
  Null text contains no words. Input text is never truncated.
- Rows with the same ID are treated as duplicates.
- Columns that an operator does not reference are ignored. When input columns are passed through, a result
  column replaces any input column with the same name.
- Empty input produces an empty result with the usual schema.
"""
